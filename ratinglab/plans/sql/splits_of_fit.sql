-- The fit split alone.
SELECT 'fit' AS split
