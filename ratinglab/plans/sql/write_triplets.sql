-- The lines of the four exported sets.
-- uses: nested_splits
WITH lines AS (
    SELECT split, concat_ws(' ', user_id, movie_id) AS pair,
           CASE WHEN rating = floor(rating) THEN rating::INT::TEXT ELSE rating::TEXT END AS stars
    FROM nested_splits)
SELECT 'train' AS file_set, pair || ' ' || stars AS line_text
FROM lines WHERE split IN ('fit', 'tune')
UNION ALL SELECT 'dev', pair || ' ' || stars FROM lines WHERE split <> 'validation'
UNION ALL SELECT split, pair FROM lines WHERE split IN ('test', 'validation')
