-- One experiment that trains on train and scores test.
-- uses: nested_splits
SELECT *, 1 AS experiment, 'movie+user+genre+age' AS stages, split <> 'test' AS trains
FROM nested_splits
WHERE split <> 'validation'
