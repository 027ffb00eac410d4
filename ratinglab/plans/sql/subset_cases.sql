-- One train-and-test experiment per subset of the four stages.
-- uses: nested_splits
SELECT *, split <> 'test' AS trains,
       coalesce(nullif(concat_ws('+',
           CASE WHEN experiment & 1 > 0 THEN 'movie' END,
           CASE WHEN experiment & 2 > 0 THEN 'user' END,
           CASE WHEN experiment & 4 > 0 THEN 'genre' END,
           CASE WHEN experiment & 8 > 0 THEN 'age' END), ''), 'none') AS stages
FROM nested_splits, range(16) AS subsets(experiment)
WHERE split <> 'validation'
