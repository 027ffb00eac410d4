-- The number of genres behind each dev rating.
-- uses: nested_splits
WITH sizes AS (
    SELECT genres, len(string_split(genres, '|'))::DOUBLE AS x
    FROM nested_splits LEFT JOIN movies USING (movie_id)
    WHERE split <> 'validation')
SELECT count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM sizes)) AS n_distinct
FROM sizes
