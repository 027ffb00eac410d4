-- The first twenty-one dated ratings of each movie that has so many.
-- uses: usable_ratings
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ts, rating) <= 21 AS is_early
    FROM usable_ratings WHERE ts IS NOT NULL)
SELECT movie_id, count(*) AS n, min(ts) AS first_ts, max(ts) FILTER (is_early) AS warm_ts,
       avg(rating) FILTER (is_early) AS warm_mean
FROM ordered
GROUP BY movie_id
HAVING n > 20
