-- Exact summaries of ratings, times and activity.
-- uses: usable_ratings
WITH measures AS (
    SELECT 'rating' AS measure, rating AS x FROM usable_ratings
    UNION ALL SELECT 'ts', ts FROM usable_ratings
    UNION ALL SELECT 'ratings_per_user', count(*) FROM usable_ratings GROUP BY user_id
    UNION ALL SELECT 'ratings_per_movie', count(*) FROM usable_ratings GROUP BY movie_id)
SELECT measure, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM measures
GROUP BY measure
