-- Each holdout against its training side.
-- uses: holdout_levels
WITH sides AS (SELECT *, status = 'held' AS held FROM holdout_levels),
checked AS (
    SELECT *,
           bool_and(held) OVER (PARTITION BY seed, user_id)
               OR bool_and(held) OVER (PARTITION BY seed, movie_id) AS cold,
           NOT bool_and(held) OVER (PARTITION BY seed, user_id, movie_id) AS leaked
    FROM sides)
SELECT ['validation', 'test', 'tune'][seed] AS holdout,
       count(*) FILTER (held) AS n_held,
       count(*) FILTER (NOT held) AS n_rest,
       avg(rating) FILTER (held) AS mean_held,
       avg(rating) FILTER (NOT held) AS mean_rest,
       count(*) FILTER (status = 'returned') AS n_returned,
       count(*) FILTER (held AND cold) AS n_cold,
       count(*) FILTER (held AND leaked) AS n_leaked
FROM checked
GROUP BY seed
