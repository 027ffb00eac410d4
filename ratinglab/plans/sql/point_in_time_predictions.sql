-- Each dated rating, predicted from the strictly earlier ones.
-- uses: usable_ratings
SELECT *, count(*) OVER movie_past AS n_before, avg(rating) OVER past AS mu,
       (coalesce(sum(rating) OVER movie_past, 0) + 2.5 * mu) / (n_before + 2.5) AS prediction
FROM usable_ratings
WHERE ts IS NOT NULL
WINDOW past AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       movie_past AS (
           PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
