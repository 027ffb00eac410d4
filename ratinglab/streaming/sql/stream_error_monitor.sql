-- The additive model's error on the rating lines of each UTC week.
-- uses: arrival_cases as cases, additive_scores
SELECT date_trunc('week', make_timestamp(ts * 1000000))::DATE AS week_start, count(*) AS n,
       count(*) FILTER (n_user = 0 OR n_movie = 0) AS n_cold,
       avg(residual) AS mean_residual, sqrt(avg(residual ^ 2)) AS rmse
FROM additive_scores
WHERE NOT trains
GROUP BY week_start
