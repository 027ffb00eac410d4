-- Each year's error under the movie and user effects of the years before.
-- uses: year_cases as cases, additive_scores
SELECT experiment::INT AS year, count(*) FILTER (trains) AS n_train,
       count(*) FILTER (NOT trains) AS n, count(*) FILTER (n_user = 0 OR n_movie = 0) AS n_cold,
       sqrt(avg(residual ^ 2) FILTER (NOT trains)) AS rmse,
       sqrt(avg((rating - mu) ^ 2) FILTER (NOT trains)) AS baseline_rmse
FROM additive_scores
GROUP BY experiment
HAVING n_train > 0
