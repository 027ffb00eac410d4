-- The error on each of five folds.
-- uses: fold_cases as cases, additive_scores
SELECT experiment::INT AS fold, count(*) AS n,
       count(*) FILTER (n_user = 0 OR n_movie = 0) AS n_cold, sqrt(avg(residual ^ 2)) AS rmse
FROM additive_scores
WHERE NOT trains
GROUP BY experiment
