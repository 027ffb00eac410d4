-- The test error of each subset of the effects.
-- uses: subset_cases as cases, additive_scores
SELECT stages, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse
FROM additive_scores
WHERE NOT trains
GROUP BY stages
