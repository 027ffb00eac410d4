-- The imported factor model's error over all rows, and over those it can score.
-- uses: stored_model_errors
SELECT 'all' AS scope, count(*) AS n, n - count(error) AS n_missing,
       CASE n_missing WHEN 0 THEN sqrt(avg(error ^ 2)) END AS rmse,
       CASE n_missing WHEN 0 THEN avg(error) END AS mae
FROM stored_model_errors
UNION ALL
SELECT 'scored', count(error), 0, sqrt(avg(error ^ 2)), avg(error) FROM stored_model_errors
