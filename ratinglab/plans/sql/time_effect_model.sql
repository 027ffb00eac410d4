-- A bias per UTC month on top of the additive model.
-- uses: train_test_cases as cases, additive_scores
WITH dated AS (
    SELECT trains, residual, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month
    FROM additive_scores),
corrected AS (
    SELECT *, coalesce(sum(residual) FILTER (trains) OVER same, 0)
                  / (count(*) FILTER (trains) OVER same + 40) AS month_bias
    FROM dated WINDOW same AS (PARTITION BY month))
SELECT month, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       min(month_bias) AS bias,
       sqrt(avg(residual ^ 2) FILTER (NOT trains)) AS rmse_before,
       sqrt(avg((residual - month_bias) ^ 2) FILTER (NOT trains)) AS rmse_after
FROM corrected
GROUP BY month
