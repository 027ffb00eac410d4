-- The baseline's error on either side of twenty test ratings per title.
-- uses: baseline_errors_with_title_count
SELECT count(*) FILTER (n < 20) AS n_low, count(*) FILTER (n = 20) AS n_equal,
       count(*) FILTER (n > 20) AS n_high,
       sqrt(avg(error ^ 2) FILTER (n < 20)) AS rmse_low,
       sqrt(avg(error ^ 2) FILTER (n > 20)) AS rmse_high
FROM baseline_errors_with_title_count
