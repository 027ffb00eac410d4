-- The baseline's mean error by the test ratings of the title.
-- uses: baseline_errors_with_title_count
SELECT n, count(*) AS n_rows, avg(error) AS mean_error,
       (row_number() OVER (ORDER BY round(avg(error), 9) DESC, n))::INT AS position
FROM baseline_errors_with_title_count
GROUP BY n
