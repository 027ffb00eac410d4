-- The additive model's mean error by the test ratings of the user.
-- uses: train_test_cases as cases, additive_scores
SELECT n, count(DISTINCT user_id) AS n_users, count(*) AS n_rows, avg(abs(residual)) AS mean_error
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM additive_scores WHERE NOT trains)
GROUP BY n
