-- The additive model's test residual by genre key and decade of age, with subtotals.
-- uses: train_test_cases as cases, additive_scores
SELECT ['both', 'genre', 'age', 'all'][grouping(genre_key, age_band) + 1] AS level,
       genre_key, age_band, count(*) AS n, avg(residual) AS mean_residual,
       sqrt(avg(residual ^ 2)) AS rmse
FROM (SELECT *, (floor(age / 10) * 10)::INT AS age_band FROM additive_scores WHERE NOT trains)
GROUP BY CUBE (genre_key, age_band)
