-- The hundred largest test errors of the additive model.
-- uses: train_test_cases as cases, additive_scores
SELECT (row_number() OVER (
           ORDER BY round(abs(residual), 9) DESC, user_id, movie_id, rating))::INT AS position,
       user_id, movie_id, title, rating, prediction, abs(residual) AS error, n_user, n_movie
FROM additive_scores LEFT JOIN movies USING (movie_id)
WHERE NOT trains
QUALIFY position <= 100
