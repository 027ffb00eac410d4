-- The requests, scored strictly and with whatever effects there are.
-- uses: request_cases as cases, additive_scores
SELECT pair_id, user_id, movie_id,
       (4 - list_count([movie_bias, user_bias, genre_bias, age_bias]))::INT AS n_missing,
       mu + movie_bias + user_bias + genre_bias + age_bias AS prediction,
       additive_scores.prediction AS fallback
FROM additive_scores
WHERE NOT trains
