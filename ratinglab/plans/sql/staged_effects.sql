-- The mean and the four effect tables.
-- uses: all_ratings_cases as cases, additive_scores
SELECT 'mean' AS stage, NULL::TEXT AS key_value, count(*) AS n, avg(rating) AS bias FROM cases
UNION ALL SELECT 'movie', movie_id::TEXT, count(*), min(movie_bias)
          FROM additive_scores GROUP BY movie_id
UNION ALL SELECT 'user', user_id::TEXT, count(*), min(user_bias)
          FROM additive_scores GROUP BY user_id
UNION ALL SELECT 'genre', genre_key, count(*), min(genre_bias)
          FROM additive_scores GROUP BY genre_key
UNION ALL SELECT 'age', age::TEXT, count(*), min(age_bias) FROM additive_scores GROUP BY age
