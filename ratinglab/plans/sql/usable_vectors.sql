-- The stored vectors that hold exactly twenty finite numbers.
SELECT side, id, factors::DOUBLE[] AS vector
FROM (SELECT 'user' AS side, user_id AS id, factors FROM user_factors
      UNION ALL
      SELECT 'movie', movie_id, factors FROM movie_factors)
WHERE len(factors) = 20 AND len([x FOR x IN factors IF isfinite(x)]) = 20
