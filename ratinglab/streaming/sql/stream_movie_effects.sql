-- The shrunk movie effects of the whole table.
-- uses: movie_effect
SELECT movie_id, n, (SELECT avg(rating) FROM usable_ratings) AS mu, bias_reg AS bias
FROM movie_effect
