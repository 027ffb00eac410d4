-- Each request, answered by the factors, else the movie's shrunk mean, else the overall mean.
-- uses: movie_effect, usable_vectors
WITH offers AS (
    SELECT pair_id, user_id, movie_id, list_dot_product(users.vector, items.vector) AS product,
           bias_reg, (SELECT avg(rating) FROM usable_ratings) AS mu
    FROM score_pairs
    LEFT JOIN movie_effect USING (movie_id)
    LEFT JOIN usable_vectors AS users ON users.side = 'user' AND users.id = user_id
    LEFT JOIN usable_vectors AS items ON items.side = 'movie' AND items.id = movie_id)
SELECT pair_id, user_id, movie_id,
       CASE WHEN product IS NOT NULL THEN 'factors'
            WHEN bias_reg IS NOT NULL THEN 'movie'
            ELSE 'mean' END AS source,
       coalesce(product, mu + bias_reg, mu) AS prediction
FROM offers
