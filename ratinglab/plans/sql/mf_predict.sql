-- Each request's dot product, or which of its vectors is lacking.
-- uses: usable_vectors
SELECT pair_id, user_id, movie_id,
       CASE WHEN users.id IS NULL AND items.id IS NULL THEN 'neither'
            WHEN users.id IS NULL THEN 'no_user'
            WHEN items.id IS NULL THEN 'no_movie'
            ELSE 'ok' END AS status,
       list_dot_product(users.vector, items.vector) AS prediction
FROM score_pairs
LEFT JOIN usable_vectors AS users ON users.side = 'user' AND users.id = user_id
LEFT JOIN usable_vectors AS items ON items.side = 'movie' AND items.id = movie_id
