-- The imported factor model's absolute error on each usable rating; null if it cannot score it.
-- uses: usable_ratings, usable_vectors
SELECT movie_id, abs(rating - list_dot_product(users.vector, items.vector)) AS error
FROM usable_ratings
LEFT JOIN usable_vectors AS users ON users.side = 'user' AND users.id = user_id
LEFT JOIN usable_vectors AS items ON items.side = 'movie' AND items.id = movie_id
