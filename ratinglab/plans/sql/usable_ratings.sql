-- The stored ratings that lie on the star scale.
SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5
