-- Each user's ten best unrated movies under the imported factor model.
-- uses: usable_vectors
WITH scores AS (
    SELECT users.id AS user_id, items.id AS movie_id,
           list_dot_product(users.vector, items.vector) AS score
    FROM usable_vectors AS users, usable_vectors AS items
    WHERE users.side = 'user' AND items.side = 'movie')
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS position,
       movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 10
