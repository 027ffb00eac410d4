-- The latest rating of each pair, with gapless indexes.
-- uses: latest_ratings
SELECT dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY movie_id) AS movie_index,
       user_id, movie_id, rating
FROM latest_ratings
