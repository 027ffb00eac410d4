-- The latest usable row of each pair, and how many rows the pair has.
-- uses: latest_ratings
SELECT user_id, movie_id, rating, ts, n_seen FROM latest_ratings
