-- The first holdout.
-- uses: holdout_levels
SELECT user_id, movie_id, rating, ts, stratum, status FROM holdout_levels WHERE seed = 1
