-- Every usable rating with its split.
-- uses: holdout_levels
SELECT user_id, movie_id, rating, ts,
       CASE WHEN status = 'held' THEN ['validation', 'test', 'tune'][seed] ELSE 'fit' END AS split
FROM holdout_levels
WHERE status = 'held' OR seed = 3
