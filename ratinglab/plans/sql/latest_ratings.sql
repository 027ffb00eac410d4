-- The latest usable row of each user and movie.
-- uses: usable_ratings
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_seen
FROM usable_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
