-- What the usable ratings know of each request.
-- uses: usable_ratings
WITH known AS (
    SELECT *,
           user_id IN (SELECT user_id FROM usable_ratings) AS has_user,
           movie_id IN (SELECT movie_id FROM usable_ratings) AS has_movie,
           EXISTS (SELECT 1 FROM usable_ratings AS rated
                   WHERE rated.user_id = asked.user_id
                     AND rated.movie_id = asked.movie_id) AS has_pair
    FROM score_pairs AS asked)
SELECT pair_id, user_id, movie_id,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'incomplete'
            WHEN has_pair THEN 'rated'
            WHEN has_user AND has_movie THEN 'warm'
            WHEN has_movie THEN 'new_user'
            WHEN has_user THEN 'new_movie'
            ELSE 'both_new' END AS status
FROM known
