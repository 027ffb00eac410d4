-- Each movie's twenty most correlated movies among those with over twenty common users.
-- uses: latest_ratings
WITH pairs AS (
    SELECT one.movie_id, other.movie_id AS neighbour_id, count(*) AS n_common,
           corr(one.rating, other.rating) AS similarity
    FROM latest_ratings AS one JOIN latest_ratings AS other USING (user_id)
    WHERE one.movie_id <> other.movie_id
    GROUP BY one.movie_id, other.movie_id
    HAVING n_common > 20 AND min(one.rating) < max(one.rating)
       AND min(other.rating) < max(other.rating) AND similarity > 1e-9)
SELECT movie_id,
       (row_number() OVER (
           PARTITION BY movie_id
           ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS position,
       neighbour_id, n_common, similarity
FROM pairs
QUALIFY position <= 20
