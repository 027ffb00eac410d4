-- How many of the movies that users go on to like are on each method's lists.
-- uses: read_ratings, recommend_by_bias, recommend_by_factors
WITH latest AS (
    SELECT * FROM read_ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
likes AS (
    SELECT user_id, movie_id, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM latest ANTI JOIN ratings USING (user_id, movie_id)
    WHERE rating >= 4),
judged AS (SELECT DISTINCT user_id FROM likes),
unrated AS (
    SELECT user_id, movie_id, n
    FROM (SELECT * FROM judged, (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id))
    ANTI JOIN ratings USING (user_id, movie_id)),
lists AS (
    SELECT 'bias' AS method, user_id, movie_id FROM recommend_by_bias
    UNION ALL SELECT 'factors', user_id, movie_id FROM recommend_by_factors
    UNION ALL SELECT 'popular', user_id, movie_id FROM unrated
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10),
entries AS (
    SELECT * FROM lists SEMI JOIN judged USING (user_id) LEFT JOIN likes USING (user_id, movie_id))
SELECT method, n_users, count(DISTINCT user_id) AS n_served, count(DISTINCT movie_id) AS n_movies,
       count(share) AS n_hits, count(share) / (10 * nullif(n_users, 0)) AS precision_at_10,
       coalesce(sum(share), 0) / nullif(n_users, 0) AS recall_at_10
FROM (SELECT unnest(['bias', 'factors', 'popular']) AS method, count(*) AS n_users FROM judged)
LEFT JOIN entries USING (method)
GROUP BY method, n_users
