-- The additive model's test predictions for light users, corrected by similar movies.
-- uses: train_test_cases as cases, additive_scores
WITH cells AS (
    SELECT user_id, movie_id, avg(residual) AS e FROM additive_scores WHERE trains GROUP BY ALL),
alike AS (
    SELECT one.movie_id, other.movie_id AS neighbour_id,
           sum(one.e * other.e) / nullif(sqrt(sum(one.e ^ 2) * sum(other.e ^ 2)), 0) AS s
    FROM cells AS one JOIN cells AS other USING (user_id)
    WHERE one.movie_id <> other.movie_id
    GROUP BY one.movie_id, other.movie_id
    HAVING count(*) > 20 AND s > 0),
light AS (SELECT * FROM additive_scores WHERE NOT trains AND n_user <= 20),
corrections AS (
    SELECT asked.user_id, asked.movie_id, count(*) AS n, sum(s * e) / (1 + sum(s)) AS correction
    FROM (SELECT DISTINCT user_id, movie_id FROM light) AS asked
    JOIN cells ON cells.user_id = asked.user_id
    JOIN alike ON alike.movie_id = asked.movie_id AND alike.neighbour_id = cells.movie_id
    GROUP BY ALL)
SELECT user_id, movie_id, rating, ts, coalesce(n, 0)::INT AS n_neighbours,
       light.prediction AS base, light.prediction + coalesce(correction, 0) AS prediction
FROM light LEFT JOIN corrections USING (user_id, movie_id)
