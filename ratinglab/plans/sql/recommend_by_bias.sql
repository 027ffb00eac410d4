-- Each user's ten best unrated movies under the additive model.
-- uses: all_ratings_cases as cases, additive_scores
WITH chart AS (
    SELECT movie_id, min(movie_bias + genre_bias + age_bias) AS appeal,
           row_number() OVER (ORDER BY round(appeal, 9) DESC, movie_id) AS place
    FROM additive_scores SEMI JOIN movies USING (movie_id)
    GROUP BY movie_id),
users AS (SELECT user_id, min(mu + user_bias) AS level FROM additive_scores GROUP BY user_id),
reach AS (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM ratings GROUP BY user_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS position,
       movie_id, level + appeal AS score
FROM users JOIN reach USING (user_id) JOIN chart USING (place)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 10
