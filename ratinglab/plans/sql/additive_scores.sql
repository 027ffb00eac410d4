-- The additive model, fitted once per `experiment` of the table used as `cases`, on the rows
-- marked `trains`, and applied to all of that experiment's rows. A bias is null where the model
-- lacks the key, and 0 for a stage that the column `stages` does not name.
-- uses: movie_features
WITH with_mean AS (
    SELECT cases.*, coalesce(genre_key, '') AS genre_key, age,
           avg(rating) FILTER (trains) OVER (PARTITION BY experiment) AS mu
    FROM cases LEFT JOIN movie_features USING (movie_id)),
with_movie AS (
    SELECT *, count(*) FILTER (trains) OVER same AS n_movie,
           sum(rating - mu) FILTER (trains) OVER same
               / (n_movie + 2.5) * contains(stages, 'movie')::INT AS movie_bias
    FROM with_mean WINDOW same AS (PARTITION BY experiment, movie_id)),
with_user AS (
    SELECT *, count(*) FILTER (trains) OVER same AS n_user,
           sum(rating - mu - movie_bias) FILTER (trains) OVER same
               / (n_user + 5.5) * contains(stages, 'user')::INT AS user_bias
    FROM with_movie WINDOW same AS (PARTITION BY experiment, user_id)),
with_genre AS (
    SELECT *, count(*) FILTER (trains) OVER same AS n_genre,
           sum(rating - mu - movie_bias - user_bias) FILTER (trains) OVER same
               / (n_genre + 1200) * contains(stages, 'genre')::INT AS genre_bias
    FROM with_user WINDOW same AS (PARTITION BY experiment, genre_key)),
with_age AS (
    SELECT *, count(*) FILTER (trains) OVER same AS n_age,
           sum(rating - mu - movie_bias - user_bias - genre_bias) FILTER (trains) OVER same
               / (n_age + 40) * contains(stages, 'age')::INT AS age_bias
    FROM with_genre WINDOW same AS (PARTITION BY experiment, age))
SELECT *, list_sum([mu, movie_bias, user_bias, genre_bias, age_bias]) AS prediction,
       rating - prediction AS residual
FROM with_age
