-- Every stored rating with its movie's features and its UTC date and time.
-- uses: stored_movies as catalogue, catalogue_features
SELECT user_id, movie_id, rating, ts, title, genres,
       parts[1] AS genre1, parts[2] AS genre2, parts[3] AS genre3,
       parts[4] AS genre4, parts[5] AS genre5, year, age,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(ts * 1000000), '%H:%M:%S') AS time
FROM ratings LEFT JOIN catalogue_features USING (movie_id)
