-- The distinct sound rating lines, with features from the delivered catalogue.
-- uses: read_ratings, delivered_movies as catalogue, catalogue_features
SELECT DISTINCT user_id, movie_id, rating, ts, coalesce(genre_key, '') AS genre_key, age,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS date
FROM read_ratings LEFT JOIN catalogue_features USING (movie_id)
