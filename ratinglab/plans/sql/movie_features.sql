-- The features of the stored movies.
-- uses: stored_movies as catalogue, catalogue_features
SELECT movie_id, year, age, len(parts)::INT AS n_genres, genre_key FROM catalogue_features
