-- The stored catalogue overwritten by the delivered one.
-- uses: delivered_movies
SELECT delivered.*,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN movies.title = delivered.title AND movies.genres = delivered.genres
                THEN 'unchanged'
            ELSE 'updated' END AS status
FROM delivered_movies AS delivered LEFT JOIN movies ON movies.movie_id = delivered.movie_id
UNION ALL
SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered_movies USING (movie_id)
