-- The delivered catalogue: the last line of each movie.
-- uses: parsed_movie_lines
SELECT movie_id, title, genres
FROM parsed_movie_lines
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
