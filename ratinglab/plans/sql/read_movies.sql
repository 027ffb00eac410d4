-- The sound catalogue lines.
-- uses: parsed_movie_lines
SELECT movie_id, title, genres FROM parsed_movie_lines
