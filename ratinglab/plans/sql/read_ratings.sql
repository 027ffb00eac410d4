-- The sound rating lines.
-- uses: parsed_rating_lines
SELECT user_id, movie_id, rating, ts FROM parsed_rating_lines WHERE fault IS NULL
