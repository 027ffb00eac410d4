-- The rating lines of each delivery by verdict.
-- uses: parsed_rating_lines, parsed_movie_lines
WITH judged AS (
    SELECT delivery, line_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN line_id > min(line_id) OVER (
                    PARTITION BY fault, user_id, movie_id, rating, ts) THEN 'repeat'
                WHEN movie_id NOT IN (SELECT movie_id FROM parsed_movie_lines) THEN 'unknown_movie'
                ELSE 'ok' END AS verdict
    FROM parsed_rating_lines)
SELECT delivery, verdict, count(*) AS n, min(line_id) AS first_line_id
FROM judged
GROUP BY delivery, verdict
