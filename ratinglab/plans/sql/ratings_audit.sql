-- Counts of faults in the stored ratings and catalogue.
WITH distinct_rows AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'rating_missing', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
UNION ALL SELECT 'rating_off_scale', count(*) FROM ratings
          WHERE NOT isnan(rating) AND rating NOT BETWEEN 0.5 AND 5
UNION ALL SELECT 'ts_missing', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'exact_repeats', count(*) - (SELECT count(*) FROM distinct_rows) FROM ratings
UNION ALL SELECT 'rerated_pairs', count(*)
          FROM (SELECT 1 FROM distinct_rows GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_movie_rows', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unrated_movies', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'titles_without_year', count(*) FROM movies
          WHERE title IS NULL OR NOT regexp_matches(title, '\([0-9]{4}\)')
UNION ALL SELECT 'shared_titles', count(*)
          FROM (SELECT 1 FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1)
