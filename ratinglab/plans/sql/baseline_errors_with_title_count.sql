-- The baseline's error on each test row, with the number of test rows of its title.
-- uses: movie_effect_model
SELECT error, count(*) OVER (PARTITION BY title) AS n
FROM movie_effect_model LEFT JOIN movies USING (movie_id)
