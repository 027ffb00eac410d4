-- One experiment that trains on every usable rating and scores the sound rating lines.
-- uses: all_ratings_cases, read_ratings
SELECT * FROM all_ratings_cases
UNION ALL
SELECT *, 1, 'movie+user+genre+age', false FROM read_ratings
