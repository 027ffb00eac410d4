-- One experiment that trains on every usable rating and scores the requests.
-- uses: all_ratings_cases
SELECT * FROM all_ratings_cases
UNION ALL BY NAME
SELECT *, 1 AS experiment, 'movie+user+genre+age' AS stages, false AS trains FROM score_pairs
