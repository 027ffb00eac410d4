-- One experiment that trains on every usable rating.
-- uses: usable_ratings
SELECT *, 1 AS experiment, 'movie+user+genre+age' AS stages, true AS trains FROM usable_ratings
