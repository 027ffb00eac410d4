-- One experiment per UTC year, which trains on the years before it.
-- uses: usable_ratings
WITH dated AS (SELECT *, year(make_timestamp(ts * 1000000)) AS rated_in FROM usable_ratings)
SELECT *, 'movie+user' AS stages, rated_in < experiment AS trains
FROM dated JOIN (SELECT DISTINCT rated_in AS experiment FROM dated) ON rated_in <= experiment
