-- A fresh fit of the movie effects on the history after each delivery.
-- uses: usable_ratings, parsed_rating_lines
WITH arrivals AS (
    SELECT NULL::INT AS arrival, movie_id, rating FROM usable_ratings
    UNION ALL
    SELECT delivery, movie_id, rating FROM parsed_rating_lines WHERE fault IS NULL),
histories AS (
    SELECT *, avg(rating) OVER (PARTITION BY delivery) AS mu
    FROM (SELECT DISTINCT delivery FROM rating_lines)
    JOIN arrivals ON arrival IS NULL OR arrival <= delivery)
SELECT delivery, movie_id, count(*) FILTER (arrival = delivery) AS n_new, count(*) AS n, mu,
       sum(rating - mu) / (count(*) + 2.5) AS bias
FROM histories
GROUP BY delivery, movie_id, mu
HAVING n_new > 0
