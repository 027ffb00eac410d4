-- Each movie's plain and shrunk distance from the overall mean.
-- uses: usable_ratings
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, avg(rating - mu) AS bias,
       sum(rating - mu) / (n + 2.5) AS bias_reg
FROM usable_ratings, (SELECT avg(rating) AS mu FROM usable_ratings)
GROUP BY movie_id
