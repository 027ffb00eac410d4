-- The ten highest shrunk means of each genre.
-- uses: usable_ratings
WITH scores AS (
    SELECT movie_id, count(*) AS n,
           (sum(rating) + 2.5 * (SELECT avg(rating) FROM usable_ratings)) / (n + 2.5) AS score
    FROM usable_ratings GROUP BY movie_id),
members AS (
    SELECT movie_id, title, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies)
SELECT genre,
       (row_number() OVER (
           PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT AS position,
       movie_id, title, n, score
FROM scores JOIN members USING (movie_id)
WHERE genre <> ''
QUALIFY position <= 10
