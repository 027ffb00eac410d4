-- The groups of one to five leading genres.
-- uses: usable_ratings
SELECT depth::INT AS depth,
       array_to_string(string_split(genres, '|')[1:depth], '|') AS genre_prefix,
       count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM usable_ratings LEFT JOIN movies USING (movie_id), range(1, 6) AS depths(depth)
GROUP BY ALL
