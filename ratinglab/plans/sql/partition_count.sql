-- Every usable rating with the sizes of its user, movie and title.
-- uses: usable_ratings
SELECT user_id, movie_id, rating, ts,
       count(*) OVER (PARTITION BY user_id) AS n_user,
       count(*) OVER (PARTITION BY movie_id) AS n_movie,
       count(*) OVER (PARTITION BY title) AS n_title
FROM usable_ratings LEFT JOIN movies USING (movie_id)
