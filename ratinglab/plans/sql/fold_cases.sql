-- One experiment per fold, which trains on the other four.
-- uses: usable_ratings
SELECT *, 'movie+user+genre+age' AS stages,
       ('0x' || md5(concat_ws(':', 4, user_id, movie_id))[1:8])::BIGINT % 5 + 1 <> experiment
           AS trains
FROM usable_ratings, range(1, 6) AS folds(experiment)
