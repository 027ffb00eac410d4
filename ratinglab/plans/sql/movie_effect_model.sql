-- The test rows, predicted by their movie's mean train rating.
-- uses: nested_splits
WITH means AS (
    SELECT movie_id, avg(rating) AS prediction
    FROM nested_splits WHERE split IN ('fit', 'tune') GROUP BY movie_id)
SELECT user_id, movie_id, rating, ts, prediction, abs(rating - prediction) AS error
FROM nested_splits LEFT JOIN means USING (movie_id)
WHERE split = 'test'
