-- The mean train rating by movie age.
-- uses: nested_splits, movie_features
WITH ages AS (
    SELECT age, count(*) AS n, avg(rating) AS mean_rating, n > 1000 AS kept
    FROM nested_splits LEFT JOIN movie_features USING (movie_id)
    WHERE split IN ('fit', 'tune')
    GROUP BY age)
SELECT *, (SELECT stddev_samp(mean_rating) FROM ages WHERE kept) AS sd_of_means FROM ages
