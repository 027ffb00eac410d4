-- The groups and the spread that are left on dev as genre lists are shortened.
-- uses: nested_splits
WITH methods(method, depth) AS (
    VALUES ('Genres', -1), ('5 Genres', 5), ('4 Genres', 4),
           ('3 Genres', 3), ('2 Genres', 2), ('1 Genre', 1)),
means AS (
    SELECT method, string_split(genres, '|')[1:depth] AS parts, avg(rating) AS mean
    FROM nested_splits LEFT JOIN movies USING (movie_id), methods
    WHERE split <> 'validation'
    GROUP BY ALL),
spreads AS (SELECT method, count(*) AS dim, stddev_samp(mean) AS sd FROM means GROUP BY method)
SELECT cut.*,
       round_even(100 * (whole.dim - cut.dim) / whole.dim, 0)::INT AS dim_loss_pct,
       round_even(100 * (1 - cut.sd / nullif(whole.sd, 0)), 0)::INT AS sd_loss_pct
FROM spreads AS cut, spreads AS whole
WHERE whole.method = 'Genres'
