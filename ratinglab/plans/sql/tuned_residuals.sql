-- The dev rows after each tuned stage: the residual `e` and that stage's error `curve`, best first.
-- The mean and the finished stages come from the splits in the table used as `frozen_on`.
-- uses: nested_splits, movie_features
WITH RECURSIVE grids(stage_no, reg) AS (
    SELECT 1, 0.25::DOUBLE * i FROM range(21) AS steps(i)
    UNION ALL SELECT 2, 3 + 0.25 * i FROM range(21) AS steps(i)
    UNION ALL SELECT 3, 500 + 100 * i FROM range(16) AS steps(i)
    UNION ALL SELECT 4, 30 + 5 * i FROM range(5) AS steps(i)),
dev AS (
    SELECT split, rating, split IN (SELECT split FROM frozen_on) AS freezes,
           [movie_id::TEXT, user_id::TEXT, coalesce(genre_key, ''), age::TEXT] AS keys
    FROM nested_splits LEFT JOIN movie_features USING (movie_id)
    WHERE split <> 'validation'),
stages AS (
    SELECT 0 AS stage_no, split, freezes, keys,
           rating - avg(rating) FILTER (freezes) OVER () AS e,
           NULL::STRUCT(reg DOUBLE, rmse DOUBLE)[] AS curve
    FROM dev
    UNION ALL (
        WITH sums AS (
            SELECT stage_no + 1 AS next_no, split, freezes, keys, e,
                   sum(e) FILTER (split = 'fit') OVER same AS fit_total,
                   count(*) FILTER (split = 'fit') OVER same AS fit_n,
                   sum(e) FILTER (freezes) OVER same AS frozen_total,
                   count(*) FILTER (freezes) OVER same AS frozen_n
            FROM stages WHERE stage_no < 4
            WINDOW same AS (PARTITION BY keys[stage_no + 1])),
        errors AS (
            SELECT reg, sqrt(avg((e - fit_total / (fit_n + reg)) ^ 2)) AS rmse
            FROM sums JOIN grids ON grids.stage_no = next_no
            WHERE split = 'tune' GROUP BY reg),
        ranked AS (
            SELECT list({reg: reg, rmse: rmse} ORDER BY round(rmse, 12), reg) AS points FROM errors)
        SELECT next_no, split, freezes, keys, e - frozen_total / (frozen_n + points[1].reg), points
        FROM sums, ranked))
SELECT * FROM stages WHERE stage_no > 0
