-- Ever finer grids of eleven movie penalties, each around the best of the one before.
-- uses: nested_splits
WITH RECURSIVE centred AS (
    SELECT split, movie_id, rating - avg(rating) OVER () AS e
    FROM nested_splits WHERE split IN ('fit', 'tune')),
tuning AS (
    SELECT e, sum(e) FILTER (split = 'fit') OVER same AS total,
           count(*) FILTER (split = 'fit') OVER same AS n
    FROM centred WINDOW same AS (PARTITION BY movie_id) QUALIFY split = 'tune'),
grids AS (
    SELECT 0 AS round_no, 0 AS position, 50::DOUBLE AS reg, 0::DOUBLE AS rmse, true AS best,
           50::DOUBLE AS spacing
    UNION ALL (
        WITH ranges AS (
            SELECT round_no + 1 AS next_no, greatest(reg - spacing, 0) AS low, reg + spacing AS high
            FROM grids WHERE best AND spacing > 0.25),
        errors AS (
            SELECT next_no, i, low + (high - low) * i / 10 AS penalty, (high - low) / 10 AS gap,
                   sqrt(avg((e - total / (n + low + (high - low) * i / 10)) ^ 2)) AS error
            FROM ranges, range(11) AS steps(i), tuning
            GROUP BY ALL)
        SELECT next_no, i + 1, penalty, error,
               row_number() OVER (ORDER BY round(error, 12), penalty) = 1, gap
        FROM errors))
SELECT round_no, position, reg, rmse, best FROM grids WHERE round_no > 0
