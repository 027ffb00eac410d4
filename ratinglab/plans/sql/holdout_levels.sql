-- The rows that each of the three nested holdouts starts from, and what it does with them.
-- uses: usable_ratings
WITH RECURSIVE levels AS (
    SELECT 0 AS seed, *, 0 AS stratum, 'kept' AS status FROM usable_ratings
    UNION ALL (
        WITH remaining AS (
            SELECT seed + 1 AS seed, user_id, movie_id, rating, ts
            FROM levels WHERE status <> 'held' AND seed < 3),
        cuts AS (
            SELECT min(rating) AS least,
                   list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartiles
            FROM remaining),
        stratified AS (
            SELECT remaining.*,
                   len([q FOR q IN quartiles IF q > least AND q < rating])::INT AS stratum
            FROM remaining, cuts),
        marked AS (
            SELECT *, row_number() OVER (
                          PARTITION BY stratum
                          ORDER BY md5(concat_ws(':', seed, user_id, movie_id)),
                                   ts NULLS LAST, rating
                      ) <= (count(*) OVER (PARTITION BY stratum) + 4) // 5 AS drawn
            FROM stratified)
        SELECT seed, user_id, movie_id, rating, ts, stratum,
               CASE WHEN NOT drawn THEN 'kept'
                    WHEN bool_and(drawn) OVER (PARTITION BY user_id) THEN 'returned'
                    WHEN bool_and(drawn) OVER (PARTITION BY movie_id) THEN 'returned'
                    ELSE 'held' END
        FROM marked))
SELECT * FROM levels WHERE seed > 0
