-- The latest stored or delivered rating of each pair, compared with the latest stored one.
-- uses: latest_ratings, read_ratings
WITH merged AS (
    SELECT * FROM (SELECT * FROM usable_ratings UNION ALL SELECT * FROM read_ratings)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)
SELECT merged.*,
       CASE WHEN stored.rating IS NULL THEN 'inserted'
            WHEN stored.rating = merged.rating AND stored.ts IS NOT DISTINCT FROM merged.ts
                THEN 'unchanged'
            ELSE 'updated' END AS status
FROM merged LEFT JOIN latest_ratings AS stored USING (user_id, movie_id)
