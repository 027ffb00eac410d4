-- Whether the delivered movie ids, and the stored ratings, are all whole.
WITH ids AS (SELECT string_split(raw_line, '::')[1] AS id FROM movie_lines),
judged AS (
    SELECT 'movie_id' AS column_name,
           regexp_full_match(id, '[0-9]+(\.[0-9]+)?') AS is_number,
           regexp_full_match(id, '[0-9]+(\.0+)?') AS is_whole
    FROM ids
    UNION ALL
    SELECT 'rating', coalesce(isfinite(rating), false), rating = floor(rating) FROM ratings)
SELECT column_name,
       count(*) FILTER (is_number) AS n_numbers,
       count(*) FILTER (NOT is_number) AS n_other,
       count(*) FILTER (is_number AND NOT is_whole) AS n_fractional,
       n_fractional = 0 AS all_whole
FROM judged
GROUP BY column_name
