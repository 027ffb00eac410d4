-- The sound training triplets and scoring pairs.
WITH cut AS (SELECT string_split(raw_line, ' ') AS fields FROM triplet_lines)
SELECT CASE len(fields) WHEN 3 THEN 'train' ELSE 'score' END AS kind,
       try_cast(fields[1] AS BIGINT) AS user_id,
       try_cast(fields[2] AS BIGINT) AS movie_id,
       try_cast(fields[3] AS DOUBLE) AS rating
FROM cut
WHERE regexp_full_match(fields[1], '[0-9]{1,18}') AND user_id >= 1
  AND regexp_full_match(fields[2], '[0-9]{1,18}') AND movie_id >= 1
  AND (len(fields) = 2
       OR len(fields) = 3 AND regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?')
          AND rating BETWEEN 0.5 AND 5)
