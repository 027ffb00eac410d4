-- Every rating line with its numbers and the first fault found in it.
WITH cut AS (SELECT *, string_split(raw_line, '::') AS fields FROM rating_lines)
SELECT line_id, delivery,
       try_cast(fields[1] AS BIGINT) AS user_id,
       try_cast(fields[2] AS BIGINT) AS movie_id,
       try_cast(fields[3] AS DOUBLE) AS rating,
       try_cast(fields[4] AS BIGINT) AS ts,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'bad_id'
            WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
            WHEN NOT regexp_full_match(fields[4], '[0-9]{1,10}') THEN 'bad_ts'
            WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
       END AS fault
FROM cut
