-- The catalogue lines that have a whole-numbered id.
WITH cut AS (SELECT line_id, string_split(raw_line, '::') AS fields FROM movie_lines)
SELECT line_id,
       try_cast(split_part(fields[1], '.', 1) AS BIGINT) AS movie_id,
       coalesce(fields[2], '') AS title,
       coalesce(array_to_string(fields[3:], '::'), '') AS genres
FROM cut
WHERE regexp_full_match(fields[1], '[0-9]{1,18}(\.0+)?')
