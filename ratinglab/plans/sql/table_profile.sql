-- Rows, nulls and distinct values of each column of ratings joined to movies.
WITH cells AS (
    SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
           unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
           unnest([user_id::TEXT, movie_id::TEXT, rating::TEXT, ts::TEXT, title, genres]) AS cell
    FROM ratings LEFT JOIN movies USING (movie_id))
SELECT column_name, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) + (n_null > 0)::BIGINT AS n_distinct
FROM cells
GROUP BY column_name, data_type
