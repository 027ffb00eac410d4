-- The features of the movies in whichever table is used as `catalogue`.
SELECT movie_id, title, genres,
       string_split(genres, '|') AS parts,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS year,
       2019 - year AS age,
       coalesce(array_to_string(parts[1:2], '-'), '') AS genre_key
FROM catalogue
