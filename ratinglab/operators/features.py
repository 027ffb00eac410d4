"""Movie and time features. Titles and genres are parsed once per movie, never once per rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.catalogue import (
    AS_OF_YEAR,
    MAX_GENRE_DEPTH,
    genre_key,
    split_genres,
    movie_age,
    release_year,
)
from ratinglab.functions.utc import utc_date_text, utc_time_text
from ratinglab.operators.lookup import Dimension, dimension, lookup

GENRE_COLUMNS = tuple(f"genre{position}" for position in range(1, MAX_GENRE_DEPTH + 1))


def with_movie_features(movies: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add `genre1` to `genre5`, `year`, `age`, `n_genres` and `genre_key` to a catalogue."""
    genres = split_genres()
    return movies.withColumns(
        {
            **{name: F.get(genres, index) for index, name in enumerate(GENRE_COLUMNS)},
            "year": release_year(),
            "age": movie_age(as_of_year=as_of_year),
            "n_genres": F.array_size(genres),
            "genre_key": genre_key(),
        }
    )


def build_movie_dimension(
    movies: DataFrame, *columns: str, as_of_year: int = AS_OF_YEAR
) -> Dimension:
    """Build a dimension keyed by `movie_id` with the given catalogue and feature columns."""
    features = with_movie_features(movies, as_of_year)
    return dimension(features.select("movie_id", *columns), "movie_id")


def join_movies(
    df: DataFrame, movies: Dimension, *extra_dimensions: Dimension
) -> DataFrame:
    """Left join `df` to `movies` and any extra dimensions. Unknown movies get `genre_key` `''`."""
    return _fill_missing_genre(lookup(df, movies, *extra_dimensions))


def join_movies_to_aggregates(
    aggregates: DataFrame, movies: DataFrame, *columns: str
) -> DataFrame:
    """Like `join_movies`, for a table that is already aggregated to a few rows per movie."""
    features = with_movie_features(movies).select("movie_id", *columns)
    return _fill_missing_genre(aggregates.join(features, "movie_id", "left"))


def with_time_features(df: DataFrame) -> DataFrame:
    """Add `date` and `time` columns by formatting `ts` in UTC."""
    return df.withColumns({"date": utc_date_text(), "time": utc_time_text()})


def _fill_missing_genre(df: DataFrame) -> DataFrame:
    return df.fillna({"genre_key": ""}) if "genre_key" in df.columns else df
