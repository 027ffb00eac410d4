"""Data quality jobs that check the stored tables before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.ratings import RATING_COLUMNS
from ratinglab.functions.vectors import is_finite
from ratinglab.operators.audits import (
    audit_ratings,
    profile_columns,
    whole_number_check,
)
from ratinglab.operators.features import join_movies_to_aggregates
from ratinglab.sources.lines import DECIMAL_PATTERN, DELIMITER, is_full_match
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import read_table


def ratings_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values, duplicates, unmatched ids and ambiguous titles. Writes the `report`."""
    outputs = Outputs.of_job(spark, "ratings_audit", out_dir)
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return outputs.write("report", audit_ratings(ratings, movies))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and the row, null and distinct counts per column of ratings joined to movies.

    Text columns are profiled per movie, weighted by row count, to avoid materializing the join.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    text_cols = ["title", "genres"]
    per_movie = join_movies_to_aggregates(
        ratings.groupBy("movie_id").count(), movies, *text_cols
    )
    return profile_columns(ratings, RATING_COLUMNS).union(
        profile_columns(per_movie, text_cols, "count")
    )


def all_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether raw movie ids and stored ratings can be represented as integers.

    Ids are checked as strings, since casting a long id to double would lose its fractional part.
    """
    id_text = F.substring_index("raw_line", DELIMITER, 1)
    id_is_integer = F.when(
        is_full_match(id_text, DECIMAL_PATTERN), ~id_text.rlike(r"\.0*[1-9]")
    )
    rating = F.col("rating")
    rating_is_integer = F.when(is_finite(rating), rating == F.rint(rating))
    id_check = whole_number_check(
        read_table(spark, data_dir, "movie_lines"), "movie_id", id_is_integer
    )
    rating_check = whole_number_check(
        read_table(spark, data_dir, "ratings"), "rating", rating_is_integer
    )
    return id_check.union(rating_check)
