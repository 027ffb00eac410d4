"""The space-separated text interchange format used by matrix factorization tools.

These readers are for files exported by this library and fail fast on malformed lines. For external
files, use `lines.parse_triplet_lines`, which quarantines invalid lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS, format_rating

PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"
TRIPLET_SCHEMA = f"{PAIR_SCHEMA}, rating DOUBLE"


def triplet_lines(
    ratings: DataFrame, id_columns: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """A `raw_line` of the form `user movie rating` for each row."""
    return ratings.select(
        F.concat_ws(" ", *id_columns, format_rating()).alias("raw_line")
    )


def format_pair_lines(pairs: DataFrame) -> DataFrame:
    """Format each row as `user movie` in a `raw_line` column, omitting any rating."""
    return pairs.select(F.concat_ws(" ", *PAIR_KEYS).alias("raw_line"))


def import_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the format produced by `triplet_lines`."""
    return spark.read.csv(path, schema=TRIPLET_SCHEMA, sep=" ", mode="FAILFAST")


def import_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the format produced by `format_pair_lines`."""
    return spark.read.csv(path, schema=PAIR_SCHEMA, sep=" ", mode="FAILFAST")
