"""Input tables, each stored in the data directory as a `<name>.parquet` file or directory.

Tables of raw lines can also be supplied as the original text files; see `TEXT_FILES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.ratings import is_valid_rating
from ratinglab.runtime import task_slots
from ratinglab.sources.lines import with_line_ids, read_lines
from ratinglab.sources.storage import join_path, exists

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_lines": "line_id BIGINT, delivery INT, raw_line STRING",
    "movie_lines": "line_id BIGINT, raw_line STRING",
    "triplet_lines": "line_id BIGINT, raw_line STRING",
    "score_pairs": "pair_id BIGINT, user_id BIGINT, movie_id BIGINT",
    "user_factors": "user_id BIGINT, factors ARRAY<FLOAT>",
    "movie_factors": "movie_id BIGINT, factors ARRAY<FLOAT>",
}
TEXT_FILES = {
    "rating_lines": "ratings.dat",
    "movie_lines": "movies.dat",
    "triplet_lines": "triplets.txt",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table `name`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set `spread` before expensive per-row processing to repartition a table with too few partitions
    across all task slots. Large tables already have enough partitions and are not shuffled.
    """
    if name in TEXT_FILES and not exists(spark, table_path(data_dir, name)):
        return _read_text_table(spark, join_path(data_dir, TEXT_FILES[name]), name)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if spread and 2 * df.rdd.getNumPartitions() <= task_slots(spark):
        return df.repartition(task_slots(spark), "_metadata.row_index")
    return df


def read_valid_ratings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the ratings that are valid on the rating scale, without deduplicating."""
    return read_table(spark, data_dir, "ratings", spread).where(is_valid_rating())


def _read_text_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read text files as a single delivery. Sort only the catalogue, where line order matters."""
    lines = read_lines(spark, location)
    if name == "movie_lines":
        return with_line_ids(lines)
    delivery_columns = [F.lit(1).alias("delivery")] if name == "rating_lines" else []
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), *delivery_columns, "raw_line"
    )
