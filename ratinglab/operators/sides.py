"""The user and movie sides of a rating. Each side's tables are keyed by `<side>_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("user", "movie")


def union_sides(
    users_df: DataFrame, movies_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union a per-user and a per-movie DataFrame into one keyed by `side` and `id`."""
    keyed_users_df, keyed_movies_df = (
        df.select(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), *columns)
        for side, df in zip(SIDES, (users_df, movies_df), strict=True)
    )
    return keyed_users_df.union(keyed_movies_df)
