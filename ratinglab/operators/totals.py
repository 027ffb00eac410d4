"""Per-movie rating counts and sums: sufficient for the movie effect and incrementally updatable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.metrics import regularized_bias

MOVIE_PENALTY = 2.5
TOTALS_SCHEMA = "movie_id BIGINT, n BIGINT, total DOUBLE"


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the rating count `n` and sum `total`, grouped by `keys`."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def roll_up_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up counts and sums to a coarser grain, avoiding an incorrect average of averages."""
    return totals_df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def with_shrunk_bias(totals_df: DataFrame, penalty: float = MOVIE_PENALTY) -> DataFrame:
    """Add the global mean `mu` and each row's regularized `bias`.

    `totals_df` is scanned twice, so materialize it first.
    """
    mu = totals_df.agg(F.sum("total") / F.sum("n")).scalar()
    bias = regularized_bias(F.col("total"), F.col("n"), F.col("mu"), penalty)
    return totals_df.withColumn("mu", mu).withColumn("bias", bias)
