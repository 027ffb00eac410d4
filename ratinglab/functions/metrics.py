"""Expressions for prediction errors and regularized means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def residual(prediction_col: str = "prediction") -> Column:
    """Return the signed error: rating minus prediction."""
    return F.col("rating") - F.col(prediction_col)


def absolute_error(prediction_col: str = "prediction") -> Column:
    """Return the absolute difference between the rating and the prediction."""
    return F.abs(residual(prediction_col))


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values to their root mean square."""
    return F.sqrt(F.avg(value * value))


def regularized_bias(
    total: Column, n: Column, mu: Column | float, penalty: float
) -> Column:
    """Return the bias from `mu` of `n` ratings summing to `total`, shrunk toward 0 for low `n`."""
    return (total - n * mu) / (n + penalty)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point summation order does not affect tie-breaking."""
    return F.round(score, RANKING_DECIMALS)
