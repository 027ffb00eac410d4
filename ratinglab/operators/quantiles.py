"""Exact quantiles without sorting or collecting the values.

Spark's exact `percentile` sends every distinct value to a single task. This module instead builds
a histogram with a bounded number of bins, and each further pass refines only the bins containing a
target rank. A low-cardinality column, such as a rating, needs only one pass.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.vectors import is_finite

QUARTILE_LEVELS = (0.25, 0.5, 0.75)
SUMMARY_SCHEMA = (
    "n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, mean DOUBLE, q3 DOUBLE, max DOUBLE"
)
BINS_PER_DOUBLING = 256
BINS_PER_REFINEMENT = 4096


class Summary(NamedTuple):
    """A column's count and six-number summary. All fields but `n` are None for empty input."""

    n: int
    min: float | None = None
    q1: float | None = None
    median: float | None = None
    mean: float | None = None
    q3: float | None = None
    max: float | None = None


class _Bin(NamedTuple):
    low: float
    high: float
    size: int
    total: float


def summarise(
    df: DataFrame, column: Column | str, weight: str | None = None
) -> Summary:
    """Summarise the finite values of `column`, with optional frequency weights from `weight`.

    The quartile at level p is linearly interpolated at position 1 + (n - 1) p.
    """
    values_df = df.select(
        (F.col(column) if isinstance(column, str) else column)
        .cast("double")
        .alias("value"),
        (F.lit(1) if weight is None else F.col(weight)).alias("weight"),
    ).where(is_finite(F.col("value")))

    # Log-scale bins need no prior min or max, and the range of a double bounds their number.
    magnitude = F.floor(F.log2(F.abs("value")) * BINS_PER_DOUBLING)
    bins = _count_bins(values_df, F.signum("value"), magnitude)
    n = sum(bin_.size for bin_ in bins)
    if n == 0:
        return Summary(0)

    positions = [1 + (n - 1) * level for level in QUARTILE_LEVELS]
    ranks = sorted(
        {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    )
    value_by_rank = dict(
        zip(ranks, _find_values_at_ranks(values_df, bins, ranks), strict=True)
    )

    def interpolate(position: float) -> float:
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        return lower + (position % 1) * (upper - lower)

    q1, median, q3 = map(interpolate, positions)
    mean = math.fsum(bin_.total for bin_ in bins) / n
    return Summary(n, bins[0].low, q1, median, mean, q3, bins[-1].high)


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: Sequence[int]
) -> list[float]:
    """Return the values at `ranks`, refining their bins until each has one distinct value."""
    value = F.col("value")
    while True:
        cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
        target_bins = [bins[bisect_left(cumulative_counts, rank)] for rank in ranks]
        coarse_bins = sorted({bin_ for bin_ in target_bins if bin_.low < bin_.high})
        if not coarse_bins:
            return [bin_.low for bin_ in target_bins]
        conditions = [
            (value.between(bin_.low, bin_.high), bin_) for bin_ in coarse_bins
        ]
        low = F.coalesce(*(F.when(in_bin, bin_.low) for in_bin, bin_ in conditions))
        width = F.coalesce(
            *(F.when(in_bin, bin_.high - bin_.low) for in_bin, bin_ in conditions)
        )
        sub_bin = F.floor((value - low) / width * BINS_PER_REFINEMENT)
        refined_bins = _count_bins(values_df.where(low.isNotNull()), low, sub_bin)
        bins = sorted(
            [*(bin_ for bin_ in bins if bin_ not in coarse_bins), *refined_bins]
        )


def _count_bins(
    values_df: DataFrame, major_key: Column, minor_key: Column
) -> list[_Bin]:
    histogram_df = values_df.groupBy(
        major_key.alias("major"), minor_key.alias("minor")
    ).agg(
        F.min("value"), F.max("value"), F.sum("weight"), F.expr("sum(value * weight)")
    )
    return sorted(_Bin(*row) for row in histogram_df.drop("major", "minor").collect())
