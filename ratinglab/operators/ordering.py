"""Ranks and running totals that avoid moving a whole table or large group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.operators.lookup import dimension, lookup
from ratinglab.runtime import literal_array
from ratinglab.sources.storage import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with consecutive 1-based row numbers, sorted by `order_by`.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    the preceding partitions. Long runs of ties are split by source partition to avoid skew.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, n_rows, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += n_rows
    row_number = F.col("_serial") + literal_array(offsets, "BIGINT")[F.col("_range")]
    return sorted_df.select(*df.columns, row_number.alias(name))


def number_within_groups(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[Column | str],
    name: str,
    window_rows: int,
) -> DataFrame:
    """Like `number_rows`, but restart at 1 for each value of `group_by`. `df` is read twice.

    Groups of up to `window_rows` are numbered by a window, and larger ones by a distributed sort.
    """
    sizes = df.groupBy(group_by).agg(F.count("*").alias("_size"))
    large_groups = dimension(
        sizes.where(F.col("_size") > window_rows), group_by, null_is_key=True
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_by).orderBy(*order_by))
        .cast("bigint")
    )
    if not large_groups.n_rows:
        return df.withColumn(name, row_number)
    ranked = number_rows(large_groups.matching(df), [group_by, *order_by], name)
    group_offsets = ranked.groupBy(group_by).agg(F.min(name).alias("_first"))
    with_offsets = lookup(ranked, dimension(group_offsets, group_by, null_is_key=True))
    large_group_rows = with_offsets.select(
        *df.columns, F.col(name) - F.col("_first") + 1
    )
    return (
        large_groups.not_matching(df)
        .withColumn(name, row_number)
        .union(large_group_rows)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group by `order_by`, with their 1-based `position`.

    Spark also applies the limit before the shuffle, so each partition sends at most `k` per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    slice_width: int,
) -> DataFrame:
    """Add `<column>_before`: the sum over the group's rows with a smaller `order_by`, or 0.

    `df` must have one row per group and integer `order_by` value. These values are bucketed into
    slices of `slice_width`. Running sums are computed within each slice and separately over slice
    totals, so window size is bounded by the slice width or the number of slices in a group.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order_by) / slice_width))
    preceding = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(order_by)
        .rowsBetween(*preceding)
    )
    group_window = (
        Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(*preceding)
    )

    # Each slice gets an offset row with the sum of earlier slices. Its null `order_by` sorts first.
    slice_offsets = sliced.groupBy(*group_by, "_slice").agg(
        *(
            F.coalesce(F.sum(F.sum(c)).over(group_window), F.lit(0)).alias(c)
            for c in columns
        )
    )
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns({f"{c}_before": F.sum(c).over(slice_window) for c in columns})
        .where(F.col(order_by).isNotNull())
        .drop("_slice")
    )
