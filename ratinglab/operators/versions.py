"""Deduplicate and upsert ratings and catalogue entries, keeping the latest version.

Deduplication uses aggregates rather than window functions, so a key's versions are combined
map-side and any number of duplicates costs one shuffled row per partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS, recency_key
from ratinglab.operators.lookup import detect_hot_keys
from ratinglab.runtime import task_slots

# Target number of rows sorted by each merge task.
TASK_ROWS = 1_000_000


def get_latest_ratings(ratings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest `rating` and `ts` for each user-movie pair, plus any extra `aggregates`."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    pairs = ratings.groupBy(*PAIR_KEYS).agg(
        F.max(recency_key()).alias("latest"), *agg_exprs
    )
    return pairs.select(*PAIR_KEYS, "latest.rating", "latest.ts", *aggregates)


def merge_rating_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate like `get_latest_ratings`, tracking each pair's changes against a base table.

    Base rows must have `status` `unchanged` and incoming rows `inserted`. A base row becomes
    `updated` only if a strictly later version arrives. The result can be merged again.
    The input is sampled eagerly to plan the partitioning.
    """
    pairs = _aggregate_in_bounded_tasks(
        rows,
        F.max(recency_key(F.expr("status = 'unchanged' AS is_original"))).alias(
            "latest"
        ),
        F.expr("bool_and(status = 'inserted') AS is_new"),
    )
    status = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("latest.is_original"), "unchanged")
        .otherwise("updated")
    )
    return pairs.select(
        *PAIR_KEYS, "latest.rating", "latest.ts", status.alias("status")
    )


def merge_by_max_count(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for running aggregates that keeps each key's row with the max `n`."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*value_cols), "n").alias("newest")
        )
        return latest.select(*keys, "newest.*").select(*rows.columns)

    return merge


def get_latest_movies(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed movie lines by `movie_id`, keeping the row with the highest `line_id`."""
    latest = F.max(F.struct("line_id", "title", "genres")).alias("last")
    return (
        entries.groupBy("movie_id")
        .agg(latest)
        .select("movie_id", "last.title", "last.genres")
    )


def upsert_catalogue(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the `stored` catalogue and add each movie's change `status`."""
    old, new = (
        table.select("movie_id", F.struct("title", "genres").alias(name))
        for name, table in (("old", stored), ("new", updates))
    )
    current = F.coalesce("new", "old")
    status = (
        F.when(F.col("old").isNull(), "inserted")
        .when(current.eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, "movie_id", "full").withColumns(
        {"current": current, "status": status}
    )
    return merged.select("movie_id", "current.*", "status")


def _aggregate_in_bounded_tasks(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by user-movie pair in tasks of about `TASK_ROWS`, regardless of table or file size.

    Partial aggregation makes Spark sort an entire input split, even though most pairs occur only
    once. To avoid that, only hot keys are combined map-side and the rest are repartitioned first.
    """
    n_rows, is_hot_key = detect_hot_keys(rows, *PAIR_KEYS)
    if n_rows <= TASK_ROWS:
        return rows.groupBy(*PAIR_KEYS).agg(*aggregates)
    n_slots = task_slots(rows.sparkSession)
    n_partitions = n_slots * math.ceil(n_rows / TASK_ROWS / n_slots)
    subsets = rows.where(~is_hot_key).repartition(n_partitions, *PAIR_KEYS), rows.where(
        is_hot_key
    )
    regular_pairs, hot_pairs = (
        subset.groupBy(*PAIR_KEYS).agg(*aggregates) for subset in subsets
    )
    return regular_pairs.union(hot_pairs)
