"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrames.

Sizes are pre-aggregated per source before the shuffle and the rates are joined back with a
size-aware lookup, so a source that dominates the corpus never ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.columns import (
    passthrough_struct,
    other_columns,
    sanitize_text,
    uniform_hash,
    word_count,
)
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.ordering import number_rows
from ratinglab.runtime import literal_array, literal_table
from ratinglab.sources.storage import checkpoint, scratch_table

PLAN_COLUMNS = ("size", "source_size", "target", "rate", "n_copies")

# A document is large if its size exceeds its source's total size divided by this value.
LARGE_DOC_DIVISOR = 10_000


@dataclass(frozen=True)
class Mixture:
    """Target composition of the data mix.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence
    of weights assigned round-robin to the sources in code point order, nulls last. The sources
    share `budget` times the corpus size, and each sampling rate is capped at `max_rate`.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5.0, 2.0, 1.0)
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError("A mixture needs weights and no negative number")


def plan_mix(
    docs: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None
) -> DataFrame:
    """Add each row's `size` and `n_copies`, and its source's `source_size`, `target` and `rate`.

    `n_copies` is the integer part of the rate, plus one with probability equal to the fractional
    part. The draw is a hash of `doc_id`, so reruns are deterministic and rows with the same id, or
    with null ids, share a draw.

    A few large documents could push a source far from its target, so they use systematic sampling
    instead of independent draws. In size order, their draws are spaced by the rate's fractional
    part, starting from a hash of the source. Each document keeps exactly the same probability, but
    long and short documents are selected proportionally.

    `size` defaults to the word count of `text`; null counts as 0. A null source is treated as a
    separate source, and a source of size 0 gets rate 0. Other columns are preserved unless they
    collide with a result column. Empty input produces empty output.
    """
    size = (
        word_count(sanitize_text())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    sized_docs = docs.select(
        passthrough_struct(docs, *PLAN_COLUMNS),
        F.xxhash64("doc_id").alias("draw_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
    )
    sizes = scratch_table(sized_docs.drop("row"))
    source_totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_rates(_with_weights(source_totals, mixture), mixture)
    rates = dimension(sources, "source", null_is_key=True)
    seed = F.lit(mixture.seed).cast("long")
    plan = lookup(
        sized_docs, rates, _compute_large_doc_draws(lookup(sizes, rates), seed)
    )
    draw = F.coalesce("draw", uniform_hash(F.col("draw_id"), seed))
    n_copies = (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int")
    return plan.withColumn("n_copies", n_copies).select("row.*", *PLAN_COLUMNS)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan `n_copies` times, adding a zero-based `copy` index."""
    copy_index = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy")
    return plan.where("n_copies > 0").select(*other_columns(plan, "copy"), copy_index)


def _compute_large_doc_draws(docs_with_rates: DataFrame, seed: Column) -> Dimension:
    """Compute `draw` for large documents. Each source has fewer than `LARGE_DOC_DIVISOR`."""
    large_rows = docs_with_rates.where(
        F.col("size") * LARGE_DOC_DIVISOR > F.col("source_size")
    )
    large_docs = large_rows.groupBy("source", "draw_id", "rate").agg(
        F.sum("size").alias("size")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("source").orderBy("size", "draw_id")
    )
    draw = (
        (uniform_hash(F.col("source"), seed) + size_rank * F.col("rate")) % 1
    ).alias("draw")
    join_keys = ("source", "draw_id")
    return dimension(large_docs.select(*join_keys, draw), *join_keys, null_is_key=True)


def _with_weights(source_totals: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        schema = "source STRING, weight DOUBLE"
        source_weights = literal_table(
            source_totals.sparkSession, mixture.weights.items(), schema
        )
        weighted = lookup(
            source_totals, dimension(source_weights, "source", null_is_key=True)
        )
        return checkpoint(weighted.fillna({"weight": 0.0}))
    ranked = number_rows(
        checkpoint(source_totals), [F.asc_nulls_last("source")], "place"
    )
    weight_index = ((F.col("place") - 1) % len(mixture.weights)).cast("int")
    return ranked.withColumn(
        "weight", literal_array(mixture.weights, "DOUBLE")[weight_index]
    )


def _with_rates(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `target` and `rate` by water-filling: uncapped sources absorb the excess by weight."""
    size_cap = F.col("source_size") * float(mixture.max_rate)
    target_per_weight, n_capped = 0.0, None
    while True:
        is_capped = size_cap <= target_per_weight * F.col("weight")
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, size_cap).otherwise(0.0)).alias("spent"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            break
        n_capped = stats.n_full
        target_per_weight = max(
            target_per_weight,
            (mixture.budget * stats.size - stats.spent) / stats.open_weight,
        )
    target = F.least(size_cap, target_per_weight * F.col("weight"))
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
