"""Deterministic sampling: the same seed selects the same rows regardless of input partitioning.

Stratified sampling orders each rating stratum by a seeded hash digest and takes the leading
fraction, so sample sizes are exact. No full sort is needed: a histogram of the digests' first byte
locates the bucket containing each stratum's cutoff, and only that bucket is ranked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.ordering import number_rows
from ratinglab.operators.quantiles import summarise
from ratinglab.runtime import literal_array, shuffle_partitions
from ratinglab.sources.storage import CheckpointManager, scratch_table

DEFAULT_SAMPLE_FRACTION = 0.2

# Up to this many sort keys, the boundary buckets are ranked without a distributed sort.
MAX_LOCAL_KEYS = 50_000

# Maximum number of duplicates of a row that a task generates in one chunk.
COPIES_PER_RUN = 10_000

_BUCKET_RANGE = 16 * 16
_SORT_KEY_TYPE = "STRUCT<digest: STRING, undated: BOOLEAN, ts: BIGINT, rating: DOUBLE, serial: BIGINT>"


def stratified_sample(
    ratings: DataFrame, share: float = DEFAULT_SAMPLE_FRACTION, seed: int = 1
) -> DataFrame:
    """Add a rating-quartile `stratum` and flag `share` of each stratum, rounded up, as `drawn`.

    Rows are sampled individually, so exact duplicates are not selected or excluded as a group.
    """
    # Hashing skips nulls, so without the null flag `ts` and `_copy` values could be confused.
    row_hash = F.xxhash64(F.lit(seed), *ratings.columns, F.isnull("ts"), "_copy")
    digest = F.lpad(F.hex(row_hash), 16, "0")
    prepared_df = prepare_sampling(number_duplicates(ratings), digest)
    plan = plan_sample(prepared_df, digest, share)
    return prepared_df.select(*ratings.columns, plan.stratum, plan.drawn)


def assign_random_folds(df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a 0-based `fold`. Duplicate rows are assigned independently to keep folds balanced."""
    if folds == 1:
        return df.withColumn("fold", F.lit(0))
    fold = F.pmod(F.xxhash64(F.lit(seed), *df.columns, "_copy"), F.lit(folds))
    return number_duplicates(df).select(*df.columns, fold.cast("int").alias("fold"))


def user_is_sampled(share: float, seed: int) -> Column:
    """Return a predicate matching all rows of about `share` of users, regardless of id or activity."""
    resolution = 1 << 32
    return F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(resolution)) < int(
        share * resolution
    )


class SamplePlan(NamedTuple):
    """Row-level expressions that select a sample from `n_rows` rows without a shuffle.

    `is_near` is a prefilter, much cheaper than `drawn`, matching all sampled rows and few others.
    """

    stratum: Column
    drawn: Column
    is_near: Column
    n_rows: int


def prepare_sampling(ratings: DataFrame, *digests: Column) -> DataFrame:
    """Materialise the rows with a `_serial` tiebreaker and `_buckets` for up to four samples.

    Each digest maps to one of 256 buckets, which preserve the order of the expensive hex digests.
    """
    buckets = (_hex_digit(digest, 1) * 16 + _hex_digit(digest, 2) for digest in digests)
    packed_buckets = sum(
        bucket.cast("long") * _BUCKET_RANGE**i for i, bucket in enumerate(buckets)
    )
    columns = {"_serial": F.monotonically_increasing_id(), "_buckets": packed_buckets}
    return scratch_table(ratings.withColumns(columns))


def advance_to_next_sample(prepared_df: DataFrame) -> DataFrame:
    """Shift `_buckets` to the next digest that was passed to `prepare_sampling`."""
    return prepared_df.withColumn("_buckets", F.expr(f"_buckets DIV {_BUCKET_RANGE}"))


def plan_sample(prepared_df: DataFrame, digest: Column, share: float) -> SamplePlan:
    """Build a plan that selects the first `share` of each stratum, ordered by `digest`.

    Ties are broken by ascending timestamp, nulls last, and then by rating.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    # One count by rating and bucket gives both the quartiles and each stratum's histogram.
    bucket = F.col("_buckets") % _BUCKET_RANGE
    checkpoints = CheckpointManager()
    counts_df = checkpoints.add(
        prepared_df.groupBy("rating", bucket.alias("bucket")).count()
    )
    cuts = _stratum_cuts(counts_df)
    stratum = F.expr(" + ".join(["0", *(f"int(rating > {cut!r}D)" for cut in cuts)]))
    stratified_df, counts_df = (
        df.withColumn("stratum", stratum) for df in (prepared_df, counts_df)
    )

    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for index, bucket_id, size in (
        counts_df.groupBy("stratum", "bucket").sum("count").collect()
    ):
        histograms[index][bucket_id] = size
    checkpoints.clear()
    boundaries = [
        _find_boundary(histograms[index], share) for index in range(len(cuts) + 1)
    ]

    cutoff_bucket = F.get(
        literal_array((boundary.bucket for boundary in boundaries), "INT"), stratum
    )
    on_boundary = bucket == cutoff_bucket
    sort_key = F.struct(digest, F.isnull("ts"), "ts", "rating", "_serial").cast(
        _SORT_KEY_TYPE
    )
    keys_df = stratified_df.where(on_boundary).select("stratum", sort_key.alias("key"))
    cutoff_key = F.get(
        literal_array(_find_cutoff_keys(keys_df, boundaries), _SORT_KEY_TYPE), stratum
    )
    is_sampled = F.when(on_boundary, sort_key <= cutoff_key).otherwise(
        bucket < cutoff_bucket
    )
    n_rows = sum(sum(histogram.values()) for histogram in histograms.values())
    return SamplePlan(
        stratum.alias("stratum"),
        is_sampled.alias("drawn"),
        bucket <= cutoff_bucket,
        n_rows,
    )


class _SampleBoundary(NamedTuple):
    """The bucket containing a stratum's cutoff, with its total and sampled row counts."""

    bucket: int = -1
    size: int = 0
    drawn: int = 0


def _hex_digit(digest: Column, position: int) -> Column:
    """Decode a hex digit from its ASCII code. Upper- and lowercase letters both have bit 6 set."""
    code = F.ascii(F.substring(digest, position, 1))
    return code.bitwiseAND(15) + 9 * F.shiftright(code, 6)


def _stratum_cuts(counts_df: DataFrame) -> list[float]:
    """Return the distinct quartiles above the minimum rating, as inclusive stratum upper bounds."""
    summary = summarise(counts_df, "rating", weight="count")
    return sorted({summary.q1, summary.median, summary.q3} - {summary.min})


def _find_boundary(bucket_sizes: dict[int, int], share: float) -> _SampleBoundary:
    remaining = math.ceil(sum(bucket_sizes.values()) * Fraction(str(share)))
    for bucket, size in sorted(bucket_sizes.items()):
        if remaining <= size:
            return _SampleBoundary(bucket, size, remaining)
        remaining -= size
    return _SampleBoundary()


def _find_cutoff_keys(
    keys: DataFrame, boundaries: Sequence[_SampleBoundary]
) -> list[dict | None]:
    """Return the sort key of each stratum's last sampled row, given the boundary buckets' keys."""
    *offsets, n_keys = accumulate((boundary.size for boundary in boundaries), initial=0)
    ranks = [
        offsets[index] + boundary.drawn
        for index, boundary in enumerate(boundaries)
        if boundary.size
    ]
    if n_keys <= MAX_LOCAL_KEYS:
        sorted_keys = sorted(keys.collect())
        cutoffs = dict(sorted_keys[rank - 1] for rank in ranks)
    else:
        ranked_df = number_rows(keys, keys.columns, "rank")
        cutoffs = dict(
            ranked_df.where(F.col("rank").isin(ranks)).drop("rank").collect()
        )
    return [
        cutoffs[index].asDict() if index in cutoffs else None
        for index in range(len(boundaries))
    ]


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add `_copy`, a 1-based index among identical rows, by counting and then exploding them."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    chunks_df = counts_df.withColumn(
        "_first", F.expr(f"explode(sequence(1, _n, {COPIES_PER_RUN}))")
    )
    is_skewed = F.col("_n") > COPIES_PER_RUN
    skewed_df = chunks_df.where(is_skewed).repartition(
        shuffle_partitions(df.sparkSession)
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _n))) AS _copy"
    )
    return chunks_df.where(~is_skewed).union(skewed_df).select(*df.columns, copy_index)
