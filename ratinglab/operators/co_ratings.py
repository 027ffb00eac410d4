"""Exact similarity between movies, over the users who rated both.

A self-join on user would shuffle every movie pair in every rating history. Instead, movies are
hash-partitioned into numbered stripes, each pair is assigned to the lower of its two stripes, and
each stripe returns sums only for pairs with enough common users. Histories are shuffled in
whichever form is cheaper:

* In a short history, most pairs go to different stripes. These are pre-aggregated map-side, so a
  task emits one packed partial sum per pair across all of its users.
* A longer history is sent once to each stripe it touches, sliced from that stripe onwards. This is
  at most one packed entry per pair plus one per rating, and far fewer for long histories.

The shuffle is many times larger than the ratings table, so stripes run in batches. Each batch
shuffles only its own input, checkpoints its sums and releases the shuffle before the next starts.

Skew is handled without dropping any users:

* Popular movies, whose raters' histories would fill much of a stripe, go in the last stripe, so
  their pairs with other movies are assigned elsewhere. That stripe is split by user and its partial
  sums are merged.
* Long histories are split into segments that are shuffled separately.
* A few heavy users, whose histories alone would make the matrix product dense, are excluded from
  the stripes. The common-user threshold is lowered by their count, and their contributions are
  added to the resulting pairs.

Neighbour correction needs only specific pairs, so it does not use stripes. A Bloom filter of those
pairs is broadcast to the history partitions, and only the sums of matching pairs are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.metrics import round_for_ranking, residual
from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.kernels.asked_pairs import (
    CO_RATING_SCHEMA,
    BLOOM_WORD_SCHEMA,
    PairBloomFilter,
)
from ratinglab.kernels.co_rating_sums import (
    PARTIAL_SUMS_SCHEMA,
    SUM_COLUMNS,
    SUMS_SCHEMA,
    history_sums,
    aggregate_stripe,
)
from ratinglab.operators.evaluation import SUPPORT_CUTOFF
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.ordering import top_per_group
from ratinglab.runtime import task_slots
from ratinglab.sources.storage import CheckpointManager, checkpoint, scratch_table

MIN_COMMON = SUPPORT_CUTOFF + 1
MIN_CORRELATION = 1e-9
STRIPE_ENTRIES = 4_000_000
BULK_HISTORY = 5_000
SEGMENT_RATINGS = 1024
SHORT_HISTORY = 32

# Approximate cap on the entries shuffled per batch, per rating in the full table. A batch still gets
# enough stripes to fill the task slots for the minimum number of waves.
BATCH_ENTRIES_PER_RATING = 16
MIN_WAVES_PER_BATCH = 4

# Bounds on ratings per map task. Tasks shrink to use idle task slots, but stay large enough to
# benefit from map-side aggregation.
MAX_TASK_RATINGS = 500_000
MIN_TASK_RATINGS = 50_000

# Bloom filter sizing: maximum requested pairs per 64-bit word, and maximum words per filter. Pairs
# that need a larger filter are processed in batches.
PAIRS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

# Variance this small relative to the sum of squares is rounding error and is treated as zero.
ZERO_VARIANCE_TOLERANCE = 1e-13

_SEGMENT_KEYS = ("user_id", "segment")
_PRODUCT_COLUMNS = ("xx", "yy", "xy")


def compute_co_rating_sums(cells: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """Return one row per unordered movie pair with at least `min_common` common users.

    `cells` has one `value` per user and movie and is read several times. The result has `movie_id`,
    `neighbour_id`, `n_common` and the sums `x`, `y`, `xx`, `yy` and `xy` over those users.
    """
    movie_counts = cells.groupBy("movie_id").count().where(F.col("count") >= min_common)
    cells = dimension(movie_counts, "movie_id").matching(cells)
    history_lengths = cells.groupBy("user_id").agg(F.count("*").alias("length"))
    users = dimension(history_lengths.where("length > 1"), "user_id")
    heavy_users = _find_heavy_users(users.frame, at_most=min_common // 2)

    regular_cells = lookup(
        cells, users.where(~F.col("user_id").isin(heavy_users)), how="inner"
    )
    history_slices, partial_sums, n_stripes, n_tasks, n_batches, checkpoints = (
        route_to_stripes(regular_cells)
    )

    def aggregate_batch(batch: int) -> DataFrame:
        def aggregate_group(
            key: tuple[pa.Scalar], stripe: pa.Table, partials: pa.Table
        ) -> pa.Table:
            has_all_users = key[0].as_py() * n_batches + batch < n_stripes
            return aggregate_stripe(
                stripe, partials, min_common - len(heavy_users) if has_all_users else 1
            )

        batch_slices, batch_partials = (
            rows.where(f"task % {n_batches} = {batch}")
            .withColumn("task", F.expr(f"int(task DIV {n_batches})"))
            .repartitionById(math.ceil(n_tasks / n_batches), "task")
            .groupBy("task")
            for rows in (history_slices, partial_sums)
        )
        return checkpoint(
            batch_slices.cogroup(batch_partials).applyInArrow(
                aggregate_group, SUMS_SCHEMA
            )
        )

    batch_sums = reduce(DataFrame.union, map(aggregate_batch, range(n_batches)))
    checkpoints.clear()
    sums = batch_sums.groupBy("movie_id", "neighbour_id")
    sums = sums.agg(*(F.sum(name).alias(name) for name in ("n_common", *SUM_COLUMNS)))
    if heavy_users:
        sums = _add_heavy_user_sums(sums, cells, heavy_users)
    return sums.where(F.col("n_common") >= min_common)


class StripeInputs(NamedTuple):
    """Inputs to `aggregate_stripe` by `task`: history slices (`parcels`) and partial sums (`packets`).

    Tasks numbered `n_stripes` and above share the popular-movie stripe. `n_turns` is the recommended
    number of batches, and `stored` holds the checkpoints that both DataFrames depend on.
    """

    parcels: DataFrame
    packets: DataFrame
    n_stripes: int
    n_tasks: int
    n_turns: int
    stored: CheckpointManager


def route_to_stripes(cells: DataFrame) -> StripeInputs:
    """Assign `cells` to stripe tasks. Each row must include its user's history `length`."""
    loads = cells.groupBy("movie_id").agg(
        F.sum("length").alias("load"), F.count("*").alias("n")
    )
    totals = {
        "total": F.expr("coalesce(sum(load), 1)"),
        "n": F.expr("coalesce(sum(n), 1)"),
    }
    movies = dimension(loads, "movie_id", **totals)
    slots = task_slots(cells.sparkSession)
    task_load = min(STRIPE_ENTRIES, movies.measures["total"] / slots)
    is_popular = F.col("load") > task_load / 2
    (popular_load,) = (
        movies.frame.agg(F.sum(F.when(is_popular, F.col("load")))).fillna(0).first()
    )
    popular_stripe = max(
        math.ceil((movies.measures["total"] - popular_load) / task_load), 1
    )
    n_popular_tasks = max(math.ceil(popular_load / task_load), 1)
    stripe = F.when(is_popular, popular_stripe).otherwise(
        F.pmod(F.hash("movie_id"), F.lit(popular_stripe))
    )
    target_batches = (
        movies.measures["total"] / movies.measures["n"] / BATCH_ENTRIES_PER_RATING
    )
    n_batches = max(
        min(
            math.ceil(target_batches),
            (popular_stripe + n_popular_tasks) // (MIN_WAVES_PER_BATCH * slots),
        ),
        1,
    )

    segment = F.pmod(F.xxhash64("movie_id"), _n_segments())
    entries = F.sort_array(F.collect_list(F.struct("stripe", "movie_id", "value")))
    checkpoints = CheckpointManager()
    n_ratings = movies.measures["n"]
    ratings_per_task = min(max(n_ratings / slots, MIN_TASK_RATINGS), MAX_TASK_RATINGS)
    segments = checkpoints.add(
        lookup(cells, movies.select(stripe.alias("stripe")), how="inner")
        .withColumn("segment", segment)
        .repartition(math.ceil(n_ratings / ratings_per_task), *_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "length")
        .agg(entries.alias("entries"))
        .select(
            "user_id", "length", "entries.stripe", "entries.movie_id", "entries.value"
        )
    )
    is_short = F.col("length") <= min(popular_stripe, SHORT_HISTORY, SEGMENT_RATINGS)
    movie_task_sql = f"(s, movie) -> s + if(s = {popular_stripe}, pmod(hash(movie), {n_popular_tasks}), 0)"
    partial_sums = (
        segments.where(is_short)
        .selectExpr(
            "movie_id", "value", f"zip_with(stripe, movie_id, {movie_task_sql}) AS task"
        )
        .mapInArrow(history_sums, PARTIAL_SUMS_SCHEMA)
    )
    if n_batches > 1:
        partial_sums = checkpoints.add(partial_sums)
    segment_stripes = F.array_distinct("stripe")
    long_history_stripes = (
        segments.where(F.col("length") > SEGMENT_RATINGS)
        .select("user_id", F.explode(segment_stripes).alias("stripe"))
        .groupBy("user_id")
        .agg(F.collect_set("stripe").alias("stripes"))
    )
    # The target stripe may appear only in other segments of the same history.
    slice_start_sql = """if(array_contains(stripe, target), array_position(stripe, target),
                  array_position(sort_array(concat(stripe, array(target))), target))"""
    slice_task_sql = f"target + if(target = {popular_stripe}, pmod(hash(user_id), {n_popular_tasks}), 0)"
    history_slices = (
        lookup(segments.where(~is_short), dimension(long_history_stripes, "user_id"))
        .withColumn("target", F.explode(F.coalesce("stripes", segment_stripes)))
        .where("target <= element_at(stripe, -1)")
        .withColumn("first", F.expr(f"int({slice_start_sql})"))
        .selectExpr(
            f"{slice_task_sql} AS task",
            "size(stripe) - size(array_remove(stripe, target)) AS n_own",
            "user_id",
            *(
                f"slice({name}, first, size(stripe)) AS {name}"
                for name in ("movie_id", "value")
            ),
        )
    )
    return StripeInputs(
        history_slices,
        partial_sums,
        popular_stripe,
        popular_stripe + n_popular_tasks,
        n_batches,
        checkpoints,
    )


def find_correlated_movies(
    ratings: DataFrame, k: int = 20, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return each movie's top `k` neighbours by positive Pearson correlation.

    Expects one rating per user and movie.
    """
    cells = scratch_table(ratings.select(*PAIR_KEYS, F.col("rating").alias("value")))
    scaled_var_x = "(n_common * xx - x * x)"
    scaled_var_y = "(n_common * yy - y * y)"
    both_have_variance = f"{scaled_var_x} > {ZERO_VARIANCE_TOLERANCE} * n_common * xx AND {scaled_var_y} > {ZERO_VARIANCE_TOLERANCE} * n_common * yy"
    pearson_sql = f"if({both_have_variance}, (n_common * xy - x * y) / sqrt({scaled_var_x} * {scaled_var_y}), 0)"
    pairs = compute_co_rating_sums(cells, min_common).withColumn(
        "similarity", F.expr(pearson_sql)
    )
    similar_pairs = _symmetrise_pairs(
        pairs.where(F.col("similarity") > MIN_CORRELATION), "n_common", "similarity"
    )
    top_neighbours = top_per_group(
        similar_pairs,
        ["movie_id"],
        [round_for_ranking("similarity").desc(), "neighbour_id"],
        k,
    )
    return top_neighbours.select(
        "movie_id", "position", "neighbour_id", "n_common", "similarity"
    )


def correct_by_neighbours(
    train: DataFrame,
    test: DataFrame,
    max_history: int = SUPPORT_CUTOFF,
    min_common: int = MIN_COMMON,
    n_train: int | None = None,
) -> DataFrame:
    """Correct predictions for users with few ratings, using their residuals on similar movies.

    Both tables must have the model's `prediction`. Returns the test rows of users with at most
    `max_history` training rows, with the original prediction as `base`, plus `n_neighbours` and the
    corrected `prediction`. Movies are weighted by the cosine similarity of their residuals. The
    normalised weights sum to less than one, so a few weak neighbours have little effect.

    An additive model fitted on `train` already has the row counts. If the training row count
    `n_train` is given, the existing `user_n` and `movie_n` columns are trusted to avoid recounting.
    """
    columns = ["base" if name == "prediction" else name for name in test.columns]
    train = train.withColumn("value", residual())
    test = test.withColumnRenamed("prediction", "base")
    if n_train is None:
        train, test, n_train = _with_support(train, test)
    else:
        train, test = (
            df.withColumns({"_user_n": F.col("user_n"), "_movie_n": F.col("movie_n")})
            for df in (train, test)
        )
    has_min_support = F.col("_movie_n") >= min_common
    test_rows = scratch_table(
        test.where(F.coalesce("_user_n", F.lit(0)) <= max_history)
    )
    segments = _build_history_segments(train.where(has_min_support), n_train)

    history = _explode_segments(segments.where(F.col("length") <= max_history))
    target_pairs = dimension(
        test_rows.where(has_min_support).select(*PAIR_KEYS).distinct(), "user_id"
    )
    candidates = lookup(
        history.withColumnRenamed("movie_id", "neighbour_id"), target_pairs, how="inner"
    )
    candidates = scratch_table(candidates.where("movie_id != neighbour_id"))

    sums = _sum_requested_pairs(segments, candidates, min_common).where("xy > 0")
    similar_pairs = _symmetrise_pairs(
        sums.withColumn("weight", F.expr("xy / sqrt(xx * yy)")), "weight"
    )
    neighbours = lookup(
        candidates, dimension(similar_pairs, "movie_id", "neighbour_id"), how="inner"
    )
    corrections = neighbours.groupBy(*PAIR_KEYS).agg(
        F.expr("int(count(*)) AS n_neighbours"),
        F.expr("sum(weight * value) / (1 + sum(weight)) AS correction"),
    )
    test_rows = lookup(test_rows.select(*columns), dimension(corrections, *PAIR_KEYS))
    test_rows = test_rows.fillna(0, ["n_neighbours", "correction"])
    return test_rows.withColumn("prediction", F.expr("base + correction")).drop(
        "correction"
    )


def _with_support(
    train: DataFrame, test: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return both tables with per-user and per-movie training counts, and the training row count."""
    train = scratch_table(train.select(*PAIR_KEYS, "value"))
    counts = [
        dimension(train.groupBy(key).agg(F.count("*").alias(name)), key)
        for key, name in (("user_id", "_user_n"), ("movie_id", "_movie_n"))
    ]
    return lookup(train, *counts), lookup(test, *counts), train.count()


def _n_segments() -> Column:
    return F.ceil(F.col("length") / SEGMENT_RATINGS)


def _build_history_segments(train: DataFrame, n_rows: int) -> DataFrame:
    """Materialise each history as segments of sorted `movie_id`s with the mean `value` of each."""
    n_tasks = max(math.ceil(n_rows / MAX_TASK_RATINGS), task_slots(train.sparkSession))
    return scratch_table(
        train.select(*PAIR_KEYS, "value", F.col("_user_n").alias("length"))
        .withColumn("segment", F.pmod(F.xxhash64("movie_id"), _n_segments()))
        .repartition(n_tasks, *_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "length", "movie_id")
        .agg(F.avg("value").alias("value"))
        .groupBy(*_SEGMENT_KEYS, "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("movie_id", "value"))).alias("entries")
        )
        .select(*_SEGMENT_KEYS, "length", "entries.movie_id", "entries.value")
    )


def _explode_segments(segments: DataFrame) -> DataFrame:
    return segments.select("user_id", F.inline(F.arrays_zip("movie_id", "value")))


def _sum_requested_pairs(
    segments: DataFrame, requested: DataFrame, min_common: int
) -> DataFrame:
    """Like `compute_co_rating_sums`, but for the `requested` pairs and without `x` and `y`.

    The result may include a few Bloom filter false positives.
    """
    long_histories = (
        segments.where(F.col("length") > BULK_HISTORY)
        .select("user_id", "length")
        .distinct()
    )
    heavy_users = _find_heavy_users(long_histories, at_most=min_common // 2)
    segment_pairs = _segment_pairs(segments.where(~F.col("user_id").isin(heavy_users)))
    pairs = requested.select("movie_id", "neighbour_id")
    total_words = max(math.ceil(pairs.count() / PAIRS_PER_WORD), 1)
    n_batches = math.ceil(total_words / MAX_FILTER_WORDS)
    n_words = 1 << (math.ceil(total_words / n_batches) - 1).bit_length()

    def aggregate_batch(batch: int) -> DataFrame:
        bloom_filter = PairBloomFilter(n_words, batch, n_batches)
        words = np.zeros(n_words, np.int64)
        bits_by_word = pairs.mapInArrow(bloom_filter.marks, BLOOM_WORD_SCHEMA).groupBy(
            "word"
        )
        merged_bits = bits_by_word.agg(F.bit_or("bits").alias("bits")).toArrow()
        words[merged_bits["word"].to_numpy()] = merged_bits["bits"].to_numpy()
        broadcast_words = pairs.sparkSession.sparkContext.broadcast(words)
        batch_sums = checkpoint(
            segment_pairs.mapInArrow(
                lambda rows: bloom_filter.co_ratings(rows, broadcast_words.value),
                CO_RATING_SCHEMA,
            )
            .groupBy("movie_id", "neighbour_id")
            .agg(
                F.count("*").alias("n_common"),
                *(
                    F.expr(f"sum({name[0]} * {name[1]}) AS {name}")
                    for name in _PRODUCT_COLUMNS
                ),
            )
            .where(F.col("n_common") >= min_common - len(heavy_users))
        )
        broadcast_words.destroy()
        return batch_sums

    sums = reduce(DataFrame.union, map(aggregate_batch, range(n_batches)))
    if heavy_users:
        sums = _add_heavy_user_sums(
            sums, _explode_segments(segments), heavy_users, _PRODUCT_COLUMNS
        )
    return sums.where(F.col("n_common") >= min_common)


def _segment_pairs(segments: DataFrame) -> DataFrame:
    """Pair each segment with every segment of its history, including itself, to keep rows small."""
    left_columns = ("movie_id", "value AS x")
    right_columns = ("movie_id AS neighbour_id", "value AS y")
    single_segment = segments.where((F.col("length") > 1) & (_n_segments() == 1))
    partner_index = F.explode(F.sequence(F.lit(0), _n_segments() - 1))
    multi_segment = segments.where(_n_segments() > 1).withColumn(
        "partner", partner_index
    )
    left = multi_segment.selectExpr(*_SEGMENT_KEYS, "partner", *left_columns)
    right = multi_segment.selectExpr(
        "user_id", "partner AS segment", "segment AS partner", *right_columns
    )
    joined = left.join(right.hint("merge"), [*_SEGMENT_KEYS, "partner"]).drop(
        *_SEGMENT_KEYS, "partner"
    )
    return single_segment.selectExpr(*left_columns, *right_columns).unionByName(joined)


def _find_heavy_users(users: DataFrame, at_most: int) -> list[int]:
    heavy_users = users.where(F.col("length") > BULK_HISTORY).orderBy(
        F.desc("length"), "user_id"
    )
    return [row.user_id for row in heavy_users.select("user_id").take(at_most)]


def _add_heavy_user_sums(
    sums: DataFrame,
    cells: DataFrame,
    user_ids: Sequence[int],
    names: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Pivot heavy users' values into an array per movie and add them where a user rated both movies."""
    user_values = F.array(
        *(
            F.max(F.when(F.col("user_id") == user_id, F.col("value")))
            for user_id in user_ids
        )
    )
    cells_by_movie = cells.where(F.col("user_id").isin(user_ids)).groupBy("movie_id")
    movie_values = dimension(cells_by_movie.agg(user_values.alias("x_of")), "movie_id")
    neighbour_values = movie_values.renamed(movie_id="neighbour_id", x_of="y_of")

    def build_sum_sql(name: str, factors: str) -> str:
        terms = []
        for index in range(len(user_ids)):
            product = " * ".join(
                ["1", *(f"{factor}_of[{index}]" for factor in factors)]
            )
            terms.append(f"if(x_of[{index}] + y_of[{index}] IS NULL, 0, {product})")
        return f"{name} + {' + '.join(terms)} AS {name}"

    columns = [
        build_sum_sql("n_common", ""),
        *(build_sum_sql(name, name) for name in names),
    ]
    joined = lookup(scratch_table(sums), movie_values, neighbour_values)
    # Materialise so the optimizer does not inline these long expressions into downstream filters.
    return scratch_table(joined.selectExpr("movie_id", "neighbour_id", *columns))


def _symmetrise_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    both_directions = F.expr("stack(2, movie_id, neighbour_id, neighbour_id, movie_id)")
    return pairs.select(both_directions.alias("movie_id", "neighbour_id"), *columns)
