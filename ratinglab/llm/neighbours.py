"""Find nearest neighbours by inner product using a block matrix join on 8-bit codes.

1. Every vector is quantised once. Queries and vectors are partitioned into blocks of bounded size.
   Each pair of blocks forms a tile, and only the codes are shuffled to it.
2. Each tile multiplies the codes and bounds the quantisation error of every product. The lower
   bounds across a query's tiles give a score threshold that prunes most pairs.
3. Each query probes only the blocks with remaining candidates, which are rescored in double
   precision from the original vectors. The per-block top-k lists are merged with heaps.

Pruning never drops a true neighbour. Hot blocks are replicated across salted partitions (`lane`)
to bound the number of queries in each.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratinglab.llm.columns import with_arrow_fields
from ratinglab.llm.kernels.int8_tiles import (
    CODE_FIELDS,
    TOP_K_SCHEMA,
    SCREEN_SCHEMA,
    PROBE_SCHEMA,
    merge_lists,
    plan_visits,
    quantise,
    rescore_block,
    screen_tile,
)
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.runtime import run_concurrently, shuffle_partitions
from ratinglab.sources.storage import scratch_table

MIN_BLOCK_ROWS = 256
_TILE_KEYS = ("width", "item_block", "lane")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` nearest vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the double-precision inner product of
    the original vectors. Rank 1 has the highest score, with ties broken by the smaller `vec_id`.
    `skip_own` excludes rows with the same id as the query. Each block holds at most roughly
    `block_values` values, which bounds task memory.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Only vectors of equal dimension are compared. Duplicate rows in
    `vectors` are separate candidates, while a duplicate query id is searched once, using its
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    distinct_queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    (items, n_items, width), (encoded_queries, n_queries, _) = run_concurrently(
        spark,
        partial(_store_encoded_vectors, _filter_valid_vectors(vectors)),
        partial(_store_encoded_vectors, distinct_queries),
    )

    # Square tiles shuffle the fewest rows. Shrink them only enough to give every task a tile.
    n_tasks = shuffle_partitions(spark)
    target_block_rows = max(
        math.sqrt(n_items * n_queries / n_tasks), n_items / n_tasks, MIN_BLOCK_ROWS
    )
    block_rows = min(target_block_rows, max(block_values // width, 1))
    n_item_blocks = max(math.ceil(n_items / block_rows), 1)
    n_query_blocks = max(math.ceil(n_queries / block_rows), 1)
    items = items.withColumn("item_block", _hash_bucket(F.lit(n_item_blocks)))

    def group_by_tile(rows: DataFrame, salt: Column) -> GroupedData:
        salted = rows.withColumn("lane", salt).drop("n_lanes")
        return salted.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    replicated_queries = encoded_queries.drop("vector").withColumn(
        "item_block", _explode_buckets(F.lit(n_item_blocks))
    )
    probes = scratch_table(
        group_by_tile(replicated_queries, _hash_bucket(F.lit(n_query_blocks)))
        .cogroup(
            group_by_tile(items.drop("vector"), _explode_buckets(F.lit(n_query_blocks)))
        )
        .applyInArrow(
            lambda left, right: screen_tile(left, right, k, skip_own), SCREEN_SCHEMA
        )
        .repartition("id")
        .sortWithinPartitions("id", F.desc("promise"))
        .mapInArrow(partial(plan_visits, k=k), PROBE_SCHEMA)
    )

    n_salts = F.ceil(F.count("*") / block_rows).cast("int").alias("n_lanes")
    salt_counts = dimension(probes.groupBy("item_block").agg(n_salts), "item_block")
    probe_queries = lookup(probes, salt_counts).join(
        encoded_queries.drop(*CODE_FIELDS).hint("merge"), "id"
    )
    probed_items = lookup(items.drop(*CODE_FIELDS), salt_counts, how="inner")
    return (
        group_by_tile(probe_queries, _hash_bucket(F.col("n_lanes")))
        .cogroup(group_by_tile(probed_items, _explode_buckets(F.col("n_lanes"))))
        .applyInArrow(
            lambda left, right: rescore_block(left, right, k, skip_own), TOP_K_SCHEMA
        )
        .repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(partial(merge_lists, k=k), TOP_K_SCHEMA)
        .select("id", "scores", F.posexplode("vec_ids").alias("place", "vec_id"))
        .selectExpr(
            "id AS query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
        )
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return rows.where(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _store_encoded_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Quantise and store the vectors, returning the table, row count and maximum dimension.

    The added `serial` column distinguishes duplicate rows.
    """
    encoded = with_arrow_fields(rows, quantise, CODE_FIELDS, F.col("vector"))
    extra_columns = {
        "serial": F.monotonically_increasing_id(),
        "width": F.size("vector"),
    }
    stored = scratch_table(encoded.withColumns(extra_columns))
    n_rows, width = stored.agg(F.count("*"), F.max("width")).first()
    return stored, n_rows, width or 1


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.hash("serial"), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))
