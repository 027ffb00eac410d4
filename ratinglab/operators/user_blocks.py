"""Shuffle ratings once and reuse them across passes with updated per-movie or per-user values.

Joining ratings to a large movie table and then to a user table shuffles them for each join. Here
they are hash-partitioned by user into persisted blocks instead. Each pass sends a block only the
lookup rows for its movies and users, and returns its partial aggregates. A pass therefore shuffles
at most one lookup row per rating, and far fewer when a block's users rate the same movies.

A user who would dominate a block is salted across all blocks, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratinglab.kernels.parcels import (
    SERIALIZED_BATCH_SCHEMA,
    distinct_values,
    deserialize_batches,
    pack_parcels,
)
from ratinglab.operators.lookup import HOT_KEY_SAMPLE
from ratinglab.runtime import task_slots
from ratinglab.sources.storage import CheckpointManager, kept_in_place

# Approximate bounds on rows per block. Blocks shrink to fill idle task slots, but not so far that
# task overhead outweighs the aggregation work.
BLOCK_ROWS = 8_000_000
MIN_BLOCK_ROWS = 250_000

# A user is salted if their rows would exceed this fraction of a block.
HOT_BLOCK_SHARE = 0.5


class _BlockLayout(NamedTuple):
    """The serialized batches, the movie-to-`blocks` routing table and the salted users' hashes."""

    parcels: DataFrame
    routes: DataFrame
    spread_users: list[int]


class UserBlocks:
    """About `n_rows` rows with a `movie_id` and a `user_id`, lazily partitioned into user blocks.

    A `block_share` below 1 gives smaller blocks, which use less memory but shuffle more lookup
    rows. Materialize any results computed from the blocks before calling `close`.
    """

    def __init__(self, df: DataFrame, n_rows: int, block_share: float = 1.0) -> None:
        n_slots = task_slots(df.sparkSession)
        full_wave_blocks = n_slots * math.ceil(
            n_rows / (block_share * BLOCK_ROWS) / n_slots
        )
        max_blocks = math.ceil(n_rows / (block_share * MIN_BLOCK_ROWS))
        self.n_blocks = max(min(full_wave_blocks, max_blocks), 1)
        self._rows, self._n_rows = df, n_rows
        self._lock, self._kept = Lock(), ExitStack()
        self._made: _BlockLayout | None = None

    @property
    def is_spread(self) -> Column:
        """Whether `user_id` is one of the few hot keys salted across multiple blocks."""
        return F.xxhash64("user_id").isin(self._layout.spread_users)

    def apply(
        self,
        kernel: Callable[..., pa.Table],
        keys: Sequence[str],
        agg_schema: str,
        *lookup_dfs: DataFrame,
    ) -> DataFrame:
        """Run `kernel` on each block's rows and the rows routed to it from each of `lookup_dfs`.

        Each lookup table has either a `user_id` or a `movie_id`. The kernel returns `keys`, which
        are input or lookup columns, followed by the columns in the DDL string `agg_schema`.
        """
        input_dfs = (self._rows, *lookup_dfs)
        dtypes = dict(column for df in input_dfs for column in df.dtypes)
        output_schema = StructType.fromDDL(
            ", ".join([*(f"`{key}` {dtypes[key]}" for key in keys), agg_schema])
        )
        row_schema, *lookup_schemas = (to_arrow_schema(df.schema) for df in input_dfs)
        output_arrow_schema = to_arrow_schema(output_schema)

        def run_kernel(batches: pa.Table, lookup_batches: pa.Table | None) -> pa.Table:
            if not batches.num_rows:
                return output_arrow_schema.empty_table()
            lookup_tables = (
                deserialize_batches(
                    lookup_batches.filter(
                        pc.equal(lookup_batches["source"], source_index)
                    ),
                    schema,
                )
                for source_index, schema in enumerate(lookup_schemas)
            )
            return kernel(
                deserialize_batches(batches, row_schema), *lookup_tables
            ).cast(output_arrow_schema)

        blocks = self._layout.parcels.groupBy("block")
        if not lookup_dfs:
            return blocks.applyInArrow(
                lambda batches: run_kernel(batches, None), output_schema
            )
        lookup_batches_df = reduce(
            DataFrame.union, map(self._parcels_of, lookup_dfs, range(len(lookup_dfs)))
        )
        cogrouped = blocks.cogroup(
            lookup_batches_df.repartitionById(self.n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda batches, lookup_batches: run_kernel(batches, lookup_batches),
            output_schema,
        )

    def totals(
        self,
        kernel: Callable[..., pa.Table],
        keys: Sequence[str],
        agg_schema: str,
        *lookup_dfs: DataFrame,
    ) -> DataFrame:
        """Run `apply` and sum the blocks' partial aggregates by `keys`."""
        partials_df = self.apply(kernel, keys, agg_schema, *lookup_dfs)
        if "user_id" in keys and not self._layout.spread_users:
            return partials_df
        # Keys are unique within a block, so map-side aggregation would only waste memory.
        grouped = partials_df.repartition(*keys).groupBy(*keys)
        return grouped.agg(
            *(F.sum(name).alias(name) for name in partials_df.columns[len(keys) :])
        )

    def distinct(self, column: str) -> DataFrame:
        """Return the distinct values of `column`."""
        return self._distinct(self._layout.parcels, column).select(column).distinct()

    def close(self) -> None:
        """Release the persisted blocks."""
        self._kept.close()
        self._made = None

    @property
    def _layout(self) -> _BlockLayout:
        with self._lock:
            if self._made is None:
                self._made = self._lay_out()
            return self._made

    def _lay_out(self) -> _BlockLayout:
        hot_user_hashes = self._users_to_spread()
        user_hash = F.xxhash64("user_id")
        # The source partition id separates exact duplicates and is stable across task retries.
        salted_hash = F.xxhash64(F.spark_partition_id(), "movie_id")
        block_id = self._block(
            F.when(user_hash.isin(hot_user_hashes), salted_hash).otherwise(user_hash)
        )
        serialized_df = self._rows.withColumn("block", block_id).mapInArrow(
            pack_parcels, SERIALIZED_BATCH_SCHEMA
        )
        partitioned_df = serialized_df.repartitionById(self.n_blocks, "block")
        batches_df = self._kept.enter_context(kept_in_place(partitioned_df))
        checkpoints = CheckpointManager()
        self._kept.callback(checkpoints.clear)
        grouped_by_movie = (
            self._distinct(batches_df, "movie_id")
            .repartition("movie_id")
            .groupBy("movie_id")
        )
        routes_df = checkpoints.add(
            grouped_by_movie.agg(F.collect_list("block").alias("blocks"))
        )
        return _BlockLayout(batches_df, routes_df, hot_user_hashes)

    def _users_to_spread(self) -> list[int]:
        """Return the hashes of hot users found in a sample. Sampling affects only partitioning."""
        if self.n_blocks == 1:
            return []
        counts_df = (
            self._rows.sample(HOT_KEY_SAMPLE, seed=0)
            .groupBy(F.xxhash64("user_id"))
            .count()
        )
        threshold = HOT_KEY_SAMPLE * HOT_BLOCK_SHARE * self._n_rows / self.n_blocks
        return [
            user_hash
            for user_hash, _ in counts_df.where(F.col("count") > threshold).collect()
        ]

    def _block(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.n_blocks)).cast("int")

    def _distinct(self, batches_df: DataFrame, column: str) -> DataFrame:
        schema = to_arrow_schema(self._rows.schema)
        dtype = dict(self._rows.dtypes)[column]
        return batches_df.groupBy("block").applyInArrow(
            lambda batches: distinct_values(batches, schema, column),
            f"block INT, {column} {dtype}",
        )

    def _parcels_of(self, lookup_df: DataFrame, source_index: int) -> DataFrame:
        """Replicate each lookup row to the blocks that hold its key and serialize into batches."""
        if "user_id" in lookup_df.columns:
            user_block = F.array(self._block(F.xxhash64("user_id")))
            all_blocks = F.sequence(F.lit(0), F.lit(self.n_blocks - 1))
            routed_df = lookup_df.withColumn(
                "blocks", F.when(self.is_spread, all_blocks).otherwise(user_block)
            )
        else:
            routed_df = lookup_df.join(self._layout.routes.hint("merge"), "movie_id")
        replicated_df = routed_df.select(
            *lookup_df.columns, F.explode("blocks").alias("block")
        )
        return replicated_df.mapInArrow(
            pack_parcels, SERIALIZED_BATCH_SCHEMA
        ).withColumn("source", F.lit(source_index))
