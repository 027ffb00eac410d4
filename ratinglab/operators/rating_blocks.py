"""Partitions ratings into blocks and runs alternating least squares (ALS) steps as Spark stages.

Users and movies are each hash-partitioned into blocks. A step cogroups each block with its incoming
messages and emits the messages for the other side, so it costs one shuffle.

The same steps can initialise from a seed or from given vectors, solve one side only, or fit many
models in one pass. A vector depends on its own ratings and not on their partitioning, so the model
is independent of the block layout chosen for the data volume and cluster.

A hot key (a user or movie exceeding a fixed fraction of a block's cells) is split across several
extra blocks reserved for such keys. Only those blocks compute partial normal equations. Spark sums
them, and each block solves the same combined system. Block size therefore does not grow with skew
or with the number of blocks, and regular blocks are read once per step.

A step's messages can be several times the size of the ratings, so they must not accumulate. When
they are small, a few iterations are chained in one plan. Otherwise each step checkpoints its
vectors once, the next builds its messages from that checkpoint, and the shuffle files and the
side's previous vectors are deleted immediately. Large fits also process blocks in sequential
batches (`turn` in parameter and column names), so only one batch's messages are on disk at a time.
Blocks are stored and shuffled compressed, and decompressed only by the task processing them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.kernels.least_squares import (
    BLOCK_SCHEMA,
    ERROR_SCHEMA,
    FACTOR_SCHEMA,
    MESSAGE_SCHEMA,
    MOMENT_SCHEMA,
    OUTBOX_SCHEMA,
    SCORING_ARRAYS,
    COMPRESSED_BLOCK_SCHEMA,
    BlockSolver,
    ModelParams,
    compress_block,
    decompress_block,
    pack_block,
)
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.sampling import assign_random_folds
from ratinglab.operators.sides import SIDES
from ratinglab.runtime import run_concurrently, serialise_once, task_slots
from ratinglab.sources.storage import CheckpointManager

# Target number of values per block: its cell count times the sum of the model ranks.
BLOCK_NUMBERS = 30_000_000

# Blocks shrink to fill idle task slots, but below this fraction the task overhead dominates.
MIN_BLOCK_SHARE = 0.1

# Folds and models share stages as long as those take at most this many waves of tasks. Beyond
# that, stage startup cost is negligible, and sharing would only multiply disk usage.
SHARED_PASS_WAVES = 2

# A key is split if it would fill more than this fraction of a full block.
HOT_BLOCK_SHARE = 0.125
INIT_NOISE_SCALE = 0.5

# Limits on the number of iterations and the total message size between checkpoints.
ITERATIONS_PER_CHECKPOINT = 5
CHAINED_BYTES = 512 * 1024 * 1024

# Batches per step are capped because each one rereads the other side's checkpointed vectors.
# A batch has the fewest waves of tasks that this cap allows.
MAX_BATCHES = 4

Kernel = Callable[[BlockSolver, pa.Table, pa.Table], pa.Table]

_SCORING_KERNELS = (BlockSolver.factors, BlockSolver.held_errors)


class _PackedBlocks(NamedTuple):
    """A side's blocks by batch, its split-key blocks, and the number of vectors sent per model."""

    blocks: dict[range, DataFrame]
    of_split_keys: DataFrame | None
    n_sent: int


class RatingBlocks:
    """Ratings packed into blocks for fitting `models`.

    With `folds`, each model is fitted once per random fold, training on the remaining folds.
    Vectors are sent and multiplied in single precision unless `exact` is set. The optional
    `user_prior` and `movie_prior` columns give an L2 penalty that is applied once per key. A
    `block_share` below 1 makes smaller blocks, which use less memory but send more messages.
    Without `scoring` the blocks are much smaller, but `factors` returns NaN errors and costs.
    With `in_turns` the ratings are read up to `MAX_BATCHES` times and shuffled in batches.

    A side's messages, and anything derived from them, are valid until that side sends again or
    `release` is called. Its `factors` and `held_errors` are valid until either is called again.
    """

    def __init__(
        self,
        ratings: DataFrame,
        models: Sequence[ModelParams],
        folds: int = 1,
        seed: int = 0,
        exact: bool = False,
        block_share: float = 1.0,
        scoring: bool = True,
        in_turns: bool = False,
    ) -> None:
        spark = ratings.sparkSession
        self.folds = folds
        self.seed = seed
        self.scoring = scoring or folds > 1
        self._stored_cells = CheckpointManager()
        self._stored_blocks = CheckpointManager()
        self._latest = {side: CheckpointManager() for side in SIDES}
        self._results = {side: CheckpointManager() for side in SIDES}
        self.solver = BlockSolver(tuple(models), np.float64 if exact else np.float32)
        max_rank = max(model.rank for model in models)
        slots = task_slots(spark)
        vector_bytes = max_rank * np.dtype(self.solver.vector_type).itemsize
        self.cells, totals = self._store_cells(
            ratings, in_turns, CHAINED_BYTES / vector_bytes
        )
        self.typical_rating = totals["sum"] / max(totals["rated"], 1)
        self._movie_ids = self.cells.select("movie_id").distinct()

        values_per_block = block_share * BLOCK_NUMBERS
        blocks_per_model = max(totals["cells"], 1) * max_rank / values_per_block
        max_shared_models = int(SHARED_PASS_WAVES * slots / (folds * blocks_per_model))
        self.models_per_pass = min(max(max_shared_models, 1), len(models))
        self.folds_per_pass = folds if max_shared_models else 1
        min_blocks = math.ceil(self.models_per_pass * blocks_per_model)
        max_blocks = math.ceil(
            self.models_per_pass * blocks_per_model / MIN_BLOCK_SHARE
        )
        full_wave_blocks = _round_up_to_full_waves(
            min_blocks, self.folds_per_pass, slots
        )
        self.blocks_per_side = min(full_wave_blocks, max_blocks)

        self._is_large = totals["cells"] * vector_bytes > CHAINED_BYTES
        waves = math.ceil(self.blocks_per_side / slots / MAX_BATCHES)
        self._blocks_per_turn = (
            waves * slots if self._is_large else self.blocks_per_side
        )

        cells_per_part = max(int(HOT_BLOCK_SHARE * values_per_block / max_rank), 1)
        hot_keys = self._for_both_sides(partial(self._split_keys, cells_per_part))
        hot_fraction = max(keys.measures["cells"] for keys in hot_keys.values()) / max(
            totals["cells"], 1
        )
        self.split_blocks = (
            max(math.ceil(hot_fraction * self.blocks_per_side), 2)
            if hot_fraction
            else 0
        )
        self.tasks_per_fold = self.blocks_per_side + self.split_blocks
        spread = F.least("parts", F.lit(self.split_blocks)).cast("int")
        self.split_keys = {
            side: hot_keys[side].select(spread.alias(f"{side}_spread"))
            for side in SIDES
        }
        self._own_folds = range(folds)
        self._stages: dict[tuple[BlockSolver, Kernel, range], tuple] = {}

    @property
    def blocks(self) -> dict[str, DataFrame]:
        """The decompressed blocks for each side."""
        dtype = self.solver.vector_type
        return {
            side: reduce(DataFrame.union, self._packed[side].blocks.values())
            .groupBy("task")
            .applyInArrow(
                lambda compressed: decompress_block(compressed, dtype), BLOCK_SCHEMA
            )
            for side in SIDES
        }

    def passes(self) -> Iterator[RatingBlocks]:
        """Yield the blocks for each group of folds and models that is best fitted together.

        Store or collect each pass's results before advancing to the next. All checkpoints are
        released after the last pass.
        """
        for fold in range(0, self.folds, self.folds_per_pass):
            layout = copy(self)
            layout._own_folds, layout._stages = (
                range(fold, fold + self.folds_per_pass),
                {},
            )
            layout._packed = layout._pack_sides()
            if self._is_large and layout._own_folds.stop == self.folds:
                # Once the last fold is packed, only the movie ids are needed from the cells.
                layout._movie_ids = self._stored_cells.replace(self._movie_ids)
            for start in range(0, len(self.solver.models), self.models_per_pass):
                group = copy(layout)
                models = self.solver.models[start : start + self.models_per_pass]
                group.solver = self.solver._replace(models=models)
                yield group
            self._stored_blocks.clear()
        self.release()

    def release(self) -> None:
        """Delete the checkpointed cells, blocks, messages and results."""
        side_managers = *self._latest.values(), *self._results.values()
        for manager in (self._stored_cells, self._stored_blocks, *side_managers):
            manager.clear()

    def forget_messages(self, side: str) -> None:
        """Delete the checkpointed vectors backing the latest messages from `side`."""
        self._latest[side].clear()

    def from_vectors(self, side: str, vectors: DataFrame) -> DataFrame:
        """Build the outgoing messages of `side` from the given `<side>_id` and `factors`."""
        spread_df = lookup(
            vectors.select(f"{side}_id", "factors"), self.split_keys[side]
        )
        keyed_df = spread_df.toDF("id", "factors", "spread").fillna({"spread": 1})
        routed_df = self._to_all_parts(self._per_fold(keyed_df)).select(
            "task", "id", "factors"
        )
        if not self._chained_iterations:
            outboxes = [
                self._apply(side, batch, df, BlockSolver.given_outbox, OUTBOX_SCHEMA)
                for batch, df in self._by_turn(routed_df, "task").items()
            ]
            return self._delivered(side, outboxes)
        return self._apply(
            side, self._turns[0], routed_df, BlockSolver.send, MESSAGE_SCHEMA
        )

    def from_seed(self) -> DataFrame:
        """Build the initial movie messages, randomised by id and seed regardless of partitioning.

        The first factor starts at the square root of the mean rating, which saves the iterations
        otherwise spent learning the global mean.
        """
        max_rank = max(model.rank for model in self.solver.models)
        noise = f"(pmod(xxhash64({self.seed}, movie_id, i), 65536) / 65535 - 0.5) * {INIT_NOISE_SCALE}"
        baseline = f"if(i = 1, {math.sqrt(abs(self.typical_rating)):.3f}D, 0)"
        initial_factors = F.expr(
            f"transform(sequence(1, {max_rank}), i -> {baseline} + {noise})"
        )
        return self.from_vectors(
            "movie", self._movie_ids.withColumn("factors", initial_factors)
        )

    def step(self, side: str, messages: DataFrame) -> DataFrame:
        """Solve `side` from the other side's messages and return its outgoing messages."""
        if not self._chained_iterations:
            self._latest[side].clear()
            outboxes = self._solve(
                side, messages, BlockSolver.solved_outbox, OUTBOX_SCHEMA
            )
            return self._delivered(side, outboxes)
        (outgoing_df,) = self._solve(side, messages, BlockSolver.relay, MESSAGE_SCHEMA)
        return outgoing_df

    def iterate(self, movie_messages: DataFrame, iterations: int) -> DataFrame:
        """Run ALS iterations (users, then movies) and return the checkpointed movie messages."""
        interval = self._chained_iterations
        for iteration in range(1, iterations + 1):
            movie_messages = self.step("movie", self.step("user", movie_messages))
            if interval and (iteration % interval == 0 or iteration == iterations):
                movie_messages = self._latest["movie"].replace(movie_messages)
        return movie_messages

    def factors(self, side: str, messages: DataFrame) -> DataFrame:
        """Solve `side`, returning `<side>_id`, `n`, `factors`, `squares` (SSE) and `cost`."""
        return self.factors_by_model(side, messages).drop("model")

    def factors_by_model(self, side: str, messages: DataFrame) -> DataFrame:
        """Like `factors`, but for multiple models, identified by a 0-based `model` column."""
        factors_df = self._result(side, messages, BlockSolver.factors, FACTOR_SCHEMA)
        if self.split_keys[side].n_rows:
            aggs = F.sum("n"), F.first("factors"), F.sum("squares"), F.sum("cost")
            merged_df = (
                factors_df.where("is_split")
                .groupBy("model", "id")
                .agg(*aggs, F.lit(True))
            )
            factors_df = factors_df.where("NOT is_split").union(merged_df)
        return factors_df.drop("is_split").withColumnRenamed("id", f"{side}_id")

    def held_errors(self, side: str, messages: DataFrame) -> DataFrame:
        """Solve `side` and return holdout `n` and `rmse` per `model` (0-based) and `fold` (1-based).

        Rows whose user or movie is absent from the training folds cannot be scored and are excluded.
        """
        errors_df = self._result(
            side, messages, BlockSolver.held_errors, ERROR_SCHEMA
        ).where("n > 0")
        fold = F.expr(
            f"int(task DIV {self.tasks_per_fold} + {self._own_folds[0] + 1}) AS fold"
        )
        return errors_df.groupBy("model", fold).agg(
            F.expr("bigint(round(sum(n))) AS n"),
            F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
        )

    @property
    def stores_results(self) -> bool:
        """Whether `factors` are materialised eagerly, so that they outlive their input messages."""
        return len(self._turns) > 1

    @cached_property
    def _packed(self) -> dict[str, _PackedBlocks]:
        return self._pack_sides()

    @property
    def _chained_iterations(self) -> int:
        """The number of iterations per query plan, or 0 if every step is checkpointed.

        Split keys and batching require the latter, because they read a side's vectors repeatedly.
        """
        if self.split_blocks or len(self._turns) > 1:
            return 0
        value_bytes = np.dtype(self.solver.vector_type).itemsize
        key_bytes = np.dtype(np.int64).itemsize
        message_bytes = sum(
            key_bytes + value_bytes * model.rank for model in self.solver.models
        )
        iteration_bytes = message_bytes * sum(
            packed.n_sent for packed in self._packed.values()
        )
        return min(CHAINED_BYTES // max(iteration_bytes, 1), ITERATIONS_PER_CHECKPOINT)

    @property
    def _n_tasks(self) -> int:
        return len(self._own_folds) * self.tasks_per_fold

    @property
    def _turns(self) -> list[range]:
        """The task id range of each batch. All split-key blocks are in the last batch."""
        starts = range(0, self.blocks_per_side, self._blocks_per_turn)
        return [range(*bounds) for bounds in pairwise([*starts, self._n_tasks])]

    def _by_turn(self, df: DataFrame, task: str) -> dict[range, DataFrame]:
        """Split `df` into batches by the task id in column `task`."""
        if len(self._turns) == 1:
            return {self._turns[0]: df}
        return {
            batch: df.where(F.col(task).between(batch[0], batch[-1]))
            for batch in self._turns
        }

    def _delivered(self, side: str, outboxes: Sequence[DataFrame]) -> DataFrame:
        """Checkpoint `outboxes`, replacing the side's previous ones, and return their messages.

        Messages are generated separately per batch (`turn` holds its first task id) and for split
        keys (`for_split_keys`), so each subset can be read without computing the rest.
        """
        outbox_df = self._latest[side].replace(*outboxes)
        deliver = serialise_once(self.solver.deliver)
        is_split = (
            np.arange(self._n_tasks) % self.tasks_per_fold >= self.blocks_per_side
        )

        def build_messages(turn: range, for_split_keys: bool) -> DataFrame:
            tasks = {task for task in turn if is_split[task] == for_split_keys}
            df = outbox_df.mapInArrow(
                lambda arrow_batches: deliver(tasks, arrow_batches), MESSAGE_SCHEMA
            )
            return df.withColumns(
                {"turn": F.lit(turn[0]), "for_split_keys": F.lit(for_split_keys)}
            )

        (other_side,) = set(SIDES) - {side}
        message_dfs = [build_messages(batch, False) for batch in self._turns]
        if self.split_keys[other_side].n_rows:
            message_dfs.append(build_messages(self._turns[-1], True))
        return reduce(DataFrame.union, message_dfs)

    def _store_cells(
        self, ratings: DataFrame, in_turns: bool, max_unbatched_cells: float
    ) -> tuple[DataFrame, Counter]:
        """Checkpoint the aggregated cells and return them with their totals.

        The size of the first batch determines whether the rest needs batching too. Batches filter
        on the user-movie pair, so Spark can push the filter below an upstream aggregation or join.
        """
        batch_id = F.pmod(F.xxhash64(*PAIR_KEYS), F.lit(MAX_BATCHES))
        batch_dfs = []
        totals = Counter()

        def checkpoint_batch(df: DataFrame) -> None:
            batch_df, metrics = self._stored_cells.add_measured(
                _aggregate_cells(df, self.folds, self.seed),
                cells=F.count("*"),
                rated=F.count("mean"),
                sum=F.expr("coalesce(sum(mean), 0D)"),
            )
            batch_dfs.append(batch_df)
            totals.update(metrics)

        checkpoint_batch(ratings.where(batch_id == 0) if in_turns else ratings)
        if in_turns and totals["cells"] * MAX_BATCHES > max_unbatched_cells:
            for index in range(1, MAX_BATCHES):
                checkpoint_batch(ratings.where(batch_id == index))
        elif in_turns:
            checkpoint_batch(ratings.where(batch_id > 0))
        return reduce(DataFrame.union, batch_dfs), totals

    def _for_both_sides(self, build: Callable[[str], object]) -> dict:
        results = run_concurrently(
            self.cells.sparkSession, *(partial(build, side) for side in SIDES)
        )
        return dict(zip(SIDES, results, strict=True))

    def _split_keys(self, cells_per_part: int, side: str) -> Dimension:
        key = f"{side}_id"
        n_parts = F.least(
            F.ceil(F.count("*") / cells_per_part), F.lit(self.blocks_per_side)
        )
        keys_df = self.cells.groupBy(key).agg(
            n_parts.alias("parts"), F.count("*").alias("cells")
        )
        return dimension(
            keys_df.where("parts > 1"), key, cells=F.expr("coalesce(sum(cells), 0)")
        )

    def _pack_sides(self) -> dict[str, _PackedBlocks]:
        if self._is_large:
            return {side: self._pack(side) for side in SIDES}
        return self._for_both_sides(self._pack)

    def _pack(self, side: str) -> _PackedBlocks:
        (other_side,) = set(SIDES) - {side}
        default_spreads = dict.fromkeys((f"{name}_spread" for name in SIDES), 1)
        cells_df = lookup(self.cells, *self.split_keys.values()).fillna(default_spreads)

        def get_task_id(owner: str, partner: str) -> Column:
            salt = f"pmod(hash(bigint({partner}_id)), {owner}_spread)"
            return self._task(f"{owner}_id", f"{owner}_spread", salt)

        routed_df = self._per_fold(cells_df).select(
            get_task_id(side, other_side).alias("task"),
            F.col(f"{side}_id").alias("owner"),
            F.col(f"{side}_spread").alias("spread"),
            F.col(f"{side}_prior").alias("prior"),
            get_task_id(other_side, side).alias("partner_task"),
            F.col(f"{other_side}_id").alias("partner"),
            F.expr(
                f"own_fold = fold + {self._own_folds[0]} AND {self.folds} > 1 AS held"
            ),
            "n",
            "mean",
            "deviation",
        )
        dtype = self.solver.vector_type
        scoring = self.scoring
        blocks = {}
        n_sent = 0
        for batch, batch_df in self._by_turn(routed_df, "task").items():
            packed_df = _group_by_task(batch_df, batch).applyInArrow(
                lambda table: compress_block(pack_block(table, dtype), dtype, scoring),
                COMPRESSED_BLOCK_SCHEMA,
            )
            blocks[batch], metrics = self._stored_blocks.add_measured(
                packed_df, n=F.expr("coalesce(sum(n_sent), 0)")
            )
            n_sent += metrics["n"]
        has_split_keys = self.split_keys[side].n_rows
        last_batch_df = blocks[self._turns[-1]]
        split_df = (
            self._stored_blocks.add(self._of_split_keys(last_batch_df))
            if has_split_keys
            else None
        )
        return _PackedBlocks(blocks, split_df, n_sent)

    def _per_fold(self, df: DataFrame) -> DataFrame:
        """Replicate the rows for each `fold` in this pass, numbered from 0 within the pass."""
        return df.withColumn(
            "fold", F.expr(f"explode(sequence(0, {len(self._own_folds) - 1}))")
        )

    def _task(self, key: str, spread: str, salt: str) -> Column:
        """Compute the task id. Split keys map to consecutive blocks after the regular ones."""
        base_block = f"pmod(xxhash64(bigint({key})), {self.blocks_per_side})"
        salted_block = f"{self.blocks_per_side} + ({base_block} + {salt}) % {max(self.split_blocks, 1)}"
        return F.expr(
            f"int(fold * {self.tasks_per_fold} + if({spread} > 1, {salted_block}, {base_block}))"
        )

    def _to_all_parts(self, df: DataFrame) -> DataFrame:
        replicated_df = df.withColumn(
            "part", F.expr("explode(sequence(0, spread - 1))")
        )
        return replicated_df.withColumn("task", self._task("id", "spread", "part"))

    def _result(
        self, side: str, messages: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Union the batches from `_solve`, checkpointing if there are several or keys are split."""
        batch_dfs = self._solve(side, messages, kernel, schema)
        if len(batch_dfs) == 1 and not self.split_keys[side].n_rows:
            return batch_dfs[0]
        return self._results[side].replace(*batch_dfs)

    def _solve(
        self, side: str, messages: DataFrame, kernel: Kernel, schema: str
    ) -> list[DataFrame]:
        """Return the lazily evaluated output of `kernel` for each batch."""
        incoming = self._by_turn(messages, "turn")
        last_batch = self._turns[-1]
        if self.split_keys[side].n_rows:
            if kernel not in _SCORING_KERNELS or not self.scoring:
                # Split keys are solved from their moments and need vectors only for scoring.
                incoming[last_batch] = incoming[last_batch].where("NOT for_split_keys")
            incoming[last_batch] = incoming[last_batch].unionByName(
                self._total_moments(side, messages), True
            )
        return [
            self._apply(side, batch, df, kernel, schema)
            for batch, df in incoming.items()
        ]

    def _total_moments(self, side: str, messages: DataFrame) -> DataFrame:
        """Sum each split key's normal equations element-wise and replicate them to its blocks."""
        group_keys = ("fold", "model", "id", "spread")
        incoming_df = messages.where("for_split_keys")
        totals_df = (
            self._apply(
                side, self._turns[-1], incoming_df, BlockSolver.moments, MOMENT_SCHEMA
            )
            .withColumn("fold", F.expr(f"task DIV {self.tasks_per_fold}"))
            .select(*group_keys, F.posexplode("moments").alias("entry", "value"))
            .groupBy(*group_keys, "entry")
            .agg(F.sum("value").alias("value"))
            .groupBy(*group_keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(entry, value))).value AS moments"
                )
            )
        )
        return self._to_all_parts(totals_df).select("task", "model", "id", "moments")

    def _of_split_keys(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("task") % self.tasks_per_fold >= self.blocks_per_side)

    def _apply(
        self, side: str, turn: range, df: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run `kernel` on the batch's blocks cogrouped with `df`, reusing setup across iterations."""
        solver = self.solver._replace(side=side)
        if (solver, kernel, turn) not in self._stages:
            packed = self._packed[side]
            blocks_df = (
                packed.of_split_keys
                if kernel is BlockSolver.moments
                else packed.blocks[turn]
            )
            unused_columns = () if kernel in _SCORING_KERNELS else SCORING_ARRAYS
            self._stages[solver, kernel, turn] = (
                _group_by_task(blocks_df.drop(*unused_columns), turn),
                serialise_once(partial(solver.on_stored, kernel)),
                StructType.fromDDL(schema),
            )
        grouped_blocks, run_kernel, output_schema = self._stages[solver, kernel, turn]
        cogrouped = grouped_blocks.cogroup(_group_by_task(df, turn))
        return cogrouped.applyInArrow(
            lambda block, incoming: run_kernel(block, incoming), output_schema
        )


def _aggregate_cells(ratings: DataFrame, folds: int, seed: int) -> DataFrame:
    """Aggregate each user-movie pair into one weighted cell per fold to avoid skew from duplicates."""
    priors = [f"{side}_prior" for side in SIDES]
    input_priors = [name for name in priors if name in ratings.columns]
    df = assign_random_folds(
        ratings.select(*PAIR_KEYS, "rating", *input_priors), folds, seed
    )
    return df.groupBy(*PAIR_KEYS, F.col("fold").alias("own_fold")).agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
        F.stddev_pop("rating").alias("deviation"),
        *(
            (F.max(name) if name in input_priors else F.lit(0.0)).alias(name)
            for name in priors
        ),
    )


def _group_by_task(df: DataFrame, turn: range) -> GroupedData:
    """Group by task. Ids are taken modulo the partition count, so consecutive tasks get one each."""
    return df.repartitionById(len(turn), "task").groupBy("task")


def _round_up_to_full_waves(min_blocks: int, folds: int, slots: int) -> int:
    """Return the blocks per fold, rounded up from `min_blocks` to leave few task slots idle."""
    n_tasks = folds * max(min_blocks, math.ceil(slots / folds))
    return math.ceil(n_tasks / slots) * slots // folds
