"""Checkpoints and scratch storage for intermediate results.

Results are written to shared storage, so losing an executor only loses its running tasks. Paths
may be on any file system that Spark can access.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Scratch tables are mostly ids, for which delta encoding is smaller and faster than a dictionary.
# Ratings cannot be delta encoded, and Parquet falls back automatically if their dictionary is too big.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#rating": "true",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def join_path(folder: str, *names: str) -> str:
    """Join the path segments `names` onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at `location`."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories in `folder`."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the file or directory tree at `location`."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratinglab-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "ratinglab", f"{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage. Use for aggregates that are read in full.

    Upstream shuffle files are released immediately. Spark would otherwise keep them until the
    driver runs garbage collection, and an iterative job could fill the disks before then.
    """
    get_checkpoint_dir(frame.sparkSession)
    df_copy = frame.select("*")
    checkpointed_df = df_copy.checkpoint()
    _release_shuffles(df_copy)
    return checkpointed_df


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(frame.observe(observation, *metric_columns)), observation.get


def collect_and_release(summary_df: DataFrame) -> list[Row]:
    """Collect a small DataFrame and release its shuffle files, as `checkpoint` does."""
    df_copy = summary_df.select("*")
    rows = df_copy.collect()
    _release_shuffles(df_copy)
    return rows


class CheckpointManager:
    """Creates and tracks checkpoints so they can be deleted when no longer needed."""

    def __init__(self) -> None:
        self._made: list[DataFrame] = []

    def add(self, frame: DataFrame) -> DataFrame:
        """Call `checkpoint` and track the checkpoint for cleanup."""
        checkpointed_df = checkpoint(frame)
        self._made.append(checkpointed_df)
        return checkpointed_df

    def add_measured(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Call `checkpoint_with_metrics` and track the checkpoint for cleanup."""
        checkpointed_df, metric_values = checkpoint_with_metrics(frame, **metrics)
        self._made.append(checkpointed_df)
        return checkpointed_df, metric_values

    def replace(self, *parts: DataFrame) -> DataFrame:
        """Checkpoint `parts` sequentially, track them for cleanup and return their union.

        Previous checkpoints are deleted only afterwards, because `parts` may depend on them.
        """
        checkpointed_parts = [checkpoint(part) for part in parts]
        self.clear()
        self._made += checkpointed_parts
        return reduce(DataFrame.union, checkpointed_parts)

    def clear(self) -> None:
        """Delete all tracked checkpoints. They cannot be read afterwards."""
        while self._made:
            checkpointed_df = self._made.pop()
            location = (
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            file_system, path = resolve_hadoop_path(
                checkpointed_df.sparkSession, location
            )
            file_system.delete(path, True)


@contextmanager
def kept_in_place(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` to executor disks until the context exits.

    Unlike a checkpoint, a cached DataFrame preserves its partitioning, so joins on the partition
    key do not reshuffle it. It also retains its lineage, so Spark can recompute lost partitions.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def scratch_table(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `frame` as a temporary Parquet table.

    Use for large tables, such as the ratings, where downstream steps benefit from column pruning.
    The table is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    scratch_df, _ = _write_scratch(frame, partition_by)
    return scratch_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this context when it exits, even on error.

    Operator results are lazy and may depend on these tables, so write them out inside the context.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class ScratchSeries:
    """Manages the scratch tables of an iterative job, retaining only the latest."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], object] = lambda: None

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a new scratch table, then delete the previous one, which `frame` may depend on."""
        scratch_df, delete_table = _write_scratch(frame)
        self._remove_latest()
        self._remove_latest = delete_table
        return scratch_df


def _release_shuffles(computed: DataFrame) -> None:
    """Delete the shuffle files of an executed DataFrame.

    Skips plans that read a non-checkpointed RDD, such as a streaming micro-batch, because other
    queries may still need its shuffle files.
    """
    execution = computed._jdf.queryExecution()
    leaves = execution.optimizedPlan().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    if all(
        node.rdd().isCheckpointed()
        for node in leaf_nodes
        if node.nodeName().endswith("RDD")
    ):
        execution.toRdd().cleanShuffleDependencies(False)
        # AQE removes empty stages from the plan, but their shuffle files still need cleanup.
        plan = execution.executedPlan()
        cleaner = computed.sparkSession._jsc.sc().cleaner()
        if plan.nodeName() == "AdaptiveSparkPlan" and cleaner.isDefined():
            for shuffle_id in list(plan.context().shuffleIds()):
                cleaner.get().doCleanupShuffle(shuffle_id, False)


def _write_scratch(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, Callable[[], object]]:
    """Write a scratch table and return a DataFrame that reads it and a callback that deletes it."""
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    frame.write.options(**_SCRATCH_OPTIONS).parquet(
        scratch_dir, partitionBy=list(partition_by)
    )
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)

    def delete_table() -> None:
        if file_system.delete(path, True):
            file_system.cancelDeleteOnExit(path)

    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(delete_table)
    return spark.read.schema(frame.schema).parquet(scratch_dir), delete_table
