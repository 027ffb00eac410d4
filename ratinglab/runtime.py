"""Spark runtime helpers for shuffle sizing, concurrent actions and literal tables."""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VerificationError(RuntimeError):
    """Raised when a job's result fails validation and should not be published."""


def verify(condition: bool, message: str) -> None:
    """Raise `VerificationError` with `message` if `condition` is false."""
    if not condition:
        raise VerificationError(message)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def serialise_once(kernel: Callable[..., Any]) -> Callable[..., Any]:
    """Pickle `kernel` once and wrap it, so a loop does not reserialise its code for every stage."""
    pickled_kernel = cloudpickle.dumps(kernel)
    return lambda *args: pickle.loads(pickled_kernel)(*args)


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as settings or scores, that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(literal_array(records, struct_type.simpleString()))
    )
