"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratinglab.runtime import task_slots
from ratinglab.sources.storage import resolve_hadoop_path
from ratinglab.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MIN_REPARTITION_BYTES = 1 << 20
MAX_REPARTITION_BYTES = 128 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet`.

    A table stored as one medium-sized file may have a single row group and use only one core,
    so it is repartitioned across the task slots. Other tables are not shuffled.
    """
    location = table_path(data_dir, name)
    df = spark.read.parquet(location)
    file_system, path = resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    if (
        status.isFile()
        and MIN_REPARTITION_BYTES <= status.getLen() <= MAX_REPARTITION_BYTES
    ):
        return df.repartition(
            task_slots(spark), df.metadataColumn("_metadata")["row_index"]
        )
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, name)
