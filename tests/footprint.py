"""Helpers for inspecting the storage usage of a local Spark session."""

import os
import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from ratinglab.sources.storage import get_checkpoint_dir


def list_shuffle_files(spark) -> set[str]:
    """Return the names of the shuffle files currently on disk."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    listings = (
        names
        for local_dir in block_manager.localDirsString()
        for _, _, names in os.walk(local_dir)
    )
    return {name for names in listings for name in names if name.startswith("shuffle_")}


def find_leftover_shuffle_files(spark, baseline_files: set[str]) -> set[str]:
    """Return shuffle files not in the baseline, after waiting for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 10
    while (
        leftover_files := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leftover_files


class ShuffleSizeTracker:
    """Track the size of shuffle files written after the tracker was created."""

    def __init__(self, spark) -> None:
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self._folders = list(block_manager.localDirsString())
        self._seen = list_shuffle_files(spark)

    def new_bytes(self) -> int:
        """Return the total size in bytes of new shuffle files not counted by an earlier call."""
        total_bytes = 0
        for file in (
            file
            for local_dir in self._folders
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            if file.name not in self._seen:
                self._seen.add(file.name)
                with suppress(FileNotFoundError):
                    total_bytes += file.stat().st_size
        return total_bytes


def list_checkpoint_dirs(spark) -> set[Path]:
    """Return the existing RDD checkpoint directories."""
    get_checkpoint_dir(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def get_cached_table_ids(spark) -> set[int]:
    """Return the RDD IDs of the currently cached tables."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())
