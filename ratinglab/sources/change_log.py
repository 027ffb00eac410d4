"""Parquet tables built from labelled change sets, such as deliveries or micro-batches.

Each change set is one directory and is visible only after its write commits. Writes are idempotent
per label, so a retried or resumed job neither loses nor duplicates rows. A table assumes a single
writer at a time. Directories are listed once, when the table is opened, so the cost of applying a
change set does not grow with the log. Reopen the table to see changes from another writer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ratinglab.runtime import literal_table
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import join_path, list_entry_names, get_size_bytes

COMPACTION_INTERVAL = 16
SERIAL_DIGITS = 10

Transform = Callable[[DataFrame], DataFrame]


class ChangeLog:
    """An append-only table."""

    def __init__(self, outputs: Outputs, schema: str) -> None:
        self.spark = outputs.spark
        self.schema = schema
        self._changes = outputs.within("changes")
        self._names = self._changes.finished()
        self._labels = dict.fromkeys(name.partition("-")[2] for name in self._names)

    def labels(self) -> list[str]:
        """Return the labels of the applied change sets, oldest first."""
        return list(self._labels)

    def apply(self, label: str, df: DataFrame) -> bool:
        """Append `df` as change set `label`. Return False if the label was already applied.

        Columns not in the schema are dropped, and columns missing from `df` are read as null.
        """
        if label in self._labels:
            return False
        columns = [
            name for name in StructType.fromDDL(self.schema).names if name in df.columns
        ]
        name = f"{_format_serial(len(self._names) + 1)}-{label}"
        self._changes.write(name, df.select(*columns))
        self._names.append(name)
        self._labels[label] = None
        return True

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.history()

    def history(self) -> DataFrame:
        """Return the rows of all change sets."""
        return self._read([self._changes.path(name) for name in self._names])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class _CompactedPart(NamedTuple):
    """A directory containing change sets `first` through `last`, merged to one row per key."""

    first: int
    last: int
    folder: str


class MergedTable(ChangeLog):
    """A keyed merge-on-read table whose upsert cost scales with the change size, not table size.

    `merge` reduces each key to one row and must return the same result when some of its input is
    already merged. Change sets contain one row per key.

    A read merges at most `compact_every` parts. Above that threshold, size-tiered compaction merges
    the newest parts into a snapshot, including an older part only once the newer parts together
    reach its size. A row is therefore rewritten about once each time its part doubles in size, and
    small changes do not trigger a rewrite of a large table.
    """

    def __init__(
        self,
        outputs: Outputs,
        schema: str,
        merge: Transform,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(outputs, schema)
        self.merge = merge
        self.compact_every = compact_every
        self._snapshots = outputs.within("snapshots")
        self._parts = self._stored_parts()

    def apply(self, label: str, df: DataFrame) -> bool:
        """Upsert `df` as change set `label`. Return False if the label was already applied."""
        is_new = super().apply(label, df)
        if is_new:
            self._parts.append(self._change_set(len(self._names)))
        if len(self._parts) > self.compact_every:
            sizes = [get_size_bytes(self.spark, part.folder) for part in self._parts]
            self._merge_parts(_find_compaction_start(sizes))
        return is_new

    def read(self, only: Transform | None = None) -> DataFrame:
        """Return the current row per key, optionally filtering keys with `only` before merging."""
        df = self._read([part.folder for part in self._parts])
        df = df if only is None else only(df)
        return self.merge(df) if len(self._parts) > 1 else df

    def compact(self) -> None:
        """Compact the table into a single snapshot that can be read without merging."""
        if len(self._parts) > 1:
            self._merge_parts(0)

    def _merge_parts(self, start: int) -> None:
        parts = self._parts[start:]
        first, last = parts[0].first, parts[-1].last
        name = f"{_format_serial(first)}-{_format_serial(last)}"
        self._write_snapshot(
            name, self.merge(self._read([part.folder for part in parts]))
        )
        self._parts[start:] = [_CompactedPart(first, last, self._snapshots.path(name))]

    def _write_snapshot(self, name: str, df: DataFrame) -> None:
        self._snapshots.write(name, df)

    def _stored_parts(self) -> list[_CompactedPart]:
        """List parts covering each change set once, oldest first, using the widest snapshots."""
        widest_by_start = {}
        for name in self._snapshots.finished():
            first, _, last = name.rpartition("-")
            snapshot = _CompactedPart(
                int(first or 1), int(last), self._snapshots.path(name)
            )
            widest_by_start[snapshot.first] = max(
                snapshot, widest_by_start.get(snapshot.first, snapshot)
            )
        parts, sequence_number = [], 1
        while sequence_number <= len(self._names):
            parts.append(
                widest_by_start.get(sequence_number)
                or self._change_set(sequence_number)
            )
            sequence_number = parts[-1].last + 1
        return parts

    def _change_set(self, sequence_number: int) -> _CompactedPart:
        return _CompactedPart(
            sequence_number,
            sequence_number,
            self._changes.path(self._names[sequence_number - 1]),
        )


class IndexedLog(MergedTable):
    """An append-only table optimized for reading a few partitions, such as months.

    Change sets are written unpartitioned. They are compacted with the size-tiered strategy of
    `MergedTable` into snapshots partitioned by `section` and sorted by `order`. A lookup therefore
    reads a bounded number of recent change sets plus the matching partitions of a few snapshots.
    """

    def __init__(
        self,
        outputs: Outputs,
        schema: str,
        section: Column,
        order: str,
        compact_every: int,
    ) -> None:
        super().__init__(outputs, schema, lambda df: df, compact_every)
        self._section, self._order = section, order

    def near(self, sections: Iterable[str]) -> DataFrame:
        """Read the snapshot partitions in `sections`, plus all uncompacted change sets in full."""
        requested_partitions = {f"section={section}" for section in sections}
        paths = []
        for part in self._parts:
            if part.first == part.last:
                paths.append(part.folder)
            else:
                matching_partitions = requested_partitions.intersection(
                    list_entry_names(self.spark, part.folder)
                )
                paths += [join_path(part.folder, name) for name in matching_partitions]
        return self._read(paths)

    def _write_snapshot(self, name: str, df: DataFrame) -> None:
        rebalanced_df = df.withColumn("section", self._section).hint(
            "rebalance", "section"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("section", self._order)
        self._snapshots.write(name, sorted_df, ["section"])


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest part that is no larger than all newer parts combined.

    Falls back to the second-to-last part.
    """
    candidates = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes) - 2)


def _format_serial(sequence_number: int) -> str:
    return str(sequence_number).zfill(SERIAL_DIGITS)
