"""Serializes and deserializes the rows a task sends to a block as one compressed Arrow payload."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import group_slices

SERIALIZED_BATCH_SCHEMA = "block INT, parcel BINARY"

# Number of rows a task buffers before grouping them by block and serializing them.
BUFFER_ROWS = 1_000_000


def pack_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows by `block`, sorting on the first column so that it compresses well."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BUFFER_ROWS:
            yield _serialize_by_block(pa.Table.from_batches(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield _serialize_by_block(pa.Table.from_batches(buffer))


def deserialize_batches(serialized: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize and concatenate batches, which are expected to match `schema`."""
    tables = [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in serialized["parcel"]
    ]
    return pa.concat_tables(tables) if tables else schema.empty_table()


def distinct_values(serialized: pa.Table, schema: pa.Schema, column: str) -> pa.Table:
    """Return the distinct values of `column` in one block's batches, each with the `block` id."""
    values = deserialize_batches(serialized, schema)[column].unique()
    return pa.table(
        {"block": pa.repeat(serialized["block"][0], len(values)), column: values}
    )


class FactorizedColumn:
    """A dictionary-encoded column: distinct `values` and each row's index into them (`place`)."""

    def __init__(self, rows: pa.Table, name: str) -> None:
        encoded = rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
        self.name = name
        self.values = encoded.dictionary
        self.place = encoded.indices.to_numpy()

    def matched(self, lookup: pa.Table) -> pa.Table:
        """Return each value's row in `lookup`, or nulls if unmatched. Null keys never match."""
        keys = lookup[self.name].combine_chunks()
        return lookup.take(pc.index_in(self.values, keys, skip_nulls=True))

    def sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum `weights` per distinct value, or count rows if `weights` is None."""
        return np.bincount(self.place, weights, len(self.values))


def _serialize_by_block(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.combine_chunks().sort_by(rows.column_names[0]).sort_by("block")
    block_ids = rows["block"].to_numpy()
    data = rows.drop_columns("block")
    payloads = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for group in group_slices(block_ids):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, data.schema, options=options) as writer:
            writer.write_table(data.slice(group.start, group.stop - group.start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch([np.unique(block_ids), payloads], names=["block", "parcel"])
