"""Streaming digests of lists that may not fit in memory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa

ROWS_PER_BATCH = 10_000


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each key's comma-joined texts from sorted (key, text) rows."""

    def hash_group(key: bytes, group: Iterator[tuple[bytes, str]]) -> dict:
        hasher = sha256(next(group)[1].encode())
        for _, text in group:
            hasher.update(f",{text}".encode())
        return {"key": key, "digest": hasher.hexdigest()}

    return _to_record_batches(
        hash_group(key, group) for key, group in _group_by_key(batches)
    )


def chained_names(
    batches: Iterator[pa.RecordBatch], name_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build a hash chain for each key from sorted (key, depth, digest) rows.

    A key's first `top` is the hash of empty input, and each later one hashes the previous row's
    `top` and digest. `is_last` marks the key's final row.
    """

    def build_chain(group: Iterator[tuple[int, int, bytes]]) -> Iterator[dict]:
        prefix_hash = sha256().digest()[:name_bytes]
        for (key, depth, digest), next_row in pairwise(chain(group, [None])):
            yield {
                "conv_id": key,
                "depth": depth,
                "top": prefix_hash,
                "is_last": next_row is None,
            }
            prefix_hash = sha256(prefix_hash + digest).digest()[:name_bytes]

    return _to_record_batches(
        row for _, group in _group_by_key(batches) for row in build_chain(group)
    )


def _group_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return groupby(rows, itemgetter(0))


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
