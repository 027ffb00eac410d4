"""Per-shard and per-bucket kernels for finding and removing duplicate passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import (
    concatenated_ranges,
    from_bytes,
    to_bytes,
    to_list_array,
)
from ratinglab.llm.kernels.words import mix64, split_words

PROBE_SCHEMA = "bucket INT, blocks BINARY, probes BINARY, shard INT"
HIT_SCHEMA = "shard INT, anchors BINARY"
EXTENSION_SCHEMA = "bucket INT, keys BINARY, firsts BINARY, again BINARY, shard INT"
SOURCE_SCHEMA = "shard INT, keys BINARY, sources BINARY"
CUT_SCHEMA = (
    "text STRING, n_words BIGINT, n_removed BIGINT,"
    " repeats ARRAY<STRUCT<start: BIGINT, n_words: BIGINT, source_id: BIGINT>>"
)

# An anchor packs a bucket ID and a 32-bit hash. A collision only costs a failed extension.
_ANCHOR_BITS = np.uint64(32)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class _Shard:
    """A shard's tokenised documents, flattened into arrays with one entry per word."""

    def __init__(self, docs: pa.Table, block_words: int) -> None:
        words = split_words(docs["text"].combine_chunks())
        self.counts = words.counts
        self.owners = words.owners
        self.doc_ids = docs["doc_id"].fill_null(0).to_numpy()[words.owners]
        self.places = concatenated_ranges(np.zeros_like(words.counts), words.counts)
        has_id = docs["doc_id"].is_valid().to_numpy()
        self.words_left = (words.counts * has_id)[words.owners] - self.places
        self.rolling = _rolling_hash(words.hashes(), block_words)


class AnchorSearch(NamedTuple):
    """The three per-shard passes that deduplicate spans of at least `min_words` words."""

    min_words: int
    n_buckets: int

    @property
    def block_words(self) -> int:
        """The largest block size for which every duplicate span contains an aligned block."""
        return (self.min_words + 1) // 2

    def probes(self, docs: pa.Table) -> pa.Table:
        """Return the shard's distinct aligned-block and rolling-window hashes for each bucket."""
        _, anchors, is_block = self._anchors(_Shard(docs, self.block_words))
        blocks = _distinct(anchors[is_block])
        probes = _distinct(anchors)
        buckets = _distinct(probes >> _ANCHOR_BITS)
        columns = {"bucket": buckets.astype(np.int32)}
        for name, hashes in (("blocks", blocks), ("probes", probes)):
            ends = np.searchsorted(hashes >> _ANCHOR_BITS, buckets, side="right")
            columns[name] = to_bytes(hashes.astype(np.uint32), np.diff(ends, prepend=0))
        return _add_shard_column(pa.table(columns), docs)

    def extensions(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """Extend anchor hits to `min_words` words and return the distinct fingerprints by bucket.

        Each has its lowest document ID in the shard and a flag for whether a later one contains it.
        """
        shard = _Shard(docs, self.block_words)
        starts, anchors, is_block = self._anchors(shard)
        local_anchors, local_counts = np.unique(
            anchors[_is_in(anchors, anchors[is_block])], return_counts=True
        )
        hit_anchors = np.concatenate(
            [local_anchors[local_counts > 1], from_bytes(replies["anchors"], np.uint64)]
        )
        hit_starts = starts[_is_in(anchors, hit_anchors)]

        covers_hit = _range_mask(
            hit_starts + 1 - self.block_words, hit_starts + 1, len(shard.places)
        )
        starts = np.flatnonzero(covers_hit & (shard.words_left >= self.min_words))
        keys, buckets = self._fingerprints(shard, starts)
        order = np.lexsort((shard.doc_ids[starts], keys))
        keys = keys[order]
        buckets = buckets[order]
        doc_ids = shard.doc_ids[starts[order]]
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        in_later_doc = doc_ids[first_idx + counts - 1] > doc_ids[first_idx]
        columns = {
            "keys": keys[first_idx],
            "firsts": doc_ids[first_idx],
            "again": in_later_doc,
        }
        return _add_shard_column(_packed("bucket", buckets[first_idx], columns), docs)

    def cut(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """Merge extensions found in an earlier document into duplicate spans and remove them."""
        shard = _Shard(docs, self.block_words)
        starts = np.flatnonzero(shard.words_left >= self.min_words)
        keys, _ = self._fingerprints(shard, starts)
        match_idx = pc.index_in(keys, pa.array(from_bytes(replies["keys"], np.uint64)))
        starts = starts[match_idx.is_valid().to_numpy(zero_copy_only=False)]
        sources = from_bytes(replies["sources"], np.int64)[
            match_idx.drop_null().to_numpy()
        ]
        is_duplicate = shard.doc_ids[starts] > sources
        starts = starts[is_duplicate]
        sources = sources[is_duplicate]

        is_span_start = shard.places[starts] == 0
        is_span_start[1:] |= (np.diff(starts) > 1) | (sources[1:] != sources[:-1])
        is_span_start[:1] = True
        lengths = (
            np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
            + self.min_words
            - 1
        )
        starts = starts[is_span_start]
        sources = sources[is_span_start]
        is_removed = _range_mask(starts, starts + lengths, len(shard.places))
        n_removed = np.bincount(shard.owners[is_removed], minlength=docs.num_rows)

        texts = docs["text"].cast(pa.binary()).to_pylist()
        ends = np.cumsum(shard.counts)
        for row in np.flatnonzero(n_removed):
            texts[row] = _remove_words(
                texts[row], is_removed[ends[row] - shard.counts[row] : ends[row]]
            )
        repeats = {
            "start": shard.places[starts],
            "n_words": lengths,
            "source_id": sources,
        }
        n_repeats = np.bincount(shard.owners[starts], minlength=docs.num_rows)
        columns = {
            "row": docs["row"],
            "text": pa.array(texts, pa.string()),
            "n_words": shard.counts,
            "n_removed": n_removed,
            "repeats": to_list_array(
                pa.record_batch(repeats).to_struct_array(), n_repeats
            ),
        }
        return pa.table(columns)

    def _anchors(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rolling window's start, its anchor and whether it is an aligned block."""
        starts = np.flatnonzero(shard.words_left >= self.block_words)
        anchors = shard.rolling[starts] % (np.uint64(self.n_buckets) << _ANCHOR_BITS)
        return starts, anchors, shard.places[starts] % self.block_words == 0

    def _fingerprints(
        self, shard: _Shard, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the `min_words`-word window at each start to a key and an independent bucket."""
        left = shard.rolling[starts]
        right = shard.rolling[starts + self.min_words - self.block_words]
        return mix64(left) + right, mix64(mix64(right) + left) % np.uint64(
            self.n_buckets
        )


def hits(messages: pa.Table) -> pa.Table:
    """Return each shard's anchors that match an aligned block and also occur in another shard."""
    probes = from_bytes(messages["probes"], np.uint32)
    shard_ids = _get_source_shards(messages, "probes", 4)
    match_idx = np.flatnonzero(
        _is_in(probes, from_bytes(messages["blocks"], np.uint32))
    )
    _, inverse, n_shards = np.unique(
        probes[match_idx], return_inverse=True, return_counts=True
    )
    shared_idx = match_idx[n_shards[inverse] > 1]
    bucket_prefix = np.uint64(messages["bucket"][0].as_py()) << _ANCHOR_BITS
    return _packed(
        "shard", shard_ids[shared_idx], {"anchors": bucket_prefix + probes[shared_idx]}
    )


def first_holders(messages: pa.Table) -> pa.Table:
    """Return, per shard, the lowest document ID of each extension it repeats in a later document."""
    keys = from_bytes(messages["keys"], np.uint64)
    first_doc_ids = from_bytes(messages["firsts"], np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sources = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(sources, inverse, first_doc_ids)
    is_duplicate = (first_doc_ids > sources[inverse]) | from_bytes(
        messages["again"], np.bool_
    )
    columns = {"keys": keys[is_duplicate], "sources": sources[inverse[is_duplicate]]}
    return _packed(
        "shard", _get_source_shards(messages, "keys", 8)[is_duplicate], columns
    )


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` entries by repeated doubling. Trailing windows wrap around."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        hashes = mix64(hashes) + np.roll(hashes, -shift)
        covered = covered + shift
    return mix64(hashes)


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any [start, end) range."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0), minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words and their trailing whitespace from the text."""
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE[data]
    word_numbers = np.cumsum(~is_space & np.append(True, is_space[:-1]))
    return data[~np.append(False, is_removed)[word_numbers]].tobytes()


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _packed(
    key_column: str, keys: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Group by `keys` and return one row per key, with each column's values packed as bytes."""
    order = np.argsort(keys, kind="stable")
    unique_keys, counts = np.unique(keys[order], return_counts=True)
    packed = {name: to_bytes(values[order], counts) for name, values in columns.items()}
    return pa.table({key_column: unique_keys.astype(np.int32), **packed})


def _add_shard_column(messages: pa.Table, docs: pa.Table) -> pa.Table:
    return messages.append_column(
        "shard", pa.repeat(docs["shard"][0], messages.num_rows)
    )


def _get_source_shards(messages: pa.Table, column: str, entry_bytes: int) -> np.ndarray:
    n_entries = pc.binary_length(messages[column]).to_numpy() // entry_bytes
    return messages["shard"].to_numpy().repeat(n_entries)
