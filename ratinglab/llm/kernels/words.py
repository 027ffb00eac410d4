"""Splits batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ratinglab.kernels.arrays import group_slices

MEBIBYTE = 1 << 20
MAX_CACHED_BYTES = 64 * MEBIBYTE
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one value per vocabulary entry."""
        values = vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))[
            self.ids
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace. `ids` index into `vocabulary`, and `owners` into `texts`."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), text_indices, counts
    )


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of `texts`, each exceeding `max_bytes` by at most one text.

    Releases unused Arrow memory after each chunk, since the worker would otherwise retain it.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for rows in group_slices((np.cumsum(sizes) - sizes) // max_bytes):
        yield rows
        pa.default_memory_pool().release_unused()


def map_in_chunks(
    texts: pa.Array, max_bytes: int, func: Callable[[pa.Array], dict]
) -> pa.StructArray:
    """Apply `func` in chunks to bound memory use, and return its columns as one struct array."""
    batches = (
        pa.record_batch(func(texts[rows]))
        for rows in iter_chunk_slices(texts, max_bytes)
    )
    return pa.concat_arrays([batch.to_struct_array() for batch in batches])


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list of Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode `keys` as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def group_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer `key` into one batch per value."""
    buffered, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for rows in group_slices(keys):
            if buffered and keys[rows.start] != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[rows])
            current_key = keys[rows.start]
    if buffered:
        yield pa.concat_batches(buffered)


class WordCache:
    """Caches the result of `compute` per word, resetting once it exceeds `MAX_CACHED_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "value": compute([])}
        )

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the value for each of the distinct words in `vocabulary`, computing any misses."""
        vocabulary = vocabulary.cast(pa.string())
        vocabulary_indices = pc.index_in(self._known["word"], vocabulary)
        cached_values = self._known["value"].filter(vocabulary_indices.is_valid())
        rows = np.full(len(vocabulary), -1)
        rows[vocabulary_indices.drop_null().to_numpy()] = np.arange(len(cached_values))
        misses = vocabulary.filter(rows < 0)
        rows[rows < 0] = len(cached_values) + np.arange(len(misses))
        computed = self._compute(to_strings(misses))

        # Append new words as a separate chunk to avoid copying existing cache entries.
        new_entries = pa.table({"word": misses, "value": computed})
        is_full = self._known.nbytes > MAX_CACHED_BYTES
        self._known = (
            new_entries if is_full else pa.concat_tables([self._known, new_entries])
        )
        return pa.concat_arrays([*cached_values.chunks, computed]).take(rows)
