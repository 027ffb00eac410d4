"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ratinglab.kernels.arrays import concatenated_ranges, to_list_array
from ratinglab.llm.kernels.words import (
    MEBIBYTE,
    HASH_MULTIPLIER,
    factorize,
    map_in_chunks,
    mix64,
    iter_chunk_slices,
    split_words,
)

N_SAMPLES = 256
SKETCH_BITS = 1024
SHINGLE_CHUNK_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes (flattened) and the set sizes."""
    words = split_words(pc.ascii_lower(texts))

    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = np.cumsum(words.counts + width) - words.counts - width
    padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
    padded[np.arange(len(words.ids)) + width * words.owners] = words.hashes()
    windows = padded
    for offset in range(1, width):
        windows = mix64(windows[:-1]) + padded[offset:]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(windows[concatenated_ranges(starts, counts)])

    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def shingle_lists(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each text's shingle set as a list in the `shingles` field."""

    def shingle_chunk(chunk: pa.Array) -> dict:
        hashes, sizes = shingle_sets(chunk, width)
        return {"shingles": to_list_array(hashes.view(np.int64), sizes)}

    return map_in_chunks(texts, MEBIBYTE // 2, shingle_chunk)


def minhash_signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute `N_SAMPLES` MinHash samples per set, each hashed with its signature position."""
    seeds = mix64(np.arange(1, N_SAMPLES + 1, dtype=np.uint64) * HASH_MULTIPLIER)
    values = hashes.astype(np.uint32) | 1
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts)
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    samples = np.zeros((len(sizes), N_SAMPLES), np.uint64)
    samples[sizes > 0] = np.stack(min_hashes, axis=1)
    return mix64(samples + seeds)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build a packed bitmap per row, setting each bit that an odd number of samples hash to."""
    bits = (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
    parities = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(parities, (np.arange(len(samples))[:, None], bits), 1)
    return np.packbits(parities, axis=1)


def signatures(
    batches: Iterator[pa.RecordBatch], width: int, n_bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle count, fingerprint, LSH band keys and odd sketch per (`doc_id`, `text`)."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], MEBIBYTE // 2):
            hashes, sizes = shingle_sets(batch["text"][rows], width)
            samples = minhash_signatures(hashes, sizes)
            bands = samples[:, : n_bands * band_rows].reshape(-1, band_rows).sum(axis=1)
            hash_sets = np.split(hashes, np.cumsum(sizes)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxh3_128_digest(hash_set.tobytes()) for hash_set in hash_sets
                    ],
                    "bands": to_list_array(
                        bands.view(np.int64), np.full(len(sizes), n_bands)
                    ),
                    "sketch": [sketch.tobytes() for sketch in odd_sketches(samples)],
                }
            )


def close_sketches(sketches: pa.Array, max_distance: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs with Hamming distance <= `max_distance`."""
    bitmaps = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(sketches), -1
    )
    distances = np.zeros((len(bitmaps), len(bitmaps)), np.uint16)
    for row, sketch in enumerate(bitmaps[:-1]):
        distances[row, row + 1 :] = np.bitwise_count(sketch ^ bitmaps[row + 1 :]).sum(
            axis=1
        )
    return distances + distances.T <= max_distance


def similar_texts(texts: pa.Array, width: int, min_percent: int) -> np.ndarray:
    """Return a boolean matrix of pairs with exact shingle Jaccard similarity >= `min_percent`."""
    hashes, sizes = shingle_sets(texts, width)
    shingle_ids = factorize(hashes)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunk_ids, columns = np.divmod(
        factorize(shingle_ids[is_shared]), SHINGLE_CHUNK_SIZE
    )
    order = np.argsort(chunk_ids, kind="stable")
    n_shared = np.zeros((len(sizes), len(sizes)), np.int64)
    for entries in np.split(order, np.cumsum(np.bincount(chunk_ids)))[:-1]:
        chunk_texts, rows = np.unique(text_indices[entries], return_inverse=True)
        incidence = np.zeros((len(chunk_texts), columns[entries].max() + 1), np.float32)
        incidence[rows, columns[entries]] = 1
        n_shared[np.ix_(chunk_texts, chunk_texts)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return (n_shared > 0) & (
        (100 + min_percent) * n_shared >= min_percent * (sizes[:, None] + sizes)
    )
