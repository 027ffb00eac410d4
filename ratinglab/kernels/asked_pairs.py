"""Filter the movie pairs in users' rating histories down to the requested pairs.

Requested pairs are stored in a blocked Bloom filter, with all bits for a pair in one word. There
are no false negatives, and a false positive passes for every user, so its sums are also complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import concatenated_ranges, group_slices

BLOOM_WORD_SCHEMA = "word INT, bits BIGINT"
CO_RATING_SCHEMA = "movie_id BIGINT, neighbour_id BIGINT, x DOUBLE, y DOUBLE"
BITS_PER_KEY = 5
CHUNK_PAIRS = 1 << 15


class PairBloomFilter(NamedTuple):
    """Bloom filter parameters for one pass (`turn`). `n_words` must be a power of two.

    Pairs are assigned to passes by the hash of the lower movie id, so each is generated only once.
    """

    n_words: int
    turn: int
    n_turns: int

    def marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `word` index and `bits` mask for each pair assigned to this pass."""
        for batch in batches:
            ids = [
                batch[name].to_numpy().astype(np.int64)
                for name in ("movie_id", "neighbour_id")
            ]
            low_hash = _hash_ids(np.minimum(*ids))
            high_hash = _hash_ids(np.maximum(*ids))
            word, bits = self._places(
                (low_hash ^ high_hash)[low_hash % self.n_turns == self.turn]
            )
            yield pa.record_batch({"word": word.astype(np.int32), "bits": bits})

    def co_ratings(
        self, batches: Iterator[pa.RecordBatch], words: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each user's `x` and `y` values for pairs that match the Bloom filter `words`.

        Each input row holds two sorted lists from one user's history: `movie_id` with values `x`,
        and `neighbour_id` with values `y`. Movies are paired only with neighbours of higher id.
        """
        for batch in batches:
            movies, neighbours, x, y = (
                pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)
                for name in ("movie_id", "neighbour_id", "x", "y")
            )
            movies = movies.astype(np.int64)
            neighbours = neighbours.astype(np.int64)
            movie_hashes = _hash_ids(movies)
            neighbour_hashes = _hash_ids(neighbours)
            left_idx = np.flatnonzero(movie_hashes % self.n_turns == self.turn)
            rows = pc.list_parent_indices(batch["movie_id"]).to_numpy()[left_idx]
            sizes = pc.list_value_length(batch["neighbour_id"]).to_numpy()
            ends = np.cumsum(sizes)[rows]
            starts = _segmented_upper_bound(
                neighbours, movies[left_idx], ends - sizes[rows], ends
            )
            counts = ends - starts
            matches = [np.zeros((2, 0), np.int64)]
            for chunk in group_slices(np.cumsum(counts) // CHUNK_PAIRS):
                left = left_idx[chunk].repeat(counts[chunk])
                right = concatenated_ranges(starts[chunk], counts[chunk])
                word, bits = self._places(movie_hashes[left] ^ neighbour_hashes[right])
                hits = np.flatnonzero(words[word] & bits == bits)
                matches.append(np.array([left[hits], right[hits]]))
            left, right = np.concatenate(matches, axis=1)
            pairs = {"movie_id": movies[left], "neighbour_id": neighbours[right]}
            yield pa.record_batch(pairs | {"x": x[left], "y": y[right]})

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = 1 << (hashes & 63)
        for i in range(1, BITS_PER_KEY):
            bits |= 1 << (hashes >> 6 * i & 63)
        return hashes >> 32 & (self.n_words - 1), bits


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each id with the SplitMix64 finalizer."""
    hashes = ids.view(np.uint64)
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return (hashes ^ hashes >> 31).view(np.int64)


def _segmented_upper_bound(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the first value above the target in each sorted segment, or its end."""
    low = starts.copy()
    high = ends.copy()
    active = np.flatnonzero(starts < ends)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_above = values[mid] > targets[active]
        high[active[is_above]], low[active[~is_above]] = (
            mid[is_above],
            mid[~is_above] + 1,
        )
        active = active[low[active] < high[active]]
    return low
