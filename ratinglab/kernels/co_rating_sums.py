"""Aggregate co-rating sums per movie pair, from user histories or for one stripe of movies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import (
    concatenated_ranges,
    from_bytes,
    group_slices,
    to_bytes,
)

# Sums of x, y, x^2, y^2 and xy, where x and y are the values of the first and second movie.
SUM_COLUMNS = ("x", "y", "xx", "yy", "xy")
_PAIR_COUNT_COLUMNS = ("movie_id", "neighbour_id", "n_common")
SUMS_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in _PAIR_COUNT_COLUMNS),
        *(f"{n} DOUBLE" for n in SUM_COLUMNS),
    ]
)
PARTIAL_SUMS_SCHEMA = ", ".join(
    ["task INT", *(f"{name} BINARY" for name in (*_PAIR_COUNT_COLUMNS, *SUM_COLUMNS))]
)
CHUNK_PRODUCTS = 1 << 18
COUNTER_SLOTS = 1 << 20

# Short histories are buffered until they total this many pairs, then aggregated together.
COMBINED_PAIRS = 2_000_000


def history_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pairs from complete histories and serialize the sums by destination task.

    Each input row holds one user's movies in stripe order, with a `value` and `task` per movie.
    """
    buffer, n_pairs = [], 0
    for batch in batches:
        sizes = pc.list_value_length(batch["value"]).to_numpy().astype(np.int64)
        buffer = [*buffer, batch]
        n_pairs = n_pairs + (sizes * (sizes - 1) // 2).sum()
        if n_pairs >= COMBINED_PAIRS:
            yield _encode_partial_sums(pa.Table.from_batches(buffer))
            buffer, n_pairs = [], 0
    if n_pairs:
        yield _encode_partial_sums(pa.Table.from_batches(buffer))


def aggregate_stripe(
    stripe: pa.Table, encoded_partials: pa.Table, min_common: int
) -> pa.Table:
    """Merge a stripe's sums with `encoded_partials`; keep pairs with at least `min_common` users.

    Each row lists some of one user's ratings; the first `n_own` are for movies assigned to this
    stripe. Each pair involving one of those movies appears once.
    """
    partials = _decode_partial_sums(encoded_partials)
    sizes = pc.list_value_length(stripe["value"]).to_numpy()
    is_remote = concatenated_ranges(-stripe["n_own"].to_numpy(), sizes) >= 0
    user = np.unique(stripe["user_id"].to_numpy(), return_inverse=True)[1].repeat(sizes)
    movie_ids, (movie, *partials[:2]) = _factorize_ids(
        _flatten(stripe["movie_id"]), *partials[:2]
    )
    order = np.argsort(
        (user * 2 + is_remote) * len(movie_ids) + movie * ~is_remote, kind="stable"
    )
    ratings = user[order], movie[order], _flatten(stripe["value"])[order]
    first, second, *sums = _aggregate_pairs(
        ratings, ~is_remote[order], len(movie_ids), partials, min_common
    )
    return pa.table(
        [movie_ids[first], movie_ids[second], *sums],
        names=[*_PAIR_COUNT_COLUMNS, *SUM_COLUMNS],
    )


def _aggregate_pairs(
    ratings: tuple[np.ndarray, ...],
    is_local: np.ndarray,
    n_movies: int,
    partials: list[np.ndarray],
    min_common: int,
) -> list[np.ndarray]:
    """Pair local ratings with the user's later entries, merge `partials` and apply `min_common`.

    Products are computed for a few local movies at a time and aggregated immediately, so they do
    not accumulate in memory or get shuffled.
    """
    (user, movie, value), left_idx = ratings, np.flatnonzero(is_local)
    pair_counts = np.searchsorted(user, user[left_idx], side="right") - left_idx - 1
    left_movies = np.concatenate([movie[left_idx], partials[0]])
    n_pairs = np.bincount(
        left_movies, np.append(pair_counts, np.ones(len(partials[0]))), n_movies
    )
    chunk_ids = (np.cumsum(n_pairs) // CHUNK_PRODUCTS)[left_movies]
    order = np.argsort(chunk_ids, kind="stable")

    results = []
    for chunk in group_slices(chunk_ids[order]) or [slice(0)]:
        local_idx, partial_idx = np.split(
            order[chunk], [order[chunk].searchsorted(len(left_idx))]
        )
        first, second, *partial_sums = (
            column[partial_idx - len(left_idx)] for column in partials
        )
        left = np.repeat(left_idx[local_idx], pair_counts[local_idx])
        right = concatenated_ranges(left_idx[local_idx] + 1, pair_counts[local_idx])
        keys = movie[left] * n_movies + movie[right]
        partial_keys = first * n_movies + second

        # Hash collisions can only overcount, so the many rare pairs can be pruned without a sort.
        slot = keys & (COUNTER_SLOTS - 1)
        counters = np.bincount(slot, minlength=COUNTER_SLOTS)
        np.add.at(counters, partial_keys & (COUNTER_SLOTS - 1), partial_sums[0])
        candidates = np.flatnonzero(counters[slot] >= min_common)
        pairs, inverse = np.unique(
            np.append(keys[candidates], partial_keys), return_inverse=True
        )
        x = value[left[candidates]]
        y = value[right[candidates]]
        terms = map(
            np.append, (np.ones(len(x)), x, y, x * x, y * y, x * y), partial_sums
        )
        n_common, *sums = (np.bincount(inverse, term).astype(float) for term in terms)
        columns = [*np.divmod(pairs, n_movies), n_common.astype(np.int64), *sums]
        results.append([column[n_common >= min_common] for column in columns])
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _encode_partial_sums(histories: pa.Table) -> pa.RecordBatch:
    """Encode pair sums per task. Single-user pairs omit products, which derive from x and y."""
    sizes = pc.list_value_length(histories["value"]).to_numpy()
    movie_ids, (movie,) = _factorize_ids(_flatten(histories["movie_id"]))
    task_by_movie = np.zeros(len(movie_ids), np.int32)
    task_by_movie[movie] = _flatten(histories["task"])
    ratings = np.arange(len(sizes)).repeat(sizes), movie, _flatten(histories["value"])
    empty_partials = [np.zeros(0, np.int64)] * (
        len(_PAIR_COUNT_COLUMNS) + len(SUM_COLUMNS)
    )
    sums = _aggregate_pairs(
        ratings, np.ones(len(movie), bool), len(movie_ids), empty_partials, 1
    )

    order = np.argsort(task_by_movie[sums[0]], kind="stable")
    first, second, n_common, x, y, *products = (column[order] for column in sums)
    tasks, starts, counts = np.unique(
        task_by_movie[first], return_index=True, return_counts=True
    )
    n_multi_user = np.add.reduceat(n_common > 1, starts)
    ids = movie_ids[first], movie_ids[second]
    encoded = [to_bytes(column, counts) for column in (*ids, n_common, x, y)]
    encoded += [to_bytes(column[n_common > 1], n_multi_user) for column in products]
    return pa.record_batch(
        [tasks, *encoded], names=["task", *_PAIR_COUNT_COLUMNS, *SUM_COLUMNS]
    )


def _decode_partial_sums(encoded: pa.Table) -> list[np.ndarray]:
    ids_and_counts = [
        from_bytes(encoded[name], np.int64) for name in _PAIR_COUNT_COLUMNS
    ]
    x, y, *multi_user_products = (
        from_bytes(encoded[name], np.float64) for name in SUM_COLUMNS
    )
    products = np.array([x * x, y * y, x * y])
    products[:, ids_and_counts[-1] > 1] = multi_user_products
    return [*ids_and_counts, x, y, *products]


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _factorize_ids(*id_arrays: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct ids and each input array encoded as indices into them."""
    distinct = pc.unique(pa.chunked_array(id_arrays, pa.int64())).sort()
    indices = [
        pc.index_in(ids, distinct).to_numpy().astype(np.int64) for ids in id_arrays
    ]
    return distinct.to_numpy(), indices
