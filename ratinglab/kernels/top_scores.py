"""Inverted lists of item vectors, and top-k inner product search within one tile."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from ratinglab.kernels.arrays import (
    concatenated_ranges,
    group_slices,
    to_list_array,
    to_matrix,
)

LIST_SCHEMA = (
    "list_id BIGINT, item_ids ARRAY<BIGINT>, vectors ARRAY<DOUBLE>,"
    " centre ARRAY<DOUBLE>, spread ARRAY<DOUBLE>, near DOUBLE, far DOUBLE, radius DOUBLE"
)
MATCH_SCHEMA = "query_id BIGINT, item_id BIGINT, list_id BIGINT, score DOUBLE"
QUERY_CHUNK = 2048
SEARCH_CHUNK = 16_384
KMEANS_ITERATIONS = 6
MAX_LIST_SIZE_FACTOR = 4
INITIAL_PROBE_LISTS = 4
CANDIDATES_PER_RESULT = 8
OUTLIER_FRACTION = 0.1

# Scores within this tolerance of a bound count as meeting it, so rounding error cannot drop a match.
SCORE_TOLERANCE = 1e-10

# float32 is only used for pruning. Its error per dimension is less than this fraction of the
# product of the two vector norms.
FLOAT32_TOLERANCE = 4 * float(np.finfo(np.float32).eps)

# Number of values processed per block, sized to fit in the CPU cache.
BLOCK_NUMBERS = 1 << 16


def build_inverted_lists(
    region: pa.Table, rank: int, target_list_size: int
) -> pa.Table:
    """Cluster a region's items into inverted lists of about `target_list_size` using k-means.

    Each list uses its first item's id as its `list_id`. Outliers, the items farthest from their
    centroids, go into separate lists so that they do not loosen the bounds of the other items.

    The maximum of n normal samples is about sqrt(2 ln n) standard deviations above the mean, so a
    list's `spread` is its per-dimension variance times 2 ln n. `near`, `far` and `radius` describe
    its bounding cylinder.
    """
    region = region.sort_by("item_id")
    ids = region["item_id"].to_numpy()
    vectors = to_matrix(region["vector"], rank)
    centroids, max_size = (
        vectors[::target_list_size],
        MAX_LIST_SIZE_FACTOR * target_list_size,
    )
    chunks = np.split(vectors, range(QUERY_CHUNK, len(vectors), QUERY_CHUNK))

    def group_by_label(labels: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(labels, kind="stable")
        starts = np.concatenate(
            [np.arange(r.start, r.stop, max_size) for r in group_slices(labels[order])]
        )
        sizes = np.diff(starts, append=len(order))
        return (
            order,
            starts,
            sizes,
            np.add.reduceat(vectors[order], starts) / sizes[:, None],
        )

    for _ in range(KMEANS_ITERATIONS):
        offsets = np.vecdot(centroids, centroids) / 2
        nearest = np.concatenate(
            [(chunk @ centroids.T - offsets).argmax(axis=1) for chunk in chunks]
        )
        distances = np.linalg.norm(vectors - centroids[nearest], axis=1)
        *_, centroids = group_by_label(nearest)
    is_outlier = distances > np.quantile(distances, 1 - OUTLIER_FRACTION)
    order, starts, sizes, centroids = group_by_label(2 * nearest + is_outlier)
    sum_squares = np.add.reduceat(
        (vectors[order] - centroids.repeat(sizes, axis=0)) ** 2, starts
    )
    spread = sum_squares * (2 * np.log(sizes) / sizes)[:, None]
    widths = np.full(len(sizes), rank)
    axes = _normalize_vectors(centroids).repeat(sizes, axis=0)
    projections = np.vecdot(vectors[order], axes)
    radial_distances = np.linalg.norm(
        vectors[order] - projections[:, None] * axes, axis=1
    )
    columns = {
        "list_id": ids[order][starts],
        "item_ids": to_list_array(ids[order], sizes),
        "vectors": to_list_array(vectors[order].ravel(), sizes * rank),
        "centre": to_list_array(centroids.ravel(), widths),
        "spread": to_list_array(spread.ravel(), widths),
        "near": np.minimum.reduceat(projections, starts),
        "far": np.maximum.reduceat(projections, starts),
        "radius": np.maximum.reduceat(radial_distances, starts),
    }
    return pa.table(columns)


class BoundingCylinders:
    """Bounding cylinders for inverted lists, each with its axis pointing at the list's centroid.

    Bounds are computed in float32. To avoid overflow and underflow, they assume unit-norm queries
    and are expressed relative to `scale`, the extent of the largest cylinder.
    """

    def __init__(self, lists: pa.Table, rank: int) -> None:
        self.list_ids = lists["list_id"].to_numpy()
        self.centres = to_matrix(lists["centre"], rank)
        near, far, radii = (
            lists[name].to_numpy() for name in ("near", "far", "radius")
        )
        extents = np.maximum(np.abs(near), np.abs(far)) + radii
        self.scale = extents.max(initial=0) or 1.0
        self.slack = FLOAT32_TOLERANCE * (rank + 4)
        self.axes = _normalize_vectors(self.centres).astype(np.float32)
        self.near, self.far, self.radii, self.margins = (
            self.single(values)[:, None]
            for values in (near, far, radii, self.slack * extents)
        )
        self.margins += np.finfo(np.float32).tiny

    def single(self, values: np.ndarray) -> np.ndarray:
        """Divide `values` by `scale` and cast to float32."""
        return (values / self.scale).astype(np.float32)

    def bounds(self, unit_queries: np.ndarray, lists: slice) -> np.ndarray:
        """Return an upper bound on the item scores for each (list, query) pair."""
        cosines = self.axes[lists] @ unit_queries.T
        upper_bounds = np.sqrt(1 + self.slack - cosines * cosines)
        upper_bounds *= self.radii[lists]
        upper_bounds += np.maximum(
            cosines * self.near[lists], cosines * self.far[lists]
        )
        upper_bounds += self.margins[lists]
        return upper_bounds

    def needed(self, thresholds: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Rescale the score `thresholds` of queries with these `norms` to the units of `bounds`."""
        # No normalized score exceeds the scale, so clipping does not affect any comparison.
        limits = 2 * self.scale * norms
        return self.single(
            np.clip(thresholds, -limits, limits) / np.where(norms > 0, norms, 1)
        )


def blocks(start: int, stop: int, width: int) -> Iterator[slice]:
    """Split a range of rows, each with `width` values, into cache-sized slices."""
    step = max(BLOCK_NUMBERS // max(width, 1), 8)
    return (
        slice(offset, min(offset + step, stop)) for offset in range(start, stop, step)
    )


def normalize_queries(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries as float32 unit vectors, along with their original norms."""
    return _normalize_vectors(queries).astype(np.float32), np.linalg.norm(
        queries, axis=1
    )


def get_score_thresholds(queries: pa.Table) -> np.ndarray:
    """Return each query's `floor` minus a tolerance as a column vector, with -inf where unset."""
    if "floor" not in queries.column_names:
        return np.full((queries.num_rows, 1), -np.inf)
    thresholds = queries["floor"].fill_null(-np.inf).to_numpy()[:, None]
    return thresholds - 4 * SCORE_TOLERANCE * np.maximum(np.abs(thresholds), 1)


class TileSearch(NamedTuple):
    """Top-k search over one tile: a partition of queries and a shard of inverted lists.

    The optional `n_scored` accumulator counts the (query, item) pairs scored.
    """

    k: int
    rank: int
    n_scored: Accumulator | None

    def matches(self, queries: pa.Table, lists: pa.Table) -> pa.Table:
        """Return the top `k` items per query, skipping those in `excluded` or below its `floor`.

        If `queries` has a `lists` column, only those lists are probed. Otherwise all are searched.
        """
        results = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
        if queries.num_rows and lists.num_rows:
            shard = _Shard(lists.sort_by("list_id"), self.rank)
            for start in range(0, queries.num_rows, SEARCH_CHUNK):
                results.append(self._search(queries.slice(start, SEARCH_CHUNK), shard))
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            names=["query_id", "item_id", "list_id", "score"],
        )

    def _search(self, chunk: pa.Table, shard: _Shard) -> tuple[np.ndarray, ...]:
        state = _TopKState(self, chunk, shard)
        n_lists = len(shard.list_ids)
        has_probe_lists = "lists" in chunk.column_names
        probes = (
            _places(chunk["lists"], shard.list_ids)
            if has_probe_lists
            else state.openers()
        )
        probes = [
            np.sort(rows)
            for rows, _ in _split_by_list(np.array(probes), np.arange(n_lists))
        ]
        for list_idx, rows in enumerate(probes):
            if len(rows):
                (bounds,) = shard.bounds(
                    state.units.take(rows, axis=0), slice(list_idx, list_idx + 1)
                )
                state.scan(list_idx, rows[bounds >= state.needed[rows]])
        if not has_probe_lists:
            state.needed[state.is_zero] = np.inf
            for block in blocks(0, n_lists, chunk.num_rows):
                for list_idx, bounds in enumerate(
                    shard.bounds(state.units, block), block.start
                ):
                    bounds[probes[list_idx]] = -np.inf
                    state.scan(list_idx, np.flatnonzero(bounds >= state.needed))

        row, item, score = state.best()
        list_ids = shard.list_ids[np.searchsorted(shard.starts, item, side="right") - 1]
        return chunk["query_id"].to_numpy()[row], shard.item_ids[item], list_ids, score


class _TopKState:
    """Running top-k results for a chunk of queries against one shard.

    `leaders` holds each query's top scores, with its current threshold in column 0. `needed` is
    that threshold in the units of the bounds.
    """

    def __init__(self, search: TileSearch, chunk: pa.Table, shard: _Shard) -> None:
        self.k = search.k
        self.n_scored = search.n_scored
        self.shard = shard
        self.queries = to_matrix(chunk["vector"], search.rank)
        (self.units, self.lengths), self.is_zero = normalize_queries(
            self.queries
        ), ~self.queries.any(axis=1)
        self.leaders = get_score_thresholds(chunk).repeat(self.k, axis=1)
        self.needed = shard.needed(self.leaders[:, 0] - SCORE_TOLERANCE, self.lengths)
        excluded_pairs = np.array(_places(chunk["excluded"], shard.item_ids))
        self.n_barred = np.bincount(excluded_pairs[0], minlength=chunk.num_rows)
        self.barred = _split_by_list(excluded_pairs, shard.starts)
        self.entrants = [(*np.zeros((2, 0), np.int64), np.zeros(0))]
        self.n_entrants = 0

    def openers(self) -> np.ndarray:
        """Return the (query, list) index pairs to probe first.

        A query without a threshold probes its most promising lists, which yields a threshold that
        prunes many others. All items tie for a zero query, so it only needs the first lists, which
        have the lowest ids.
        """
        zero_rows = np.flatnonzero(self.is_zero)
        n_probes = np.minimum(
            self.k + self.n_barred[zero_rows], len(self.shard.list_ids)
        )
        zero_probes = [
            zero_rows.repeat(n_probes),
            concatenated_ranges(np.zeros_like(zero_rows), n_probes),
        ]
        unbounded_rows = np.flatnonzero(np.isinf(self.leaders[:, 0]) & ~self.is_zero)
        return np.hstack(
            [zero_probes, self.shard.most_central(self.units, unbounded_rows)]
        )

    def scan(self, list_idx: int, rows: np.ndarray) -> None:
        """Prefilter the sorted query `rows` against a list in float32, then rescore those that pass."""
        shard, (excluded_rows, excluded_items) = self.shard, self.barred[list_idx]
        items = slice(
            shard.starts[list_idx], shard.starts[list_idx] + shard.sizes[list_idx]
        )
        if self.n_scored is not None:
            self.n_scored.add(len(rows) * int(shard.sizes[list_idx]))
        max_scores = shard.highest(self.units.take(rows, axis=0), items)
        candidate_rows = rows[max_scores + shard.margins[list_idx] >= self.needed[rows]]
        for block in blocks(0, len(candidate_rows), shard.sizes[list_idx]):
            rows = candidate_rows[block]
            scores = self.queries[rows] @ shard.vectors[items].T
            positions = rows.searchsorted(excluded_rows).clip(max=len(rows) - 1)
            is_scored = rows[positions] == excluded_rows
            scores[positions[is_scored], excluded_items[is_scored] - items.start] = (
                -np.inf
            )
            self._admit(rows, scores, items.start)
            self.needed[rows] = shard.needed(
                self.leaders[rows, 0] - SCORE_TOLERANCE, self.lengths[rows]
            )
        if self.n_entrants > CANDIDATES_PER_RESULT * self.leaders.size:
            self.entrants, self.n_entrants = [self.best()], 0

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, item index and score of each query's top `k` candidates, ranked."""
        row, item, score = (
            np.concatenate(column) for column in zip(*self.entrants, strict=True)
        )
        meets_threshold = score >= self.leaders[row, 0] - SCORE_TOLERANCE
        row = row[meets_threshold]
        item = item[meets_threshold]
        score = score[meets_threshold]
        # Rescore each pair individually so identical vectors get identical scores in every shard.
        for block in blocks(0, len(row), self.queries.shape[1]):
            products = self.queries[row[block]] * self.shard.vectors[item[block]]
            score[block] = products.sum(axis=1) + 0.0
        order = np.lexsort((self.shard.item_ids[item], -score, row))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(row[order], row[order]) < self.k
        ]
        return row[top_k], item[top_k], score[top_k]

    def _admit(self, rows: np.ndarray, scores: np.ndarray, start: int) -> None:
        """Merge the scores of the list at offset `start` into the top k, and record new candidates."""
        merged = np.partition(np.hstack([self.leaders[rows], scores]), -self.k, axis=1)
        self.leaders[rows] = merged[:, -self.k :]
        thresholds = np.maximum(self.leaders[rows, :1], np.finfo(float).min)
        row, col = np.divmod(
            np.flatnonzero(scores >= thresholds - SCORE_TOLERANCE), scores.shape[1]
        )
        # Lists are sorted by item id, so only the first k tied items can ever be returned.
        score = scores[row, col]
        is_tied = score <= thresholds[row, 0] + SCORE_TOLERANCE
        ties_before = np.cumsum(is_tied) - is_tied
        keep_mask = ~is_tied | (
            ties_before - ties_before[np.searchsorted(row, row)] < self.k
        )
        self.entrants.append(
            (rows[row[keep_mask]], start + col[keep_mask], score[keep_mask])
        )
        self.n_entrants += np.count_nonzero(keep_mask)


class _Shard(BoundingCylinders):
    """Inverted lists with their items flattened into contiguous arrays."""

    def __init__(self, lists: pa.Table, rank: int) -> None:
        super().__init__(lists, rank)
        self.item_ids = pc.list_flatten(lists["item_ids"]).to_numpy()
        self.sizes = pc.list_value_length(lists["item_ids"]).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.vectors = to_matrix(lists["vectors"], rank)
        self.singles = self.single(self.vectors)

    def highest(self, unit_queries: np.ndarray, items: slice) -> np.ndarray:
        """Return each query's maximum score over `items`, in the units of the bounds."""
        vectors = self.singles[items]
        max_scores = np.empty(len(unit_queries), np.float32)
        for block in blocks(0, len(unit_queries), len(vectors)):
            (vectors @ unit_queries[block].T).max(axis=0, out=max_scores[block])
        return max_scores

    def most_central(self, unit_queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return (query, list) index pairs for the top-scoring centroids of each query in `rows`."""
        centroids = self.single(self.centres)
        n_probes = min(INITIAL_PROBE_LISTS, len(self.centres))
        top_lists = np.empty((len(rows), n_probes), np.int64)
        for block in blocks(0, len(rows), len(centroids)):
            top_lists[block] = (unit_queries[rows[block]] @ centroids.T).argpartition(
                -n_probes
            )[:, -n_probes:]
        return np.array([rows.repeat(n_probes), top_lists.ravel()])


def _split_by_list(pairs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Split (query, position) pairs by inverted list, given each list's offset in `starts`."""
    pairs = pairs[:, np.argsort(pairs[1])]
    return np.split(pairs, np.searchsorted(pairs[1], starts[1:]), axis=1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _places(
    id_lists: pa.ChunkedArray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `id_lists` and return each element's source row and its index in `ids`."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    indices = pc.index_in(pc.list_flatten(id_lists), pa.array(ids)).to_numpy()
    return np.arange(len(lengths)).repeat(lengths), indices
