"""Routes queries to inverted lists and shards from a page of list summaries, reading no items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import group_slices, to_list_array, to_matrix
from ratinglab.kernels.top_scores import (
    KMEANS_ITERATIONS,
    BoundingCylinders,
    blocks,
    get_score_thresholds,
    normalize_queries,
)

LIST_SUMMARY_COLUMNS = ("list_id", "shard", "centre", "spread", "near", "far", "radius")
PROBE_SCHEMA = "query_id BIGINT, vector ARRAY<DOUBLE>, floor DOUBLE, shard INT, lists ARRAY<BIGINT>"
CANDIDATE_SHARDS_SCHEMA = (
    "query_id BIGINT, vector ARRAY<DOUBLE>, floor DOUBLE, shards ARRAY<INT>"
)
QUERY_DEMAND_SCHEMA = "query_id BIGINT, need BIGINT"

# Number of (query, list) pairs scored per chunk.
CHUNK_PAIRS = 1 << 21

# Number of queries routed per batch when their list scores do not need to be retained.
ROUTING_BATCH_SIZE = 2048

# A larger radius raises a list's bound for every query; a shifted centre does so for only a few.
RADIUS_WEIGHT = 4

_PROBE_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vector": pa.list_(pa.float64()), "floor": pa.float64()}
    | {"shard": pa.int32(), "lists": pa.list_(pa.int64())}
)


def gather_shards(page: pa.Table, rank: int, shard_items: int) -> pa.Table:
    """Assign lists with similar bounds to the same shard (`place`) using bisecting k-means.

    A cluster is split until it has at most `shard_items` items or only one list.
    """
    page = page.sort_by("list_id")
    sizes = page["n"].to_numpy()
    radii = page["radius"].to_numpy()
    features = np.column_stack([to_matrix(page["centre"], rank), RADIUS_WEIGHT * radii])
    shard_idx = np.zeros(len(sizes), np.int32)
    pending = [np.arange(len(sizes))]
    n_shards = 0
    while pending:
        cluster = pending.pop()
        if len(cluster) > 1 and sizes[cluster].sum() > shard_items:
            in_second = _split_by_kmeans(features[cluster])
            pending += [cluster[in_second], cluster[~in_second]]
        else:
            shard_idx[cluster], n_shards = n_shards, n_shards + 1
    return page.select(["list_id", "page"]).append_column("place", pa.array(shard_idx))


def to_promising_lists(
    queries: pa.Table, page: pa.Table, rank: int, n_probes: int, rough: bool = False
) -> pa.Table:
    """Route each query to its top `n_probes` lists by estimated score, breaking ties by list id.

    `rough` is faster, but rounding may change the choice between lists with similar scores.
    """
    summaries, probes = _SummaryPage(page, rank), []
    top_n = min(n_probes, page.num_rows)
    score_fn = summaries.rough if rough else summaries.promise
    for chunk, vectors in summaries.chunks(queries, ROUTING_BATCH_SIZE):
        top_lists = np.empty((len(vectors), top_n), np.int64)
        for block in blocks(0, len(vectors), page.num_rows):
            top_lists[block] = _top_n_indices(score_fn(vectors[block]), top_n)
        probes.append(summaries.visits(chunk, top_lists))
    return pa.concat_tables([_PROBE_ARROW_SCHEMA.empty_table(), *probes])


def to_shards_in_reach(queries: pa.Table, page: pa.Table, rank: int) -> pa.Table:
    """Return each query with the `shards` whose upper bound meets its score threshold (`floor`).

    A shard's upper bound is the maximum over its lists.
    """
    page = page.sort_by("shard")
    cylinders = BoundingCylinders(page, rank)
    shards = page["shard"].to_numpy()
    unit_vectors, norms = normalize_queries(to_matrix(queries["vector"], rank))
    thresholds = cylinders.needed(get_score_thresholds(queries)[:, 0], norms)
    shard_slices = group_slices(shards)
    is_candidate = np.zeros((len(shard_slices), len(unit_vectors)), bool)
    for query_mask, shard_slice in zip(is_candidate, shard_slices, strict=True):
        for block in blocks(shard_slice.start, shard_slice.stop, ROUTING_BATCH_SIZE):
            pending = np.flatnonzero(~query_mask)
            for start in range(0, len(pending), ROUTING_BATCH_SIZE):
                query_idx = pending[start : start + ROUTING_BATCH_SIZE]
                bounds = cylinders.bounds(unit_vectors.take(query_idx, axis=0), block)
                query_mask[query_idx] = bounds.max(axis=0) >= thresholds[query_idx]
    candidates = to_list_array(
        np.unique(shards)[np.nonzero(is_candidate.T)[1]], is_candidate.sum(axis=0)
    )
    vectors = queries["vector"].cast(_PROBE_ARROW_SCHEMA.field("vector").type)
    ids = queries["query_id"].cast(pa.int64())
    min_scores = queries["floor"]
    return pa.table(
        {"query_id": ids, "vector": vectors, "floor": min_scores, "shards": candidates}
    )


def probes_needed(queries: pa.Table, page: pa.Table, rank: int) -> pa.Table:
    """Return the number of probes needed to reach each of a query's `lists` on this page."""
    summaries = _SummaryPage(page, rank)
    results = [np.zeros((2, 0), np.int64)]
    for chunk, vectors in summaries.chunks(queries):
        probe_order = np.argsort(-summaries.promise(vectors), axis=1, kind="stable")
        lists = chunk["lists"].combine_chunks()
        list_idx = pc.index_in(lists.flatten(), pa.array(summaries.list_ids))
        query_idx = pc.list_parent_indices(lists).filter(list_idx.is_valid()).to_numpy()
        probe_counts = (
            probe_order.argsort(axis=1)[query_idx, list_idx.drop_null().to_numpy()] + 1
        )
        results.append(
            np.array([chunk["query_id"].to_numpy()[query_idx], probe_counts])
        )
    return pa.table(list(np.concatenate(results, axis=1)), names=["query_id", "need"])


class _SummaryPage(BoundingCylinders):
    """A page of list summaries, sorted by list id."""

    def __init__(self, summaries: pa.Table, rank: int) -> None:
        summaries = summaries.sort_by("list_id")
        super().__init__(summaries, rank)
        self.shards = summaries["shard"].to_numpy()
        self.spreads = to_matrix(summaries["spread"], rank)
        self._singles = (
            self.single(self.centres).T,
            self.single(self.spreads / self.scale).T,
        )

    def chunks(
        self, queries: pa.Table, chunk_size: int = 0
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield chunks of queries with their vectors, or nothing if the page is empty."""
        n_lists, rank = self.centres.shape
        chunk_size = chunk_size or max(CHUNK_PAIRS // max(n_lists, rank), 1)
        for start in range(0, queries.num_rows if n_lists else 0, chunk_size):
            chunk = queries.slice(start, chunk_size)
            yield chunk, to_matrix(chunk["vector"], rank)

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Estimate each query's best score in each list."""
        # Casting to float32 hides rounding differences that depend on the tile shape.
        return (
            queries @ self.centres.T + np.sqrt(queries**2 @ self.spreads.T)
        ).astype(np.float32)

    def rough(self, queries: np.ndarray) -> np.ndarray:
        """Like `promise`, but computed entirely in float32 and on the same scale as the bounds."""
        (unit_vectors, _), (centres, spreads) = (
            normalize_queries(queries),
            self._singles,
        )
        return unit_vectors @ centres + np.sqrt(unit_vectors**2 @ spreads)

    def visits(self, queries: pa.Table, top_lists: np.ndarray) -> pa.Table:
        """Group each query's `top_lists` by shard, returning one probe row per (query, shard)."""
        query_idx = np.arange(len(top_lists)).repeat(top_lists.shape[1])
        list_idx = top_lists.ravel()
        group_keys = query_idx * (int(self.shards.max()) + 1) + self.shards[list_idx]
        order = np.argsort(group_keys, kind="stable")
        _, first_idx, counts = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        query_rows = queries.take(query_idx[first_idx])
        min_scores = (
            query_rows["floor"]
            if "floor" in query_rows.column_names
            else pa.nulls(len(first_idx))
        )
        targets = self.shards[list_idx[first_idx]], to_list_array(
            self.list_ids[list_idx[order]], counts
        )
        return pa.table(
            [query_rows["query_id"], query_rows["vector"], min_scores, *targets],
            schema=_PROBE_ARROW_SCHEMA,
        )


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's top `n` values in column order. Lower indices win ties."""
    cutoff = np.partition(values, -n, axis=1)[:, -n, None]
    is_selected = values >= cutoff
    if np.count_nonzero(is_selected) > n * len(values):
        is_above = values > cutoff
        is_tied = values == cutoff
        within_limit = is_tied.cumsum(1, np.int32) <= n - is_above.sum(
            axis=1, keepdims=True
        )
        is_selected = is_above | is_tied & within_limit
    return np.flatnonzero(is_selected).reshape(-1, n) % values.shape[1]


def _split_by_kmeans(points: np.ndarray) -> np.ndarray:
    """Split points into two non-empty clusters and return a boolean mask for the second."""
    points = points - points.mean(axis=0)
    in_second = points @ points[np.vecdot(points, points).argmax()] > 0
    for _ in range(KMEANS_ITERATIONS):
        if in_second.all() or not in_second.any():
            break
        centroid_1 = points[~in_second].mean(axis=0)
        centroid_2 = points[in_second].mean(axis=0)
        in_second = (points - (centroid_1 + centroid_2) / 2) @ (
            centroid_2 - centroid_1
        ) > 0
    is_split = in_second.any() and not in_second.all()
    return in_second if is_split else np.arange(len(points)) >= len(points) // 2
