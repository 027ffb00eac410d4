"""The best inner products within one tile, found on 8-bit codes and scored on the originals."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import (
    concatenated_ranges,
    from_bytes,
    to_bytes,
    to_list_array,
    to_matrix,
)

MAX_CODE = 127
CELLS_PER_STEP = 1 << 20
ROWS_PER_BATCH = 1024
# The best items of this many stretches per neighbour give a first floor, without any sorting.
SEGMENTS_PER_NEIGHBOUR = 8
# A tile names up to this many survivors per neighbour. More are a crowd, which is found again
# beside the originals, so that no group of near copies has its pairs shuffled.
MAX_CANDIDATES_PER_NEIGHBOUR = 4
# Covers the rounding of double-precision sums, which is many orders of magnitude smaller.
ROUNDING_TOLERANCE = 1e-9

CODE_FIELDS = {
    "codes": "BINARY",
    "scale": "DOUBLE",
    "norm": "DOUBLE",
    "error": "DOUBLE",
}
PROBE_SCHEMA = "id BIGINT, item_block INT, columns ARRAY<INT>"
SCREEN_SCHEMA = (
    f"{PROBE_SCHEMA}, uppers ARRAY<FLOAT>, lowers ARRAY<FLOAT>, promise DOUBLE"
)
TOP_K_SCHEMA = "id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

# An item's column is its place in this order of its block, the same in every task.
_ITEM_ORDER = [("id", "ascending"), ("serial", "ascending")]
_BOUNDS_TYPE = pa.list_(pa.float32())
_PROBE_FIELDS = {
    "id": pa.int64(),
    "item_block": pa.int32(),
    "columns": pa.list_(pa.int32()),
}
_PROBE_ARROW_SCHEMA = pa.schema(_PROBE_FIELDS)
_SCREEN_ARROW_SCHEMA = pa.schema(
    _PROBE_FIELDS
    | {"uppers": _BOUNDS_TYPE, "lowers": _BOUNDS_TYPE, "promise": pa.float64()}
)
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)

Batches = Iterator[pa.RecordBatch]


def quantise(vectors: pa.Array) -> pa.StructArray:
    """Non-zero vectors as `scale * codes`, with their `norm` and the length of the `error`.

    Lengths are measured in units of the scale, so that the squares of a very short or very long
    vector neither vanish nor overflow.
    """
    widths = pc.list_value_length(vectors).to_numpy()
    values = np.asarray(vectors.flatten(), np.float64)
    starts = np.cumsum(widths) - widths
    scales = np.maximum.reduceat(np.abs(values), starts) / MAX_CODE
    scaled = values / scales.repeat(widths)
    codes = np.rint(scaled).astype(np.int8)
    norms = scales * np.sqrt(np.add.reduceat(scaled**2, starts))
    errors = scales * np.sqrt(np.add.reduceat((scaled - codes) ** 2, starts))
    fields = [
        to_bytes(codes, widths),
        scales,
        norms,
        errors + ROUNDING_TOLERANCE * norms,
    ]
    return pa.StructArray.from_arrays(fields, list(CODE_FIELDS))


def add_quantised_columns(rows: pa.Table) -> pa.Table:
    """Add the `CODE_FIELDS` of each row's `vector`."""
    fields = quantise(rows["vector"].combine_chunks()).flatten()
    return pa.table([*rows.columns, *fields], names=[*rows.column_names, *CODE_FIELDS])


class QuantisedVectors(NamedTuple):
    """The `CODE_FIELDS` of equally long vectors."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QuantisedVectors:
        """Only floats have fast matrix routines, so the codes get a kind that sums them exactly."""
        codes = from_bytes(rows["codes"], np.int8).reshape(len(rows), -1)
        exact_type = (
            np.float32 if codes.shape[1] * MAX_CODE**2 < 1 << 24 else np.float64
        )
        lengths = (rows[name].to_numpy() for name in ("scale", "norm", "error"))
        return cls(codes.astype(exact_type), *lengths)

    def margins(
        self, rows: np.ndarray, norms: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """By Cauchy-Schwarz, how far off the products of `rows` with such partners can be."""
        return (
            self.errors[rows] * norms + (self.norms[rows] + self.errors[rows]) * errors
        )


class CandidatePairs(NamedTuple):
    """Pairs of a row of `queries` and an item, with their bounds, by row and falling `lower`."""

    queries: pa.Table
    rows: np.ndarray
    columns: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def find_candidates(
    queries: pa.Table, items: pa.Table, k: int, skip_own: bool
) -> Iterator[CandidatePairs]:
    """For a few queries at a time, the pairs that their codes cannot rule out. Items are by `id`.

    An item whose best case is below the worst case of k others cannot be among the best.
    """
    coded = QuantisedVectors.of(items)
    item_ids = items["id"].to_numpy()
    stretches = np.arange(
        0, len(items), max(len(items) // (SEGMENTS_PER_NEIGHBOUR * k), 1)
    )
    step = max(CELLS_PER_STEP // len(items), 1)
    for start in range(0, len(queries), step):
        some = queries.slice(start, step)
        asked = QuantisedVectors.of(some)
        each = np.arange(len(some))
        products = (asked.codes @ coded.codes.T) * coded.scales
        if skip_own:
            first, end = (
                item_ids.searchsorted(some["id"], side) for side in ("left", "right")
            )
            products[
                each.repeat(end - first), concatenated_ranges(first, end - first)
            ] = -np.inf

        floors = np.full(len(some), np.finfo(np.float64).min)
        if len(stretches) >= k:
            reached = np.partition(
                np.maximum.reduceat(products, stretches, axis=1), -k
            )[:, -k]
            widest = (
                asked.margins(each, coded.norms.max(), coded.errors.max())
                / asked.scales
            )
            floors = np.maximum(floors, reached - 2 * widest)
        rows, columns = np.divmod(
            np.flatnonzero(products >= floors[:, None]), len(items)
        )

        estimates = products[rows, columns] * asked.scales[rows]
        margins = asked.margins(rows, coded.norms[columns], coded.errors[columns])
        lower = estimates - margins
        upper = estimates + margins
        order = np.lexsort((-lower, rows))
        cutoffs = np.full(len(some), -np.inf)
        last = order[_places(rows) == k - 1]
        cutoffs[rows[last]] = lower[last]
        kept = order[upper[order] >= cutoffs[rows]]
        yield CandidatePairs(some, rows[kept], columns[kept], lower[kept], upper[kept])


def screen_tile(queries: pa.Table, items: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Per query: its survivors' `columns` and `uppers`, the `k` best `lowers` and the top upper.

    For a crowd the first two are empty.
    """
    if not len(queries) or not len(items):
        return _SCREEN_ARROW_SCHEMA.empty_table()
    items, block, found = items.sort_by(_ITEM_ORDER), items["item_block"][0], []
    for some, rows, columns, lower, upper in find_candidates(
        queries, items, k, skip_own
    ):
        counts = np.bincount(rows, minlength=len(some))
        promise = np.full(len(some), -np.inf)
        np.maximum.at(promise, rows, upper)
        n_named = np.where(counts <= MAX_CANDIDATES_PER_NEIGHBOUR * k, counts, 0)
        entries = columns.astype(np.int32), _round_outward(upper, np.inf)
        named = (to_list_array(each[n_named[rows] > 0], n_named) for each in entries)
        lowers = to_list_array(
            _round_outward(lower[_places(rows) < k], -np.inf), counts.clip(max=k)
        )
        fields = [
            some["id"].to_numpy(),
            pa.repeat(block, len(some)),
            *named,
            lowers,
            promise,
        ]
        found.append(
            pa.record_batch(fields, schema=_SCREEN_ARROW_SCHEMA).filter(counts > 0)
        )
    return pa.Table.from_batches(found).combine_chunks()


def plan_visits(screens: Batches, k: int) -> Batches:
    """Keep the survivors that reach the `k` best lower bounds of all their query's tiles.

    The screens are sorted by `id` and falling `promise`.
    """

    def visits(own: Iterator[dict]) -> Iterator[dict]:
        heap, reaching = [-np.inf] * k, []
        for screen in own:
            if screen["promise"] < heap[0]:
                break
            reaching.append(screen)
            for lower in screen.pop("lowers"):
                heapq.heappushpop(heap, lower)
        for screen in reaching:
            if screen["promise"] >= heap[0]:
                stays = (upper >= heap[0] for upper in screen["uppers"])
                yield screen | {"columns": list(compress(screen["columns"], stays))}

    return _map_query_groups(screens, visits, _PROBE_ARROW_SCHEMA)


def rescore_block(
    visits: pa.Table, items: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Each visitor's `k` best survivors in the block, best first, by the original `vector`.

    No codes come along, so a block that holds a visitor's crowd is quantised anew.
    """
    if not len(visits):
        return _TOP_K_ARROW_SCHEMA.empty_table()
    items, width = items.sort_by(_ITEM_ORDER), len(items["vector"][0])
    item_ids = items["id"].to_numpy()
    item_vectors = to_matrix(items["vector"], width)

    def best_of(
        some: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> pa.RecordBatch:
        scores = _inner_products(
            to_matrix(some["vector"], width), rows, item_vectors, columns
        )
        best = np.lexsort((columns, -scores, rows))[_places(rows) < k]
        counts = np.bincount(rows[best], minlength=len(some))
        lists = to_list_array(item_ids[columns[best]], counts), to_list_array(
            scores[best], counts
        )
        return pa.record_batch(
            [some["id"].to_numpy(), *lists], schema=_TOP_K_ARROW_SCHEMA
        )

    named = visits["columns"].combine_chunks()
    found = [
        best_of(
            visits, pc.list_parent_indices(named).to_numpy(), named.flatten().to_numpy()
        )
    ]
    crowded = visits.filter(pc.equal(pc.list_value_length(named), 0))
    if len(crowded):
        for pairs in find_candidates(
            add_quantised_columns(crowded), add_quantised_columns(items), k, skip_own
        ):
            found.append(best_of(pairs.queries, pairs.rows, pairs.columns))
    return pa.Table.from_batches(found).combine_chunks()


def merge_lists(lists: Batches, k: int) -> Batches:
    """Merge the blocks' lists, sorted by `id`, through one heap of `k` entries per query."""

    def merged(own: Iterator[dict]) -> Iterator[dict]:
        first = next(own)
        pairs = (
            zip(each["scores"], each["vec_ids"], strict=True)
            for each in chain([first], own)
        )
        best = heapq.nsmallest(
            k, chain.from_iterable(pairs), key=lambda pair: (-pair[0], pair[1])
        )
        yield first | {
            "scores": [pair[0] for pair in best],
            "vec_ids": [pair[1] for pair in best],
        }

    return _map_query_groups(lists, merged, _TOP_K_ARROW_SCHEMA)


def _map_query_groups(
    batches: Batches,
    work: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    results = chain.from_iterable(
        work(own) for _, own in groupby(rows, itemgetter("id"))
    )
    while finished := list(islice(results, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(finished, schema)


def _round_outward(bounds: np.ndarray, towards: float) -> np.ndarray:
    """Bounds in single precision, moved outwards so that they still hold."""
    with np.errstate(over="ignore"):
        return np.nextafter(bounds.astype(np.float32), towards)


def _places(rows: np.ndarray) -> np.ndarray:
    """Number the equal entries of sorted `rows`, from 0."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Summed in component order, so a pair scores the same in any tile and ties stay ties."""
    scores = np.empty(len(rows))
    step = max(CELLS_PER_STEP // left.shape[1], 1)
    for start in range(0, len(rows), step):
        pairs = slice(start, start + step)
        scores[pairs] = np.cumsum(left[rows[pairs]] * right[columns[pairs]], axis=1)[
            :, -1
        ]
    return scores
