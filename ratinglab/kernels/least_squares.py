"""Per-block kernels for one alternating least squares (ALS) step.

Each block holds a subset of the users or of the movies (its "owners"). It receives the factor
vectors of their counterparts on the other side (the "partners"), solves a small regularised
regression per owner, and emits the updated vectors for the next step.
See `operators.rating_blocks` for the partitioning scheme.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import (
    compress,
    decompress,
    group_slices,
    to_bytes,
    to_list_array,
    to_matrix,
)
from ratinglab.kernels.elastic_net import solve_elastic_net

BATCH_CELLS = 16_384

# A block is serialized as one row of these arrays. A dtype of None means the factor vector dtype.
SOLVER_ARRAYS = {
    # Per owner, sorted by id: the number of blocks it spans, its constant ridge penalty, and its
    # training row count in this block.
    "ids": np.int64,
    "spread": np.int32,
    "prior": np.float64,
    "n_rows": np.float64,
    # Per partner, sorted by id.
    "partner_ids": np.int64,
    # Training cells in padded batches, each solved in one call: the 2-D shape of each batch, then
    # the `_PaddedBatch` fields, flattened and concatenated across batches.
    "stack_shape": np.int32,
    "stack_owners": np.int32,
    "stack_partners": np.int32,
    "stack_weights": None,
    "stack_targets": None,
    # Routing table: destination tasks, their vector counts, and their concatenated owner indices.
    "route_task": np.int32,
    "route_length": np.int64,
    "route_owner": np.int32,
}
# Per cell, sorted by owner: its indices into the arrays above and its rating statistics. These make
# up most of a block's size and are only needed by steps that compute errors.
SCORING_ARRAYS = {
    "owner": np.int32,
    "partner": np.int32,
    "held": np.bool_,
    "n": np.float64,
    "mean": np.float64,
    "deviation": np.float64,
}
BLOCK_ARRAYS = SOLVER_ARRAYS | SCORING_ARRAYS
BLOCK_SCHEMA = ", ".join(["task INT", *(f"{name} BINARY" for name in BLOCK_ARRAYS)])
# A compressed block also records the number of vectors it sends per model.
COMPRESSED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, n_sent BIGINT"
MESSAGE_SCHEMA = "task INT, model INT, ids BINARY, vectors BINARY"
# An outbox holds a single copy of a block's vectors plus its compressed routing arrays.
_ROUTING_ARRAYS = ("ids", "route_task", "route_length", "route_owner")
OUTBOX_SCHEMA = ", ".join(
    ["model INT", *(f"{name} BINARY" for name in ("vectors", *_ROUTING_ARRAYS))]
)
MOMENT_SCHEMA = "task INT, model INT, id BIGINT, spread INT, moments ARRAY<DOUBLE>"
FACTOR_SCHEMA = (
    "model INT, id BIGINT, n BIGINT, factors ARRAY<DOUBLE>, squares DOUBLE, cost DOUBLE,"
    " is_split BOOLEAN"
)
ERROR_SCHEMA = "task BIGINT, model BIGINT, n DOUBLE, squares DOUBLE"

_MESSAGE_KEY_FIELDS = {"task": pa.int32(), "model": pa.int32()}
_MESSAGE_ARROW_SCHEMA = pa.schema(
    _MESSAGE_KEY_FIELDS | {"ids": pa.binary(), "vectors": pa.binary()}
)
_OUTBOX_ARROW_SCHEMA = pa.schema(
    {"model": pa.int32()} | dict.fromkeys(("vectors", *_ROUTING_ARRAYS), pa.binary())
)
_MOMENT_ARROW_SCHEMA = pa.schema(
    _MESSAGE_KEY_FIELDS
    | {"id": pa.int64(), "spread": pa.int32(), "moments": pa.list_(pa.float64())}
)
_FACTOR_ARROW_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "id": pa.int64(),
        "n": pa.int64(),
        "factors": pa.list_(pa.float64()),
    }
    | {"squares": pa.float64(), "cost": pa.float64(), "is_split": pa.bool_()}
)

# A moment matrix sums z z' over rows, where z is the partner's vector followed by these entries.
_RATING, _ONE = -2, -1


class ModelParams(NamedTuple):
    """Factor rank and the penalties applied to the user and movie vectors of each rating.

    `penalty` scales the squared L2 norm of both vectors; the L1 penalties scale their L1 norms.
    """

    rank: int
    penalty: float
    l1_user: float = 0.0
    l1_movie: float = 0.0

    def l1_from(self, side: str) -> tuple[float, float]:
        """Return the L1 penalties for `side` and for the opposite side."""
        return (
            (self.l1_user, self.l1_movie)
            if side == "user"
            else (self.l1_movie, self.l1_user)
        )


class _PaddedBatch(NamedTuple):
    """Training cells of similarly sized owners, one row per owner, padded with zero weights.

    A cell's weight is the square root of its rating count; its target is weight * mean rating.
    """

    owners: np.ndarray
    partners: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def pack_block(rows: pa.Table, vector_type: type) -> pa.Table:
    """Index and batch a block's cells once, so each step only has to gather vectors and solve."""
    cells = rows.sort_by(
        [(name, "ascending") for name in ("owner", "partner", "mean", "n")]
    )
    arrays = {name: cells[name].to_numpy() for name in cells.column_names}
    ids, first_cell, owner_idx = np.unique(
        arrays["owner"], return_index=True, return_inverse=True
    )
    partner_ids, partner_idx = np.unique(arrays["partner"], return_inverse=True)
    routes = np.unique(arrays["partner_task"].astype(np.int64) * len(ids) + owner_idx)
    route_task, route_length = np.unique(routes // len(ids), return_counts=True)
    is_train = ~arrays["held"]
    is_split = arrays["spread"] > 1
    batches = []
    for mask in (is_train & ~is_split, is_train & is_split):
        for owners, cell_idx, is_valid in _batch_by_size(
            owner_idx, np.flatnonzero(mask)
        ):
            weights = np.sqrt(arrays["n"][cell_idx]) * is_valid
            targets = weights * arrays["mean"][cell_idx]
            batches.append(
                _PaddedBatch(owners, partner_idx[cell_idx], weights, targets)
            )
    arrays |= {
        "ids": ids,
        "spread": arrays["spread"][first_cell],
        "prior": arrays["prior"][first_cell],
        "n_rows": np.bincount(owner_idx, arrays["n"] * is_train),
        "partner_ids": partner_ids,
        "stack_shape": np.array([batch.partners.shape for batch in batches]),
        "owner": owner_idx,
        "partner": partner_idx,
        "route_task": route_task,
        "route_length": route_length,
        "route_owner": routes % len(ids),
    }
    for name in _PaddedBatch._fields:
        arrays[f"stack_{name}"] = np.concatenate(
            [[], *(getattr(b, name).ravel() for b in batches)]
        )
    packed = {
        name: [arrays[name].astype(dtype or vector_type).tobytes()]
        for name, dtype in BLOCK_ARRAYS.items()
    }
    return pa.table({"task": rows["task"][:1], **packed})


def compress_block(packed: pa.Table, vector_type: type, scoring: bool) -> pa.Table:
    """Compress a block for storage and shuffling. `SCORING_ARRAYS` are null unless `scoring`."""
    block = _Block(packed, vector_type)
    included = BLOCK_ARRAYS if scoring else SOLVER_ARRAYS
    arrays = {name: pa.nulls(1, pa.binary()) for name in BLOCK_ARRAYS}
    arrays |= {name: [compress(getattr(block, name))] for name in included}
    return pa.table(
        {"task": packed["task"], **arrays, "n_sent": [len(block.route_owner)]}
    )


def decompress_block(compressed: pa.Table, vector_type: type) -> pa.Table:
    """Decompress a block to its packed form, skipping arrays that are missing or null."""
    if not compressed.num_rows:
        return compressed
    columns = {"task": compressed["task"]}
    for name, dtype in BLOCK_ARRAYS.items():
        if name in compressed.column_names and compressed[name][0].is_valid:
            values = decompress(compressed[name][0].as_buffer(), dtype or vector_type)
            columns[name] = to_bytes(values, [len(values)])
    return pa.table(columns)


def _batch_by_size(
    owner_idx: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket owners by cell count and yield (owners, padded cell indices, validity mask)."""
    sizes = np.bincount(owner_idx[cells])
    starts = np.cumsum(sizes) - sizes
    active_owners = np.flatnonzero(sizes)
    size_bucket = np.ceil(3 * np.log2(sizes[active_owners])).astype(np.int16)
    order = np.argsort(size_bucket, kind="stable")
    for group in group_slices(size_bucket[order]):
        bucket_owners = active_owners[order[group]]
        offsets = np.arange(sizes[bucket_owners].max())
        batch_size = max(BATCH_CELLS // len(offsets), 1)
        for owners in np.split(
            bucket_owners, range(batch_size, len(bucket_owners), batch_size)
        ):
            is_valid = offsets < sizes[owners, None]
            yield owners, cells[starts[owners, None] + offsets * is_valid], is_valid


class _Block:
    """A deserialized block that exposes whichever `BLOCK_ARRAYS` are present as attributes."""

    def __init__(self, packed: pa.Table, vector_type: type) -> None:
        self.task = packed["task"][0].as_py()
        for name in BLOCK_ARRAYS.keys() & packed.column_names:
            dtype = BLOCK_ARRAYS[name] or vector_type
            setattr(self, name, np.frombuffer(packed[name][0].as_buffer(), dtype))
        self.is_split = self.spread > 1

    def stacks(self, split: bool) -> Iterator[_PaddedBatch]:
        """Yield the batches of multi-block owners if `split`, otherwise of single-block owners."""
        owner_slice = cell_slice = slice(0)
        for height, width in self.stack_shape.reshape(-1, 2).tolist():
            owner_slice = slice(owner_slice.stop, owner_slice.stop + height)
            cell_slice = slice(cell_slice.stop, cell_slice.stop + height * width)
            if self.is_split[self.stack_owners[owner_slice.start]] == split:
                yield _PaddedBatch(
                    self.stack_owners[owner_slice],
                    self.stack_partners[cell_slice].reshape(height, width),
                    self.stack_weights[cell_slice].reshape(height, width, 1),
                    self.stack_targets[cell_slice].reshape(height, width, 1),
                )

    def split_moments(self, partner_vectors: np.ndarray) -> np.ndarray:
        """Compute this block's partial moment matrix for each owner split across blocks."""
        width = partner_vectors.shape[1] + 2
        split_idx = np.cumsum(self.is_split) - 1
        moments = np.zeros((self.is_split.sum(), width, width))
        for owners, partner_idx, weights, targets in self.stacks(split=True):
            z = np.dstack(
                [
                    partner_vectors[partner_idx] * weights.astype(np.float64),
                    targets,
                    weights,
                ]
            )
            moments[split_idx[owners]] = z.mT @ z
        return moments

    def solve(
        self,
        partner_vectors: np.ndarray,
        moments: np.ndarray,
        model: ModelParams,
        l1: float,
    ) -> np.ndarray:
        """Solve for each owner's factor vector, which is NaN if it has no training rows.

        Owners split across blocks are solved from `moments`.
        """
        vectors = np.full((len(self.ids), model.rank, 1), np.nan)
        for owners, partner_idx, weights, y in self.stacks(split=False):
            x = partner_vectors.take(partner_idx, axis=0)
            x *= weights
            n = self.n_rows[owners]
            ridge = model.penalty * n + self.prior[owners]
            if partner_idx.shape[1] < model.rank and not l1:
                # With fewer cells than factors, the dual system is smaller than the primal.
                vectors[owners] = x.mT @ _solve_penalised(x @ x.mT, y, ridge)
            else:
                vectors[owners] = _solve_penalised(x.mT @ x, x.mT @ y, ridge, l1 * n)
        has_rows = moments[:, _ONE, _ONE] > 0
        owners = np.flatnonzero(self.is_split)[has_rows]
        sums = moments[has_rows]
        ridge = model.penalty * sums[:, _ONE, _ONE] + self.prior[owners]
        gram = sums[:, :_RATING, :_RATING]
        rhs = sums[:, :_RATING, _RATING, None]
        vectors[owners] = _solve_penalised(gram, rhs, ridge, l1 * sums[:, _ONE, _ONE])
        return vectors[..., 0]

    def errors(
        self, partner_vectors: np.ndarray, vectors: np.ndarray, held: bool
    ) -> np.ndarray:
        """Return per-owner totals: row count, squared error, and partner squared L2 and L1 norms.

        Rows with non-finite residuals are skipped. Without `SCORING_ARRAYS`, only the training row
        count is available and the other totals are NaN.
        """
        if not hasattr(self, "held"):
            return np.vstack([self.n_rows, np.full((3, len(self.ids)), np.nan)])
        selected_cells = np.flatnonzero(self.held == held)
        totals = np.zeros((4, len(self.ids)))
        for start in range(0, len(selected_cells), BATCH_CELLS):
            cells = selected_cells[start : start + BATCH_CELLS]
            owner_idx = self.owner[cells]
            x = partner_vectors[self.partner[cells]]
            residuals = self.mean[cells] - np.vecdot(vectors[owner_idx], x)
            cell_stats = (1, residuals**2 + self.deviation[cells] ** 2, *_norms(x))
            for total, stat in zip(totals, cell_stats, strict=True):
                np.add.at(
                    total,
                    owner_idx,
                    np.where(np.isfinite(residuals), self.n[cells] * stat, 0),
                )
        return totals


def _solve_penalised(
    gram: np.ndarray,
    rhs: np.ndarray,
    ridge: np.ndarray,
    lasso: np.ndarray | float = 0.0,
) -> np.ndarray:
    np.einsum("bii->bi", gram)[...] += ridge[:, None]
    if np.any(lasso):
        return solve_elastic_net(gram, rhs[..., 0], lasso)[..., None]
    return np.linalg.solve(gram, rhs)


def _norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared L2 norm and the L1 norm of each vector."""
    return np.vecdot(vectors, vectors), np.abs(vectors).sum(axis=1)


class BlockSolver(NamedTuple):
    """ALS kernels that process a packed block of `side` and the rows cogrouped with it."""

    models: tuple[ModelParams, ...]
    vector_type: type
    side: str | None = None

    def on_stored(
        self, kernel: Callable, compressed: pa.Table, rows: pa.Table
    ) -> pa.Table:
        """Decompress a block and run `kernel`, one of the methods below, on it."""
        return kernel(self, decompress_block(compressed, self.vector_type), rows)

    def send(self, packed: pa.Table, factors: pa.Table) -> pa.Table:
        """Build messages from `factors`, truncated to each model's rank and zero where missing."""
        messages = [self._messages(*args) for args in self._adopt(packed, factors)]
        return pa.Table.from_batches(messages, _MESSAGE_ARROW_SCHEMA)

    def given_outbox(self, packed: pa.Table, factors: pa.Table) -> pa.Table:
        """Like `send`, but return outboxes for `deliver` to expand into messages."""
        outboxes = [self._outbox(*args) for args in self._adopt(packed, factors)]
        return pa.Table.from_batches(outboxes, _OUTBOX_ARROW_SCHEMA)

    def solved_outbox(self, packed: pa.Table, received: pa.Table) -> pa.Table:
        """Like `relay`, but return outboxes for `deliver` to expand into messages."""
        solved = self._solve(packed, received)
        outboxes = [
            self._outbox(block, model_idx, vectors)
            for block, model_idx, _, vectors in solved
        ]
        return pa.Table.from_batches(outboxes, _OUTBOX_ARROW_SCHEMA)

    def deliver(
        self, tasks: Container[int], outboxes: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand `outboxes` into messages, yielding only those addressed to one of `tasks`."""
        for outbox in (
            batch.slice(row, 1) for batch in outboxes for row in range(len(batch))
        ):
            ids, route_task, route_length, route_owner = (
                decompress(outbox[name][0].as_buffer(), BLOCK_ARRAYS[name])
                for name in _ROUTING_ARRAYS
            )
            vectors = np.frombuffer(outbox["vectors"][0].as_buffer(), self.vector_type)
            model_idx, vectors = outbox["model"][0].as_py(), vectors.reshape(
                len(ids), -1
            )
            routes = np.split(route_owner, np.cumsum(route_length)[:-1])
            for task, owners in zip(route_task.tolist(), routes, strict=True):
                if task in tasks:
                    payload = (arr.take(owners, axis=0) for arr in (ids, vectors))
                    columns = [
                        [task],
                        [model_idx],
                        *(to_bytes(arr, [arr.size]) for arr in payload),
                    ]
                    yield pa.record_batch(columns, schema=_MESSAGE_ARROW_SCHEMA)

    def relay(self, packed: pa.Table, received: pa.Table) -> pa.Table:
        """Solve the block and build the messages for the opposite side."""
        solved = self._solve(packed, received)
        messages = [
            self._messages(block, model_idx, vectors)
            for block, model_idx, _, vectors in solved
        ]
        return pa.Table.from_batches(messages, _MESSAGE_ARROW_SCHEMA)

    def moments(self, packed: pa.Table, received: pa.Table) -> pa.Table:
        """Compute the block's contribution to the normal equations of each split owner."""
        batches = []
        for block, model_idx, _, partner_vectors in self._open(packed, received):
            moments = block.split_moments(partner_vectors)
            is_split = block.is_split
            keys = np.full((len(moments), 2), [block.task, model_idx], np.int32).T
            moment_lists = to_list_array(
                moments.ravel(), np.full(len(moments), moments.shape[1] ** 2)
            )
            columns = [*keys, block.ids[is_split], block.spread[is_split], moment_lists]
            batches.append(pa.record_batch(columns, schema=_MOMENT_ARROW_SCHEMA))
        return pa.Table.from_batches(batches, _MOMENT_ARROW_SCHEMA)

    def factors(self, packed: pa.Table, received: pa.Table) -> pa.Table:
        """Solve the block and return the factors, squared error and cost per model and owner."""
        batches = []
        for block, model_idx, partner_vectors, vectors in self._solve(packed, received):
            model = self.models[model_idx]
            n, sse, partner_sq_norms, partner_l1_norms = block.errors(
                partner_vectors, vectors, held=False
            )
            (sq_norms, l1_norms), (l1, partner_l1) = _norms(vectors), model.l1_from(
                self.side
            )
            ridge = model.penalty * (n * sq_norms + partner_sq_norms)
            columns = [
                np.full(len(n), model_idx, np.int32),
                block.ids,
                np.rint(n).astype(np.int64),
                to_list_array(vectors.ravel(), np.full(len(n), model.rank)),
                sse,
                sse + ridge + l1 * n * l1_norms + partner_l1 * partner_l1_norms,
                block.is_split,
            ]
            batches.append(pa.record_batch(columns, schema=_FACTOR_ARROW_SCHEMA))
        return pa.Table.from_batches(batches, _FACTOR_ARROW_SCHEMA)

    def held_errors(self, packed: pa.Table, received: pa.Table) -> pa.Table:
        """Solve the block and sum each model's squared error on the held-out rows."""
        keys = np.zeros((2, len(self.models)), np.int64)
        totals = np.zeros((2, len(self.models)))
        for block, model_idx, partner_vectors, vectors in self._solve(packed, received):
            keys[:, model_idx] = block.task, model_idx
            totals[:, model_idx] = block.errors(partner_vectors, vectors, held=True)[
                :2
            ].sum(axis=1)
        return pa.table([*keys, *totals], names=["task", "model", "n", "squares"])

    def _adopt(
        self, packed: pa.Table, factors: pa.Table
    ) -> Iterator[tuple[_Block, int, np.ndarray]]:
        """Yield (block, model index, owner vectors looked up in `factors`) for each model."""
        if packed.num_rows:
            block = _Block(packed, self.vector_type)
            ids = factors["id"].to_numpy()
            vectors = np.zeros(
                (len(block.ids), max(model.rank for model in self.models))
            )
            _, owner_idx, source_idx = np.intersect1d(
                block.ids, ids, return_indices=True
            )
            vectors[owner_idx] = to_matrix(factors["factors"], vectors.shape[1])[
                source_idx
            ]
            for model_idx, model in enumerate(self.models):
                yield block, model_idx, vectors[:, : model.rank]

    def _open(
        self, packed: pa.Table, received: pa.Table
    ) -> Iterator[tuple[_Block, int, pa.Table, np.ndarray]]:
        """Yield (block, model index, received rows, partner vectors) for each model."""
        if packed.num_rows:
            block = _Block(packed, self.vector_type)
            for model_idx, model in enumerate(self.models):
                model_rows = received
                if len(self.models) > 1:
                    model_rows = received.filter(pc.equal(received["model"], model_idx))
                partner_vectors = np.zeros(
                    (len(block.partner_ids), model.rank), self.vector_type
                )
                for ids, vectors in zip(
                    model_rows["ids"], model_rows["vectors"], strict=True
                ):
                    if ids.is_valid:
                        sender_ids = np.frombuffer(ids.as_buffer(), np.int64)
                        payload = np.frombuffer(vectors.as_buffer(), self.vector_type)
                        partner_idx = block.partner_ids.searchsorted(sender_ids)
                        partner_vectors[partner_idx] = payload.reshape(-1, model.rank)
                yield block, model_idx, model_rows, partner_vectors

    def _solve(
        self, packed: pa.Table, received: pa.Table
    ) -> Iterator[tuple[_Block, int, np.ndarray, np.ndarray]]:
        for block, model_idx, model_rows, partner_vectors in self._open(
            packed, received
        ):
            width = self.models[model_idx].rank + 2
            moments = np.zeros((0, width, width))
            if block.is_split.any():
                row_idx = pc.index_in(
                    block.ids[block.is_split], model_rows["id"].combine_chunks()
                )
                moments = to_matrix(model_rows["moments"].take(row_idx), width).reshape(
                    -1, width, width
                )
            l1, _ = self.models[model_idx].l1_from(self.side)
            yield block, model_idx, partner_vectors, block.solve(
                partner_vectors, moments, self.models[model_idx], l1
            )

    def _outbox(
        self, block: _Block, model_idx: int, vectors: np.ndarray
    ) -> pa.RecordBatch:
        routing = ([compress(getattr(block, name))] for name in _ROUTING_ARRAYS)
        columns = [
            [model_idx],
            to_bytes(vectors.astype(self.vector_type), [vectors.size]),
            *routing,
        ]
        return pa.record_batch(columns, schema=_OUTBOX_ARROW_SCHEMA)

    def _messages(
        self, block: _Block, model_idx: int, vectors: np.ndarray
    ) -> pa.RecordBatch:
        payload = vectors.astype(self.vector_type).take(block.route_owner, axis=0)
        columns = [
            block.route_task,
            np.full(len(block.route_task), model_idx, np.int32),
            to_bytes(block.ids[block.route_owner], block.route_length),
            to_bytes(payload, block.route_length * vectors.shape[1]),
        ]
        return pa.record_batch(columns, schema=_MESSAGE_ARROW_SCHEMA)
