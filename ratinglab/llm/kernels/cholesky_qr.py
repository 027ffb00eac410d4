"""Triangular solves and Gram matrices over batches of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratinglab.kernels.arrays import to_matrix


class CentringStats(NamedTuple):
    """The mean of `n` vectors, stored as an `origin` and the `sums` of their offsets from it.

    `scale` is a power of two near the largest offset, used to prevent overflow when squaring.
    """

    n: int
    origin: np.ndarray
    sums: np.ndarray
    scale: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row."""
        return (rows - self.origin) - self.sums / self.n


def shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of `gram`, with a diagonal shift to absorb rounding error."""
    shift = (
        11 * (np.sqrt(n_rows) + len(gram) + 1) * np.finfo(float).eps * np.trace(gram)
    )
    return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)


def orthogonalise(
    rows: np.ndarray, centre: CentringStats, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Centre the rows and solve Q R = rows for each factor in turn, by forward substitution."""
    columns = np.ascontiguousarray(centre(rows).T) / centre.scale
    for factor in factors:
        for axis, column in enumerate(columns):
            column -= factor[:axis, axis] @ columns[:axis]
            column /= factor[axis, axis]
    return columns.T


def project(
    rows: np.ndarray, centre: CentringStats, axes: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    """Centre the rows, project them onto `axes` and divide the components by `spreads`."""
    return centre(rows) @ axes.T / spreads


def partial_moments(
    batches: Iterator[pa.RecordBatch],
    transform: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's Gram matrix.

    Rows are first passed through `transform` and prefixed with a column of ones.
    """
    gram = None
    for batch in batches:
        rows = np.insert(transform(to_matrix(batch["vector"], width)), 0, 1.0, axis=1)
        gram = rows.T @ rows if gram is None else gram + rows.T @ rows
    if gram is not None:
        flat_idx = np.ravel_multi_index(np.triu_indices_from(gram), gram.shape)
        yield pa.record_batch({"entry": flat_idx, "total": gram.flat[flat_idx]})


def whitened(
    vectors: pa.Array, centre: CentringStats, axes: np.ndarray, spreads: np.ndarray
) -> pa.Array:
    """Apply `project` to a column of vectors, preserving nulls."""
    non_null = vectors.drop_null()
    values = np.zeros(0)
    if len(non_null):
        values = project(
            to_matrix(non_null, len(centre.origin)), centre, axes, spreads
        ).ravel()
    is_null = vectors.is_null()
    ends = np.cumsum(~is_null.to_numpy(zero_copy_only=False)) * len(axes)
    lists = pa.ListArray.from_arrays(
        np.append(0, ends).astype(np.int32), values, mask=is_null
    )
    return pa.StructArray.from_arrays([lists], ["whitened"])
