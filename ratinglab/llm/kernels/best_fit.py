"""Best-fit decreasing vector bin packing over one bounded shard of pieces (Panigrahy et al., 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

SHARD_SHIFT = 32


def pack_shard(
    pieces: pa.Table, capacity: Sequence[int], weights: Sequence[float]
) -> pa.Table:
    """Pack one shard's pieces by `length`, assigning each `row` a `sequence_id` and an `offset`."""
    pieces = pieces.sort_by([("length", "descending"), ("serial", "ascending")])
    lengths = pieces["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    bin_ids, offsets = best_fit(demands, np.array(capacity), np.array(weights))
    sequence_ids = (pieces["shard"].to_numpy() << SHARD_SHIFT) + bin_ids
    return pa.table(
        {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def best_fit(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order, returning each item's bin and its offset in the bin's first resource.

    Among the bins with enough capacity in every resource, an item goes to the one that minimizes
    the weighted norm of the relative residual capacities. Ties go to the earliest bin. If no bin
    fits, a new one is opened.
    """
    residuals = np.empty((len(capacity), len(demands)))
    scales = weights / capacity.astype(np.float64) ** 2
    bin_ids, offsets = np.empty((2, len(demands)), np.int64)
    n_bins = 0
    for item, demand in enumerate(demands.astype(np.float64)):
        candidate_bins = np.flatnonzero(residuals[0, :n_bins] >= demand[0])
        remaining = residuals[:, candidate_bins] - demand[:, None]
        norms = np.where((remaining >= 0).all(axis=0), scales @ remaining**2, np.inf)
        if norms.min(initial=np.inf) < np.inf:
            bin_id = candidate_bins[norms.argmin()]
        else:
            bin_id, n_bins = n_bins, n_bins + 1
            residuals[:, bin_id] = capacity
        bin_ids[item], offsets[item] = bin_id, capacity[0] - residuals[0, bin_id]
        residuals[:, bin_id] -= demand
    return bin_ids, offsets
