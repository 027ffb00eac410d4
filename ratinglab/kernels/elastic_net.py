"""Batched coordinate descent with soft thresholding for small L1-regularized regressions.

See Friedman, Hastie and Tibshirani, 2010.
"""

from __future__ import annotations

import numpy as np

MAX_SWEEPS = 2000

# Relative convergence tolerance on the largest coordinate update, in multiples of machine epsilon.
CONVERGENCE_EPS_FACTOR = 100


def solve_elastic_net(
    gram: np.ndarray, rhs: np.ndarray, l1_penalty: np.ndarray
) -> np.ndarray:
    """Find the v that minimizes v' gram v - 2 rhs' v + l1_penalty * sum(abs(v)) for each problem.

    Each `gram` must be positive definite, which a ridge term on the diagonal ensures. Coordinate
    updates are vectorized across problems, and converged problems are removed from the batch.
    """
    solutions, active_idx = np.zeros_like(rhs), np.arange(len(rhs))
    tolerance = CONVERGENCE_EPS_FACTOR * np.finfo(rhs.dtype).eps
    # Move the batch dimension to the last axis and divide each equation by its diagonal entry.
    diagonal = np.einsum("bii->ib", gram)
    off_diagonal = np.divide(gram.transpose(1, 2, 0), diagonal[:, None], order="C")
    np.einsum("iib->ib", off_diagonal)[...] = 0
    scaled_rhs = np.divide(rhs.T, diagonal, order="C")
    threshold = np.divide(l1_penalty / 2, diagonal, order="C").astype(rhs.dtype)
    coefs = np.zeros_like(scaled_rhs)
    for _ in range(MAX_SWEEPS):
        prev_coefs = coefs.copy()
        for i, row in enumerate(off_diagonal):
            raw_coef = scaled_rhs[i] - np.einsum("jb,jb->b", row, coefs)
            coefs[i] = raw_coef - np.minimum(
                np.maximum(raw_coef, -threshold[i]), threshold[i]
            )
        is_active = np.abs(coefs - prev_coefs).max(axis=0) > tolerance * np.abs(
            coefs
        ).max(axis=0)
        if 2 * is_active.sum() <= len(is_active):
            solutions[active_idx] = coefs.T
            if not is_active.any():
                return solutions
            active_idx, off_diagonal, scaled_rhs, threshold, coefs = (
                array.compress(is_active, axis=-1)
                for array in (active_idx, off_diagonal, scaled_rhs, threshold, coefs)
            )
    solutions[active_idx] = coefs.T
    return solutions
