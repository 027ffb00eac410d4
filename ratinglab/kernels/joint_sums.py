"""Per-block partial sums for jointly fitting movie and user effects.

A row's target is its `value`, its movie's `shift`, or their sum. A user's optimal bias is the sum
of their targets divided by (row count + penalty). A block contains all rows for its users, except
for users split across blocks, whose global `n` and `total` are provided in `spread`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.parcels import FactorizedColumn

USER_SUM_FIELDS = "n BIGINT, total DOUBLE"
INITIAL_SUM_FIELDS = "n BIGINT, diagonal DOUBLE, residual DOUBLE"
ABSORBED_SUM_FIELDS = "absorbed DOUBLE"


def user_sums(
    rows: pa.Table, shifts: pa.Table | None = None, *, with_values: bool
) -> pa.Table:
    """Return the row count and sum of targets for each user."""
    users = FactorizedColumn(rows, "user_id")
    targets = rows["value"].to_numpy() if with_values else 0.0
    if shifts is not None:
        targets = targets + _gather_row_shifts(
            FactorizedColumn(rows, "movie_id"), shifts
        )
    return pa.table(
        {"user_id": users.values, "n": users.sums(), "total": users.sums(targets)}
    )


def first_sums(rows: pa.Table, *, spread: pa.Table, penalty: float) -> pa.Table:
    """Return each movie's partial row count, matrix diagonal entry and initial residual."""
    users = FactorizedColumn(rows, "user_id")
    movies = FactorizedColumn(rows, "movie_id")
    values = rows["value"].to_numpy()
    n = movies.sums()
    n_users = len(users.values)
    bias, weight = _solve_user_biases(users, values, spread, penalty)
    residual = movies.sums(values - bias[users.place])
    pairs = np.sort(movies.place.astype(np.int64) * n_users + users.place)
    # Each of a pair's k rows contributes k, so the pair contributes k^2 in total.
    pair_counts = pairs.searchsorted(pairs, side="right") - pairs.searchsorted(pairs)
    diagonal = n - np.bincount(pairs // n_users, pair_counts / weight[pairs % n_users])
    return pa.table(
        {"movie_id": movies.values, "n": n, "diagonal": diagonal, "residual": residual}
    )


def absorbed_sums(
    rows: pa.Table, shifts: pa.Table, *, spread: pa.Table, penalty: float
) -> pa.Table:
    """Fit user biases to the movie `shifts` and sum those biases over each movie's rows."""
    users = FactorizedColumn(rows, "user_id")
    movies = FactorizedColumn(rows, "movie_id")
    bias, _ = _solve_user_biases(
        users, _gather_row_shifts(movies, shifts), spread, penalty
    )
    return pa.table(
        {"movie_id": movies.values, "absorbed": movies.sums(bias[users.place])}
    )


def _gather_row_shifts(movies: FactorizedColumn, shifts: pa.Table) -> np.ndarray:
    return movies.matched(shifts)["shift"].fill_null(0.0).to_numpy()[movies.place]


def _solve_user_biases(
    users: FactorizedColumn, targets: np.ndarray, spread: pa.Table, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's optimal bias and its denominator, `n + penalty`."""
    global_sums = users.matched(spread)
    local_sums = {"n": users.sums(), "total": users.sums(targets)}
    n, total = (
        pc.coalesce(global_sums[name], sums).to_numpy()
        for name, sums in local_sums.items()
    )
    return total / (n + penalty), n + penalty
