"""Per-block partial aggregation of residual moments for every variant of a staged fit."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import concatenated_ranges
from ratinglab.kernels.parcels import FactorizedColumn

MOMENT_FIELDS = (
    "n BIGINT, total DOUBLE, held_n BIGINT, held_total DOUBLE, held_squares DOUBLE,"
    " held_cold BIGINT"
)
CHUNK_ROWS = 1 << 19

_MOMENT_COLUMNS = tuple(column.split()[0] for column in MOMENT_FIELDS.split(","))


def residual_sums(
    rows: pa.Table,
    movies: pa.Table,
    users: pa.Table | None = None,
    *,
    roles: pa.Table,
    keys: Sequence[str],
) -> pa.Table:
    """Aggregate the moments of `rating - (level + bias)` by `variant` and `keys`.

    The lookup tables have rows per variant: `movies` provides `level` and `new_movie`, `users`
    provides `bias` and `new_user`, and `roles` marks whether each `part` is `held` out. As in an
    inner join, a row contributes to a variant only if it matches every supplied table. `keys` is
    either the user id or columns of `movies`.
    """
    block = _Block(rows)
    by_user = "user_id" in keys
    results = []
    movie_idx = pc.index_in(movies["movie_id"], block.movies.values)
    lookups = movies.append_column("place", movie_idx), users, roles
    for variant in roles["variant"].unique():
        variant_movies, variant_users, variant_roles = (
            None if table is None else table.filter(pc.equal(table["variant"], variant))
            for table in lookups
        )
        variant_movies = variant_movies.take(
            np.argsort(variant_movies["place"].to_numpy())
        )
        sums = block.moments(variant_movies, variant_users, variant_roles, by_user)
        key_columns = {
            key: block.users.values if by_user else variant_movies[key] for key in keys
        }
        table = pa.table(
            {"variant": pa.repeat(variant, len(sums["n"])), **key_columns, **sums}
        )
        table = table.filter(sums["n"] + sums["held_n"] > 0)
        results.append(table if by_user else _sum_moments(table, ["variant", *keys]))
    return pa.concat_tables(results)


class _Block:
    """A block's ratings, with dictionary-encoded user, movie and part columns."""

    def __init__(self, rows: pa.Table) -> None:
        self.users = FactorizedColumn(rows, "user_id")
        self.movies = FactorizedColumn(rows, "movie_id")
        self.parts = FactorizedColumn(rows, "part")
        self.ratings = rows["rating"].combine_chunks()

    def moments(
        self, movies: pa.Table, users: pa.Table | None, roles: pa.Table, by_user: bool
    ) -> dict[str, np.ndarray]:
        """Compute one variant's residual moments per user or per row of `movies`.

        `movies` must be sorted by `place`.
        """
        held_flags = self.parts.matched(roles)["held"]
        has_role = held_flags.is_valid().to_numpy()
        part_is_held = held_flags.fill_null(False).to_numpy()
        has_user, bias, new_user = self._per_user(users)
        level = movies["level"].combine_chunks()
        new_movie = movies["new_movie"].to_numpy()
        n_entries = np.bincount(
            movies["place"].to_numpy(), minlength=len(self.movies.values)
        )
        offsets = np.cumsum(n_entries) - n_entries

        sums = np.zeros((len(_MOMENT_COLUMNS), len(bias) if by_user else len(level)))
        for start in range(0, len(self.ratings), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            is_matched = (
                has_role[self.parts.place[chunk]] & has_user[self.users.place[chunk]]
            )
            row_idx = start + np.flatnonzero(is_matched)
            movie_idx = self.movies.place[row_idx]
            n_matches = n_entries[movie_idx]
            row_idx = row_idx.repeat(n_matches)
            entry_idx = concatenated_ranges(offsets[movie_idx], n_matches)
            user_idx = self.users.place[row_idx]
            is_held = part_is_held[self.parts.place[row_idx]]
            residuals = pc.subtract(
                self.ratings.take(row_idx),
                pc.add(level.take(entry_idx), bias[user_idx]),
            )
            residuals = residuals.fill_null(0.0).to_numpy()
            group_idx = user_idx if by_user else entry_idx
            held_errors = residuals[is_held]
            is_cold = new_movie[entry_idx[is_held]] | new_user[user_idx[is_held]]
            moment_groups = [group_idx[~is_held]] * 2 + [group_idx[is_held]] * 4
            moment_weights = (
                None,
                residuals[~is_held],
                None,
                held_errors,
                held_errors * held_errors,
                is_cold,
            )
            for total, groups, weights in zip(
                sums, moment_groups, moment_weights, strict=True
            ):
                total += np.bincount(groups, weights, len(total))
        return dict(zip(_MOMENT_COLUMNS, sums, strict=True))

    def _per_user(
        self, users: pa.Table | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each user's inclusion flag, bias and new-user flag."""
        if users is None:
            n = len(self.users.values)
            return np.ones(n, bool), np.zeros(n), np.zeros(n, bool)
        matched = self.users.matched(users)
        bias = matched["bias"].fill_null(0.0)
        is_new = matched["new_user"].fill_null(False)
        return (
            matched["variant"].is_valid().to_numpy(),
            bias.to_numpy(),
            is_new.to_numpy(),
        )


def _sum_moments(table: pa.Table, keys: list[str]) -> pa.Table:
    groups = table.group_by(keys, use_threads=False)
    totals = groups.aggregate([(name, "sum") for name in _MOMENT_COLUMNS])
    columns = [*keys, *(f"{name}_sum" for name in _MOMENT_COLUMNS)]
    return totals.select(columns).rename_columns([*keys, *_MOMENT_COLUMNS])
