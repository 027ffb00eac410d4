"""Test L1 regularization against a brute-force solver that enumerates all sign patterns."""

import math
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from ratinglab.kernels.elastic_net import solve_elastic_net
from ratinglab.kernels.least_squares import ModelParams
from ratinglab.operators.factorization import (
    FactorSettings,
    fit_factor_models,
    fit_factors,
    tune_factors,
)
from ratinglab.operators.rating_blocks import RatingBlocks
from ratinglab.runtime import literal_table
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import SCHEMAS
from tests.samples import create_ratings_df
from tests.test_factorization import (
    RANK,
    RATING_ROWS,
    INITIAL_MOVIE_FACTORS,
    compute_squared_errors,
    collect_factors,
)


def best_of_all_signs(gram, target, lasso):
    def solve_for_signs(signs):
        active = np.flatnonzero(signs)
        vector = np.zeros(len(target))
        vector[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (target - lasso / 2 * signs)[active]
        )
        return vector

    candidates = map(
        solve_for_signs, np.array(list(product((-1, 0, 1), repeat=len(target))))
    )
    return min(
        candidates, key=lambda v: v @ gram @ v - 2 * target @ v + lasso * abs(v).sum()
    )


def solve_factors(rows, side, fixed_factors, l2, l1):
    samples_by_id = defaultdict(list)
    for row in rows:
        samples_by_id[row[side]].append(
            [*fixed_factors.get(row[1 - side], [0.0] * RANK), row[2]]
        )
    factors = {}
    for key, samples in samples_by_id.items():
        x = np.array(samples)[:, :-1]
        y = np.array(samples)[:, -1]
        factors[key] = best_of_all_signs(
            x.T @ x + l2 * len(y) * np.eye(RANK), x.T @ y, l1 * len(y)
        )
    return factors


def compute_total_loss(rows, user_factors, movie_factors, settings):
    loss = sum(compute_squared_errors(rows, user_factors, movie_factors))
    for user, movie, _ in rows:
        p = np.array(user_factors[user])
        q = np.array(movie_factors[movie])
        loss += settings.reg_user * p @ p + settings.l1_user * abs(p).sum()
        loss += settings.reg_movie * q @ q + settings.l1_movie * abs(q).sum()
    return loss


def test_coordinate_descent_finds_optimal_signs_and_exact_zeros():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 2, 4)) + 2
    gram = x.mT @ x + 0.3 * np.eye(4)
    target = rng.normal(size=(60, 4)) * 3
    lasso = rng.choice([0.0, 0.5, 4.0, 100.0], 60)
    expected = np.array(list(map(best_of_all_signs, gram, target, lasso)))
    actual = solve_elastic_net(gram, target, lasso)
    assert actual == pytest.approx(expected, abs=1e-9)
    assert ((actual == 0) == (expected == 0)).all() and 0.2 < (actual == 0).mean() < 0.8


def test_user_and_movie_factors_are_solved_exactly_with_separate_penalties(
    spark, both_paths
):
    blocks = RatingBlocks(
        create_ratings_df(spark, RATING_ROWS),
        [ModelParams(RANK, 0.1, 0.3, 0.05)],
        exact=True,
    )
    initial_df = literal_table(
        spark, INITIAL_MOVIE_FACTORS.items(), SCHEMAS["movie_factors"]
    )
    solved_df = blocks.factors(
        "movie", blocks.step("user", blocks.from_vectors("movie", initial_df))
    )
    user_factors = solve_factors(RATING_ROWS, 0, INITIAL_MOVIE_FACTORS, 0.1, 0.3)
    movie_factors = solve_factors(RATING_ROWS, 1, user_factors, 0.1, 0.05)
    rows = solved_df.collect()
    assert len(rows) == len(movie_factors)
    for row in rows:
        assert row.factors == pytest.approx(movie_factors[row.movie_id], abs=1e-7)
    loss = compute_total_loss(
        RATING_ROWS,
        user_factors,
        movie_factors,
        FactorSettings(l1_user=0.3, l1_movie=0.05),
    )
    assert sum(row.cost for row in rows) == pytest.approx(loss)


def test_batched_fits_match_standalone_fit_and_minimize_each_loss(spark):
    ratings_df = create_ratings_df(spark, RATING_ROWS)
    l2_only = FactorSettings(RANK, 0.02, 0.3, iterations=2)
    sparse = replace(l2_only, l1_user=0.05, l1_movie=0.4)
    tiny_l1 = replace(l2_only, l1_user=1e-9)
    models = fit_factor_models(ratings_df, [l2_only, sparse, tiny_l1])
    standalone_factors = collect_factors(fit_factors(ratings_df, l2_only).movies.frame)
    for settings, tolerance in ((l2_only, 1e-5), (tiny_l1, 5e-3)):
        for movie, vector in collect_factors(models[settings].movies.frame).items():
            assert vector == pytest.approx(standalone_factors[movie], abs=tolerance)

    optimal_factors = solve_factors(
        RATING_ROWS, 1, collect_factors(models[sparse].users.frame), 0.3, 0.4
    )
    for movie, vector in collect_factors(models[sparse].movies.frame).items():
        assert vector == pytest.approx(optimal_factors[movie], abs=1e-3)


def test_cross_validation_tunes_l1_penalties(spark):
    param_grid = [FactorSettings(RANK), FactorSettings(RANK, l1_movie=50.0)]
    result = tune_factors(
        create_ratings_df(spark, RATING_ROWS), param_grid, folds=2, iterations=1
    )
    assert result.best == param_grid[0]
    assert dict(result.scores.select("l1_movie", "best").collect()) == {
        0.0: True,
        50.0: False,
    }


def test_l1_penalties_default_to_zero_on_load_and_must_be_non_negative(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    schema = (
        "n_factors INT, reg_user DOUBLE, reg_movie DOUBLE, iterations INT, seed INT"
    )
    outputs.write("settings", literal_table(spark, [(4, 0.2, 0.3, 9, 1)], schema))
    assert FactorSettings.load(outputs) == FactorSettings(4, 0.2, 0.3, 9, 1)
    with pytest.raises(ValueError, match="negative"):
        FactorSettings(l1_user=-1)
