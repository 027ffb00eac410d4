"""Test additive model tuning and cross-validation against a row-by-row reference implementation."""

import math
from collections import defaultdict
from hashlib import md5

import numpy as np
import pytest

from ratinglab.plans import tuning
from ratinglab.runtime import literal_table
from ratinglab.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.samples import generate_latent_factor_ratings, write_tables

MOVIES = [
    (1, "A (2009)", "X|Y|Z"),
    (2, "B (2009)", "X|Y"),
    (3, "C (1999)", "X"),
    (4, "D", "X"),
]
GENRE_KEYS = {1: "X-Y", 2: "X-Y", 3: "X", 4: "X", 5: ""}
AGES = {1: 10, 2: 10, 3: 20}
KEY_EXTRACTORS = {
    "movie": lambda row: row[1],
    "user": lambda row: row[0],
    "genre": lambda row: GENRE_KEYS[row[1]],
    "age": lambda row: AGES.get(row[1]),
}
PENALTIES = (2.5, 5.5, 1200, 40)

RATING_ROWS = generate_latent_factor_ratings(range(70), range(1, 6), 4.0)
TEST, TUNE = RATING_ROWS[::11], RATING_ROWS[5::11]
TRAIN = [row for row in RATING_ROWS if row not in TEST + TUNE] + [(0, 2, 1.0, 0)] * 20


def fit_reference_model(rows, penalties, mu=None):
    """Fit biases sequentially and return a per-row predictor. Missing biases default to 0."""
    mu, effects = mu or np.mean([row[2] for row in rows]), []

    def predict(row):
        return float(mu + sum(biases.get(key_fn(row), 0) for key_fn, biases in effects))

    for key_fn, penalty in zip(KEY_EXTRACTORS.values(), penalties, strict=False):
        residuals = defaultdict(list)
        for row in rows:
            residuals[key_fn(row)].append(row[2] - predict(row))
        effects.append(
            (
                key_fn,
                {
                    k: sum(group) / (len(group) + penalty)
                    for k, group in residuals.items()
                },
            )
        )
    return predict


def rmse(predict, rows):
    return math.sqrt(np.mean([(row[2] - predict(row)) ** 2 for row in rows]))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("tuning")
    rows_by_split = {"fit": TRAIN, "tune": TUNE, "test": TEST}
    labelled_rows = [
        (*row, name) for name, rows in rows_by_split.items() for row in rows
    ]
    splits_df = literal_table(
        spark, labelled_rows, f"{SCHEMAS['ratings']}, split STRING"
    )
    splits_df.write.parquet(str(base_dir / "splits"), partitionBy="split")
    return write_tables(base_dir, {"ratings": RATING_ROWS[::2], "movies": MOVIES}), str(
        base_dir / "splits"
    )


def test_leak_free_curves_train_only_on_fit_split(spark, folders):
    grid = [0.0, 3.0, 40.0]
    best_penalties = []
    expected = []
    for stage in KEY_EXTRACTORS:
        errors = {
            reg: rmse(fit_reference_model(TRAIN, [*best_penalties, reg]), TUNE)
            for reg in grid
        }
        best_penalties.append(min(errors, key=errors.get))
        expected += [
            (stage, reg, error, reg == best_penalties[-1])
            for reg, error in errors.items()
        ]
    options = {"grids": dict.fromkeys(KEY_EXTRACTORS, grid), "splits_dir": folders[1]}
    assert_same_rows(
        tuning.penalty_curves_leak_free(spark, folders[0], **options), expected
    )


def test_each_grid_narrows_around_previous_best_penalty(spark, folders):
    mu = np.mean([row[2] for row in TRAIN + TUNE])
    low = 0
    high = 100
    expected = []
    for iteration in range(1, 10):
        grid, spacing = np.linspace(low, high, 11, retstep=True)
        errors = [rmse(fit_reference_model(TRAIN, [reg], mu), TUNE) for reg in grid]
        best_idx = np.argmin(errors)
        expected += [
            (iteration, i + 1, float(grid[i]), errors[i], i == int(best_idx))
            for i in range(11)
        ]
        low = max(grid[best_idx] - spacing, 0)
        high = grid[best_idx] + spacing
        if spacing <= 0.25:
            break
    result_df = tuning.coarse_to_fine_tuning(spark, folders[0], splits_dir=folders[1])
    assert_same_rows(result_df, expected)


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark, folders):
    folds, expected = defaultdict(list), []
    for row in RATING_ROWS[::2]:
        folds[
            int(md5(f"4:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % 5 + 1
        ].append(row)
    for fold, fold_rows in folds.items():
        train_rows = [row for row in RATING_ROWS[::2] if row not in fold_rows]
        n_cold = sum(
            row[0] not in {train_row[0] for train_row in train_rows}
            for row in fold_rows
        )
        expected.append(
            (
                fold,
                len(fold_rows),
                n_cold,
                rmse(fit_reference_model(train_rows, PENALTIES), fold_rows),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(tuning.bias_cross_validation(spark, folders[0]), expected)
