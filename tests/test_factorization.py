"""Test the factor solver against a row-by-row alternating least squares (ALS) reference."""

import random
import tracemalloc
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.kernels.least_squares import (
    SOLVER_ARRAYS,
    BlockSolver,
    ModelParams,
    pack_block,
)
from ratinglab.operators import rating_blocks
from ratinglab.operators.factorization import (
    FactorModel,
    FactorSettings,
    fit_factors,
    tune_factors,
)
from ratinglab.operators.rating_blocks import RatingBlocks
from ratinglab.operators.sampling import assign_random_folds
from ratinglab.runtime import literal_table
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import SCHEMAS, read_table, read_valid_ratings
from tests.comparison import assert_same_rows
from tests.footprint import list_checkpoint_dirs
from tests.samples import (
    EDGE_CASE_IDS,
    generate_random_vector,
    create_ratings_df,
    generate_latent_factor_ratings,
)

RANK = 3
USERS = [*EDGE_CASE_IDS, *range(10, 90)]
MOVIES = [*EDGE_CASE_IDS, *range(100, 160)]

# Sparse ratings, plus a user who rates every movie, a movie every user rates, and many duplicates.
RATING_ROWS = [row[:3] for row in generate_latent_factor_ratings(USERS, MOVIES, 0.12)]
RATING_ROWS += [(10, movie, 2.0 + movie % 3) for movie in MOVIES]
RATING_ROWS += [(user, 100, 3.0 + user % 2) for user in USERS]
RATING_ROWS += [(10, 100, 1.0)] * 200 + [
    (11, 101, 1.0),
    (11, 101, 5.0),
    (999, 999, 4.0),
]

INITIAL_MOVIE_FACTORS = {
    movie: generate_random_vector(random.Random(movie), RANK) for movie in MOVIES[:50]
}


def solve_factors(rows, key_index, fixed_factors, penalty, rank=RANK):
    """Solve a ridge regression per key in column `key_index`; missing fixed factors are zero."""
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[key_index]].append(
            [*fixed_factors.get(row[1 - key_index], [0.0] * rank)[:rank], row[2]]
        )
    factors = {}
    for key, key_rows in rows_by_key.items():
        x = np.array(key_rows)[:, :-1]
        y = np.array(key_rows)[:, -1]
        factors[key] = np.linalg.solve(
            x.T @ x + penalty * len(y) * np.eye(rank), x.T @ y
        )
    return factors


def run_reference_als(rows, iterations, penalty=0.1, rank=RANK):
    movie_factors = INITIAL_MOVIE_FACTORS
    for _ in range(iterations):
        user_factors = solve_factors(rows, 0, movie_factors, penalty, rank)
        movie_factors = solve_factors(rows, 1, user_factors, penalty, rank)
        yield user_factors, movie_factors


def compute_squared_errors(rows, user_factors, movie_factors):
    scorable_rows = (
        row for row in rows if row[0] in user_factors and row[1] in movie_factors
    )
    return [
        (rating - np.dot(user_factors[user], movie_factors[movie])) ** 2
        for user, movie, rating in scorable_rows
    ]


def compute_mean_loss(user_factors, movie_factors, reg_user=0.1, reg_movie=0.1):
    factor_pairs = [
        (user_factors[user], movie_factors[movie]) for user, movie, _ in RATING_ROWS
    ]
    penalties = [reg_user * p @ p + reg_movie * q @ q for p, q in factor_pairs]
    return np.mean(
        compute_squared_errors(RATING_ROWS, user_factors, movie_factors)
    ) + np.mean(penalties)


def collect_factors(factors_df):
    return {row[0]: np.array(row.factors) for row in factors_df.collect()}


@pytest.fixture
def ratings(spark):
    return create_ratings_df(spark, RATING_ROWS)


@pytest.fixture
def start(spark):
    return literal_table(spark, INITIAL_MOVIE_FACTORS.items(), SCHEMAS["movie_factors"])


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Use 40-cell blocks and split any key with more than 20 cells."""
    monkeypatch.setattr(rating_blocks, "BLOCK_NUMBERS", 40 * RANK)
    monkeypatch.setattr(rating_blocks, "HOT_BLOCK_SHARE", 0.5)


def test_block_size_is_bounded_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(rating_blocks, "BLOCK_NUMBERS", 100 * RANK)
    rows = [(user, 1, 4.0) for user in range(1000)]
    rows += [
        (user, 2 + (7 * user + offset) % 400, 3.0)
        for user in range(1000)
        for offset in (0, 1)
    ]
    blocks = RatingBlocks(create_ratings_df(spark, rows), [ModelParams(RANK, 0.1)])
    cell_counts = [
        size for (size,) in blocks.blocks["movie"].select(F.length("held")).collect()
    ]
    assert sum(cell_counts) == 3000 and max(cell_counts) <= 200
    received_bytes_df = (
        blocks.step("user", blocks.from_seed())
        .groupBy("task")
        .agg(F.sum(F.length("ids")))
    )
    assert max(size for _, size in received_bytes_df.collect()) <= 200 * 8


def test_solver_step_reads_less_than_half_of_block(spark):
    rows = [(user, movie, 3.0) for user in range(40) for movie in range(50)]
    blocks = RatingBlocks(create_ratings_df(spark, rows), [ModelParams(RANK, 0.1)])
    (block,) = blocks.blocks["user"].drop("task").collect()
    assert 2 * sum(len(block[name]) for name in SOLVER_ARRAYS) < sum(map(len, block))


def test_block_scoring_does_not_materialise_vector_per_cell():
    rank, (owner, partner) = 20, np.indices((2000, 200)).reshape(2, -1)
    constants = {
        "task": 0,
        "partner_task": 0,
        "spread": 1,
        "prior": 0.0,
        "held": False,
        "n": 1,
    }
    constants |= {"mean": 3.0, "deviation": 0.0}
    columns = {name: np.full(len(owner), value) for name, value in constants.items()}
    packed = pack_block(
        pa.table({"owner": owner, "partner": partner, **columns}), np.float64
    )
    payload = {
        "ids": np.arange(200),
        "vectors": np.random.default_rng(0).random((200, rank)),
    }
    messages = pa.table(
        {"model": [0], **{name: [array.tobytes()] for name, array in payload.items()}}
    )
    tracemalloc.start()
    try:
        solution = BlockSolver((ModelParams(rank, 0.1),), np.float64, "user").factors(
            packed, messages
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    residuals = 3.0 - payload["vectors"] @ solution["factors"][0].as_py()
    assert solution["squares"].to_pylist() == pytest.approx(
        [residuals @ residuals] * 2000
    )
    assert peak_bytes < len(owner) * rank * 8 / 2


def test_folds_stay_balanced_with_heavily_duplicated_rating(spark, awkward_dir):
    cells_df = RatingBlocks(
        read_valid_ratings(spark, awkward_dir), [ModelParams(RANK, 0.1)], folds=5
    ).cells
    fold_sizes = [size for _, size in cells_df.groupBy("own_fold").sum("n").collect()]
    assert fold_sizes == pytest.approx([np.mean(fold_sizes)] * 5, rel=0.12)


def test_same_seed_gives_same_model_regardless_of_partitioning(ratings, monkeypatch):
    monkeypatch.setattr(rating_blocks, "MIN_BLOCK_SHARE", 1e-9)

    def fit_and_predict(parallelism):
        monkeypatch.setattr(rating_blocks, "task_slots", lambda _: parallelism)
        return fit_factors(ratings.repartition(parallelism)).predict(ratings).collect()

    assert_same_rows(fit_and_predict(2), fit_and_predict(7), tolerance=2e-5)


def test_validation_rmse_matches_reference_for_every_model_and_fold(
    ratings, start, both_paths
):
    models = [ModelParams(RANK, 0.1), ModelParams(2, 0.02)]
    blocks = RatingBlocks(ratings, models, folds=3, seed=4, exact=True)
    messages_to_users = blocks.iterate(blocks.from_vectors("movie", start), 1)
    errors_df = blocks.held_errors("movie", blocks.step("user", messages_to_users))

    folds_df = assign_random_folds(ratings.drop("ts"), 3, seed=4)
    rows = folds_df.withColumn("fold", F.col("fold") + 1).collect()
    expected = []
    for index, model in enumerate(models):
        for fold in (1, 2, 3):
            train_rows = [row[:3] for row in rows if row.fold != fold]
            *_, final_factors = run_reference_als(
                train_rows, 2, model.penalty, model.rank
            )
            squared_errors = compute_squared_errors(
                [row[:3] for row in rows if row.fold == fold], *final_factors
            )
            expected.append(
                (index, fold, len(squared_errors), np.sqrt(np.mean(squared_errors)))
            )
    assert_same_rows(errors_df, expected)


def test_fit_minimises_loss_with_separate_user_and_movie_penalties(ratings, both_paths):
    settings = FactorSettings(RANK, reg_user=0.05, reg_movie=0.2, iterations=12)
    model = fit_factors(ratings, settings)
    user_factors = collect_factors(model.users.frame)
    movie_factors = collect_factors(model.movies.frame)
    assert set(user_factors) == {row[0] for row in RATING_ROWS}
    assert set(movie_factors) == {row[1] for row in RATING_ROWS}
    *_, converged_factors = run_reference_als(RATING_ROWS, 60)
    assert compute_mean_loss(user_factors, movie_factors, 0.05, 0.2) == pytest.approx(
        compute_mean_loss(*converged_factors), rel=0.04
    )


def test_reloaded_model_matches_refit_with_same_seed(
    spark, ratings, tmp_path, both_paths
):
    settings = FactorSettings(RANK, iterations=2)
    outputs = Outputs(spark, str(tmp_path))
    fit_factors(ratings, settings).save(outputs)
    reloaded = FactorModel.load(outputs)
    refitted = fit_factors(ratings.repartition(5), settings)
    assert reloaded.settings == settings
    assert_same_rows(
        reloaded.predict(ratings), refitted.predict(ratings), tolerance=1e-4
    )


@pytest.mark.parametrize("shared_pass_waves", [0, 2])
def test_hyperparameter_search_marks_one_best_candidate(
    ratings, monkeypatch, shared_pass_waves
):
    monkeypatch.setattr(
        "ratinglab.operators.rating_blocks.SHARED_PASS_WAVES", shared_pass_waves
    )
    baseline = FactorSettings(2, reg_user=0.05, reg_movie=0.2)
    swapped_penalties = replace(baseline, reg_user=0.2, reg_movie=0.05)
    over_regularised = replace(baseline, reg_user=50.0, reg_movie=50.0)
    search = tune_factors(
        ratings, [over_regularised, baseline, swapped_penalties], folds=2, iterations=2
    )
    scores = search.scores.collect()
    assert search.best == baseline
    assert [row.best for row in scores] == [False, True, False]
    assert scores[1].cv_rmse == scores[2].cv_rmse < scores[0].cv_rmse
    assert search.fold_scores.count() == 6


@pytest.mark.parametrize(
    "chained_bytes", [0, 1 << 30], ids=["stored steps", "chained steps"]
)
def test_checkpoints_do_not_accumulate_across_iterations(
    spark, ratings, start, monkeypatch, chained_bytes
):
    monkeypatch.setattr(rating_blocks, "CHAINED_BYTES", chained_bytes)
    monkeypatch.setattr(rating_blocks, "ITERATIONS_PER_CHECKPOINT", 1)
    blocks = RatingBlocks(ratings, [ModelParams(RANK, 0.1)], exact=True)
    messages_to_users = blocks.from_vectors("movie", start)
    dirs_before = list_checkpoint_dirs(spark)
    user_factors_df = blocks.factors("user", blocks.iterate(messages_to_users, 3))
    assert len(list_checkpoint_dirs(spark) - dirs_before) == (1 if chained_bytes else 2)
    *_, (reference_factors, _) = run_reference_als(RATING_ROWS, 4)
    expected = [(key, vector.tolist()) for key, vector in reference_factors.items()]
    assert_same_rows(user_factors_df.select("user_id", "factors"), expected)


def test_sequential_folds_match_shared_pass_and_remove_checkpoints(
    spark, ratings, monkeypatch
):
    def evaluate_folds():
        blocks = RatingBlocks(ratings, [ModelParams(RANK, 0.1)], folds=2, seed=4)
        rows = []
        checkpoint_counts = []
        dirs_before = list_checkpoint_dirs(spark)
        for group in blocks.passes():
            rows += group.held_errors(
                "movie", group.step("user", group.from_seed())
            ).collect()
            checkpoint_counts.append(len(list_checkpoint_dirs(spark) - dirs_before))
        assert not list_checkpoint_dirs(spark) - dirs_before
        return rows, checkpoint_counts

    shared_errors, shared_checkpoint_counts = evaluate_folds()
    monkeypatch.setattr(rating_blocks, "SHARED_PASS_WAVES", 0)
    sequential_errors, sequential_checkpoint_counts = evaluate_folds()
    assert_same_rows(sequential_errors, shared_errors, tolerance=1e-5)
    assert sequential_checkpoint_counts == 2 * shared_checkpoint_counts


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        FactorSettings(reg_user=0)
