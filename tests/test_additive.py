"""Test additive models against hand-computed fractions and dense linear algebra."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ratinglab.operators.additive import AdditiveModel, fit_effects, fit_movie_means
from ratinglab.operators.cold_start import fit_cold_start, build_movie_examples
from ratinglab.operators.evaluation import accuracy
from ratinglab.operators.joint_effects import fit_joint_effects
from ratinglab.operators.staged_fit import MOVIE_STAGE, STAGES, USER_STAGE
from ratinglab.plans import effects
from ratinglab.runtime import VerificationError, literal_table
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.samples import (
    EDGE_CASE_IDS,
    create_ratings_df,
    generate_latent_factor_ratings,
    write_tables,
)

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 1.0), (3, 1, 3.0), (3, 2, 2.0)]
TEST = [(1, 3, 2.0), (2, 2, 3.0), (3, 3, 1.0)]
MOVIES = [(1, "One (1995)", "A"), (2, "Two (2009)", "A"), (3, "Three (2009)", "B")]


@pytest.fixture(scope="module")
def catalogue(spark):
    return literal_table(spark, MOVIES, SCHEMAS["movies"])


@pytest.fixture(scope="module")
def model(spark, catalogue):
    stages = [replace(stage, penalty=1.0) for stage in STAGES]
    return fit_effects(create_ratings_df(spark, TRAIN), catalogue, stages)


def test_each_stage_fits_residuals_of_previous_stages(model):
    biases = {
        "mean": {None: 3.0},
        "movie": {"1": 3 / 4, "2": -1 / 3, "3": -1.0},
        "user": {"1": 19 / 36, "2": -1 / 4, "3": -17 / 36},
        "genre": {"A": 5 / 54, "B": -3 / 8},
        "age": {"10": -205 / 864, "24": 1 / 6},
    }
    expected = [
        (stage, *entry)
        for stage, stage_biases in biases.items()
        for entry in stage_biases.items()
    ]
    assert_same_rows(model.to_table().drop("n"), expected)


def test_rmse_on_held_out_rows(spark, model, catalogue):
    test_df = create_ratings_df(spark, TEST)
    models = [
        fit_movie_means(create_ratings_df(spark, TRAIN)),
        model.only(model.stages[:2]),
        model,
    ]
    rmses = [
        accuracy(candidate.predict(test_df, catalogue)).first().rmse
        for candidate in models
    ]
    assert rmses == pytest.approx([0.645497, 0.546924, 0.425940], abs=1e-6)


def test_model_save_load_round_trip(spark, model, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert not AdditiveModel.is_saved(outputs)
    model.save(outputs)
    loaded = AdditiveModel.load(outputs)
    assert loaded.stages == model.stages
    assert_same_rows(loaded.to_table(), model.to_table(), tolerance=0)


def test_user_stage_can_be_fitted_first(spark):
    stages = [replace(USER_STAGE, penalty=0.0), replace(MOVIE_STAGE, penalty=0.0)]
    effects_df = fit_effects(create_ratings_df(spark, TRAIN), stages=stages).to_table()
    expected = [("1", 1.0), ("2", -0.75), ("3", -1.5)]
    assert_same_rows(
        effects_df.where("stage = 'movie'").select("key_value", "bias"), expected
    )


def test_feature_effects_require_catalogue(spark):
    with pytest.raises(ValueError, match="catalogue"):
        fit_effects(create_ratings_df(spark, TRAIN))


def test_joint_effects_match_ridge_solution_with_heavily_duplicated_pair(spark):
    rows = generate_latent_factor_ratings(
        [*EDGE_CASE_IDS, *range(10, 40)], range(15), 0.5
    )
    rows += [(90, 90, 5.0, None)] * 3000 + [(90, 1, 1.0, None), (91, 91, 0.5, None)]
    keys = sorted(
        {("user", row[0]) for row in rows} | {("movie", row[1]) for row in rows}
    )
    design = np.zeros((len(rows), len(keys)))
    for index, (user, movie, *_) in enumerate(rows):
        design[index, [keys.index(("user", user)), keys.index(("movie", movie))]] = 1
    ratings = np.array([row[2] for row in rows])
    penalties = np.diag([5.5 if side == "user" else 2.5 for side, _ in keys])
    exact_biases = np.linalg.solve(
        design.T @ design + penalties, design.T @ (ratings - ratings.mean())
    )

    key_stats = zip(
        keys,
        design.sum(axis=0).astype(int).tolist(),
        exact_biases.tolist(),
        strict=True,
    )
    expected = [(*key, n, bias, ratings.mean() + bias) for key, n, bias in key_stats]
    assert_same_rows(
        fit_joint_effects(create_ratings_df(spark, rows)), expected, tolerance=2e-4
    )


def test_joint_fit_raises_when_not_converged(spark):
    with pytest.raises(VerificationError, match="settle"):
        fit_joint_effects(create_ratings_df(spark, TRAIN), max_steps=1)


def test_cold_start_model_learns_rare_genres(spark):
    movies = [(movie_id, "", f"genre {movie_id}") for movie_id in range(5000)]
    ratings_df = create_ratings_df(
        spark, [(1, movie_id, 1.0 + 4 * (movie_id % 2)) for movie_id in range(5000)]
    )
    examples_df = build_movie_examples(
        ratings_df, literal_table(spark, movies, SCHEMAS["movies"])
    ).checkpoint()
    rows = fit_cold_start(examples_df).transform(examples_df).collect()
    assert min((row.prediction - 3) * (row.mean_rating - 3) for row in rows) > 0.05


def test_cold_start_movies_are_predicted_from_genres_and_age(spark, tmp_path):
    profiles = [
        ("Old (1950)", "A", 4.5),
        ("New (2018)", "A", 3.5),
        ("New (2018)", "B|C", 1.5),
    ]
    movies = [(movie_id, *profiles[movie_id % 3][:2]) for movie_id in range(300)] + [
        (300, None, None)
    ]
    ratings = [
        (user_id, movie_id, profiles[movie_id % 3][2], 0)
        for movie_id in range(290)
        for user_id in range(8)
    ]
    data_dir = write_tables(tmp_path / "data", {"movies": movies, "ratings": ratings})
    rows = sorted(
        effects.cold_movie_model(spark, data_dir, str(tmp_path / "out")).collect()
    )

    held_out = [row for row in rows if row.held_out and row.n]
    assert 50 < len(held_out) < 100
    assert max(abs(row.prediction - row.mean_rating) for row in held_out) < 0.3
    assert len({row.prediction for row in rows[:300]}) == 3
    assert (rows[300].n, rows[300].mean_rating) == (0, None)
    assert np.isfinite(rows[300].prediction)

    new_movie_df = literal_table(spark, [(999, "Other (1950)", "A")], SCHEMAS["movies"])
    loaded_model = PipelineModel.load(str(tmp_path / "out" / "model"))
    scored_df = loaded_model.transform(
        build_movie_examples(create_ratings_df(spark, []), new_movie_df)
    )
    assert scored_df.first().prediction == rows[0].prediction
