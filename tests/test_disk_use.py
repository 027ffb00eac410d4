"""Test that long-running jobs do not accumulate shuffle files and checkpoints."""

import time

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import lookup, rating_blocks
from ratinglab.operators.evaluation import accuracy
from ratinglab.operators.factorization import (
    FactorModel,
    FactorSettings,
    factor_accuracy,
    fit_factors,
    tune_factors,
)
from ratinglab.operators.own_tables import Effect, Roles, fit_table_model
from ratinglab.plans.effects import time_effect_model
from ratinglab.sources.storage import CheckpointManager, checkpoint
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.footprint import (
    list_checkpoint_dirs,
    list_shuffle_files,
    find_leftover_shuffle_files,
)
from tests.samples import generate_skewed_ratings_df

VECTOR_BYTES = 20 * 4


def test_checkpoint_removes_shuffle_files_and_keeps_source_usable(spark):
    counts_df = spark.range(1000).groupBy(F.col("id") % 7).count()
    files_before = list_shuffle_files(spark)
    checkpointed_df = checkpoint(counts_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert sorted(checkpointed_df.collect()) == sorted(counts_df.collect())


def test_checkpoint_preserves_shuffle_files_of_live_rdd(spark):
    files_before = list_shuffle_files(spark)
    pairs_rdd = spark.sparkContext.parallelize([(1, 2), (1, 3)], 2).reduceByKey(max)
    assert pairs_rdd.count() == 1
    rdd_files = list_shuffle_files(spark) - files_before
    assert checkpoint(pairs_rdd.toDF("key INT, value INT")).collect() == [(1, 3)]
    assert rdd_files and rdd_files <= list_shuffle_files(spark)


def test_checkpoint_manager_removes_only_its_own_files(spark):
    unmanaged_df = checkpoint(spark.range(3))
    manager = CheckpointManager()
    dirs_before = list_checkpoint_dirs(spark)
    df = unmanaged_df
    for _ in range(3):
        df = manager.replace(df.selectExpr("id + 1 AS id"))
        assert len(list_checkpoint_dirs(spark) - dirs_before) == 1
    assert sorted(df.collect()) == [(3,), (4,), (5,)]
    manager.clear()
    assert not list_checkpoint_dirs(spark) - dirs_before and unmanaged_df.count() == 3


def test_table_model_shuffles_rows_once_for_two_large_effects(spark, request, capsys):
    df = spark.range(5000).selectExpr(
        "id % 20 AS who", "id % 13 AS what", "id % 5 AS stars"
    )
    effects = [Effect("what", 2.0), Effect("who", 3.0)]
    model = fit_table_model(df, Roles("who", "what", "stars", None), effects)
    expected = model.predict(df).collect()
    request.getfixturevalue("large_data_paths")
    scored_df = model.predict(df)
    scored_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 3
    assert_same_rows(scored_df, expected)


def test_large_fit_shuffles_each_step_in_batches(spark, monkeypatch, shuffled_by):
    ratings_df = generate_skewed_ratings_df(spark, 3000, 600, 12)
    settings = FactorSettings(iterations=2)
    expected = fit_factors(ratings_df, settings)
    monkeypatch.setattr(rating_blocks, "BLOCK_NUMBERS", 4800 * settings.n_factors)
    monkeypatch.setattr(rating_blocks, "CHAINED_BYTES", 0)
    monkeypatch.setattr(rating_blocks, "task_slots", lambda _: 1)
    model, shuffle_sizes = shuffled_by(lambda: fit_factors(ratings_df, settings))
    assert max(shuffle_sizes) < ratings_df.count() * VECTOR_BYTES / 2
    assert_same_rows(model.users.frame, expected.users.frame, tolerance=1e-4)
    assert_same_rows(model.movies.frame, expected.movies.frame, tolerance=1e-4)


def test_hyperparameter_search_leaves_no_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(rating_blocks, "SHARED_PASS_WAVES", 0)
    ratings_df = generate_skewed_ratings_df(spark, 50, 20, 6)
    files_before = list_shuffle_files(spark)
    search = tune_factors(ratings_df, [FactorSettings(2)], folds=2, iterations=1)
    assert not find_leftover_shuffle_files(spark, files_before)
    assert search.fold_scores.count() == 2


def create_random_model(spark, n_users, n_movies):
    factors_expr = (
        "transform(sequence(1, 20), i -> float(hash(id, i) / 2e9)) AS factors"
    )
    users_df = spark.range(n_users).selectExpr("id AS user_id", "1L AS n", factors_expr)
    movies_df = spark.range(n_movies).selectExpr(
        "id AS movie_id", "1L AS n", factors_expr
    )
    return FactorModel.from_tables(users_df, movies_df)


def test_large_model_is_scored_in_batches(spark, request, monkeypatch, shuffled_by):
    ratings_df = generate_skewed_ratings_df(spark, 30_000, 30_000, 4)
    model = create_random_model(spark, 30_000, 30_000)
    monkeypatch.setattr(lookup, "task_slots", lambda _: 8)
    request.getfixturevalue("large_data_paths")
    expected, unbatched_sizes = shuffled_by(
        lambda: accuracy(model.predict(ratings_df)).first()
    )
    dirs_before = list_checkpoint_dirs(spark)
    score, batched_sizes = shuffled_by(lambda: factor_accuracy(model, ratings_df))
    assert_same_rows([score], [expected])
    assert (
        max(batched_sizes) < max(unbatched_sizes) / 2
        and not list_checkpoint_dirs(spark) - dirs_before
    )


def test_time_effect_model_joins_each_effect_once(spark, awkward_dir, capsys):
    month_effects_df = time_effect_model(spark, awkward_dir)
    month_effects_df.explain()
    assert capsys.readouterr().out.count("Join") == 4
    assert_matches_sql(month_effects_df, awkward_dir, "time_effect_model")
