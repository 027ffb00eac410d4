"""Penalty tuning, cross-validation, ablation and backtesting jobs for the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators.experiments import ablate, backtest_by_year, cross_validate
from ratinglab.operators.penalties import (
    NAMED_GRIDS,
    Grids,
    narrow_movie_penalty,
    stage_grids,
    tune_effects,
)
from ratinglab.plans.common import split_ratings
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import read_table, read_valid_ratings


def penalty_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grids: Grids = NAMED_GRIDS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Tune the four penalties sequentially and return the full error curve for each.

    Each tuned stage is refitted on the full train split. Writes the best values to `penalties`.
    """
    outputs = Outputs.of_job(spark, "penalty_curves", out_dir)
    splits = split_ratings(spark, data_dir, splits_dir, "tune")
    movies = read_table(spark, data_dir, "movies")
    curves = tune_effects(splits.fit, splits.tune, movies, stage_grids(grids)).curves
    outputs.write("penalties", curves.where("best").drop("best"))
    return curves


def penalty_curves_leak_free(
    spark: SparkSession,
    data_dir: str,
    *,
    grids: Grids = NAMED_GRIDS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Tune the four penalties without ever fitting on the tune split, to avoid data leakage."""
    splits = split_ratings(spark, data_dir, splits_dir, "tune")
    movies = read_table(spark, data_dir, "movies")
    return tune_effects(
        splits.fit, splits.tune, movies, stage_grids(grids), refit=False
    ).curves


def coarse_to_fine_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: float = 0.25,
    splits_dir: str | None = None,
) -> DataFrame:
    """Tune the movie penalty for a new dataset with a coarse-to-fine grid search."""
    splits = split_ratings(spark, data_dir, splits_dir, "tune")
    return narrow_movie_penalty(splits.fit, splits.tune, resolution=resolution)


def bias_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Cross-validate the additive model to measure how its error varies across folds."""
    movies = read_table(spark, data_dir, "movies")
    return cross_validate(
        read_valid_ratings(spark, data_dir, spread=True), movies, folds=folds
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Compute the test error for every subset of the four effects to measure their contribution."""
    splits = split_ratings(spark, data_dir, splits_dir)
    return ablate(splits.train, splits.test, read_table(spark, data_dir, "movies"))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year with movie and user effects fitted on prior years, as in production."""
    return backtest_by_year(read_valid_ratings(spark, data_dir))
