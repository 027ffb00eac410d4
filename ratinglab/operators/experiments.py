"""Experiments that fit many variants of the additive model in shared passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS, pair_fold
from ratinglab.functions.utc import utc_year
from ratinglab.operators.penalties import labelled_holdout
from ratinglab.operators.staged_fit import (
    MOVIE_STAGE,
    STAGES,
    USER_STAGE,
    Stage,
    StagedFit,
    feature_keys,
)
from ratinglab.runtime import literal_array

FOLD_SEED = 4


def cross_validate(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    stages: Sequence[Stage] = STAGES,
    folds: int = 5,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return `n`, `n_cold` and `rmse` for each `fold`."""
    fold = pair_fold(folds, seed)
    features = feature_keys(stages)
    fold_ids = range(1, folds + 1)
    holdout_sql = "part = variant"
    with StagedFit.start(
        ratings, fold, catalogue, features, fold_ids, held=holdout_sql
    ) as initial_fit:
        scores = reduce(StagedFit.plus_stage, stages, initial_fit).scores()
    return (
        scores.where("n > 0")
        .selectExpr("variant AS fold", "n", "n_cold", "rmse")
        .sort("fold")
    )


def backtest_by_year(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    stages: Sequence[Stage] = (MOVIE_STAGE, USER_STAGE),
) -> DataFrame:
    """Score each UTC `year` except the first with a model fitted on all earlier years.

    `baseline_rmse` is the error of predicting the earlier years' mean. Undated rows are excluded.
    """
    rows = ratings.select(*PAIR_KEYS, "rating", utc_year().alias("year")).where(
        "year IS NOT NULL"
    )
    years = sorted(row.year for row in rows.select("year").distinct().collect())
    holdout_sql = "CASE WHEN part <= variant THEN part = variant END"
    features = feature_keys(stages)
    with StagedFit.start(
        rows, F.col("year"), catalogue, features, years[1:], held=holdout_sql
    ) as initial_fit:
        baseline = initial_fit.scores().select(
            "variant", F.col("rmse").alias("baseline_rmse")
        )
        scores = reduce(StagedFit.plus_stage, stages, initial_fit).scores()
    return (
        scores.join(baseline, "variant")
        .withColumnRenamed("variant", "year")
        .sort("year")
    )


def ablate(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None = None,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Compute the test RMSE for every subset of `stages`, each fitted without the other stages.

    Each stage doubles the number of variants, so subsets with a common prefix share its computation.
    """
    rows = labelled_holdout(train, test)
    subsets: list[list[str]] = [[]]
    with StagedFit.start(
        rows, F.col("is_held"), catalogue, feature_keys(stages)
    ) as fit:
        for stage in stages:
            fit = fit.beside(fit.plus_stage(stage), renumber_by=len(subsets))
            subsets += [[*subset, stage.name] for subset in subsets]
    subset_names = literal_array(
        ("+".join(subset) or "none" for subset in subsets), "STRING"
    )
    return fit.scores().select(
        subset_names[F.col("variant")].alias("stages"), "n", "rmse"
    )
