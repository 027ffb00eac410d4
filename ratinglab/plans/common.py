"""Shared job setup, and the options that let one job reuse another's output.

`splits_dir` points to the `splits` written by `nested_splits`, which are read instead of recomputed.
`model_dir` points to a saved `model`, or to the `models` of `retrain_and_promote` to use the live
version. That model replaces the imported factor tables. `tuning_dir` points to the output of
`mf_tune` or `mf_sparse_factors`, whose best result overrides the rank and penalties in `settings`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators.additive import AdditiveModel, fit_effects
from ratinglab.operators.factorization import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
)
from ratinglab.operators.releases import ModelStore
from ratinglab.operators.splits import Splits, nested_splits
from ratinglab.sources.outputs import SUCCESS_MARKER, Outputs
from ratinglab.sources.storage import join_path, exists
from ratinglab.sources.tables import SCHEMAS, read_table, read_valid_ratings

BEST_SETTINGS = "best_settings"


@dataclass(frozen=True)
class AdditiveTrial:
    """An additive model fitted on the train split only. `score` adds predictions to a DataFrame."""

    splits: Splits
    model: AdditiveModel
    score: Callable[[DataFrame], DataFrame]

    @property
    def scored_train(self) -> DataFrame:
        """The train rows with their predictions."""
        return self.score(self.splits.train)

    @property
    def scored_test(self) -> DataFrame:
        """The test rows with their predictions."""
        return self.score(self.splits.test)


class FactorTables(NamedTuple):
    """Unvalidated user and movie vectors, with the settings that define their expected length."""

    users: DataFrame
    movies: DataFrame
    settings: FactorSettings


def split_ratings(
    spark: SparkSession, data_dir: str, splits_dir: str | None, until: str = "test"
) -> Splits:
    """Load the splits from `splits_dir` if given, or split the valid ratings down to `until`."""
    if splits_dir is None:
        return nested_splits(read_valid_ratings(spark, data_dir, spread=True), until)
    if not exists(spark, join_path(splits_dir, SUCCESS_MARKER)):
        raise FileNotFoundError(f"{splits_dir} holds no finished splits")
    parent_splits = {"validation": [], "test": ["dev"], "tune": ["dev", "train"]}[until]
    if any(
        exists(spark, join_path(splits_dir, f"split={name}")) for name in parent_splits
    ):
        raise ValueError(f"The splits in {splits_dir} stop short of {until}")
    schema = f"{SCHEMAS['ratings']}, split STRING"
    return Splits(spark.read.schema(schema).parquet(str(splits_dir)))


def fit_additive_trial(
    spark: SparkSession, data_dir: str, splits_dir: str | None
) -> AdditiveTrial:
    """Split the stored ratings and fit the additive model on the train split."""
    splits = split_ratings(spark, data_dir, splits_dir)
    movies = read_table(spark, data_dir, "movies")
    model = fit_effects(splits.train, movies)
    return AdditiveTrial(splits, model, model.scorer(movies))


def load_movie_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, FactorSettings]:
    """Load movie vectors and settings from `model_dir`, defaulting to the imported factors."""
    if model_dir is None:
        return read_table(spark, data_dir, "movie_factors"), DEFAULT_SETTINGS
    outputs = _resolve_model_outputs(spark, model_dir)
    return outputs.read("movie_factors"), FactorSettings.load(outputs)


def load_factor_tables(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FactorTables:
    """Load both user and movie vectors, resolving the source as `load_movie_vectors` does."""
    if model_dir is None:
        users = read_table(spark, data_dir, "user_factors")
        return FactorTables(users, *load_movie_vectors(spark, data_dir, None))
    outputs = _resolve_model_outputs(spark, model_dir)
    return FactorTables(
        outputs.read("user_factors"),
        *load_movie_vectors(spark, data_dir, outputs.folder),
    )


def load_stored_factor_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FactorModel:
    """Build a model from `load_factor_tables`, dropping invalid vectors."""
    return FactorModel.from_tables(*load_factor_tables(spark, data_dir, model_dir))


def load_tuned_settings(
    spark: SparkSession, settings: FactorSettings, tuning_dir: str | None
) -> FactorSettings:
    """Return `settings` with the best rank and penalties from `tuning_dir`, if given."""
    if tuning_dir is None:
        return settings
    best = FactorSettings.load(Outputs(spark, tuning_dir), BEST_SETTINGS)
    return replace(best, iterations=settings.iterations, seed=settings.seed)


def _resolve_model_outputs(spark: SparkSession, model_dir: str) -> Outputs:
    root = Outputs(spark, model_dir)
    live_version = ModelStore(root).live()
    return root if live_version is None else ModelStore(root).version(live_version)
