"""Additive model: the global mean plus one regularised bias per stage, without clipping."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.features import join_movies, with_movie_features
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.staged_fit import (
    MOVIE_STAGE,
    STAGES,
    USER_STAGE,
    Stage,
    StagedFit,
    feature_keys,
    training_bias,
)
from ratinglab.runtime import literal_table, run_concurrently
from ratinglab.sources.outputs import Outputs

_SETTINGS_SCHEMA = "mu DOUBLE, n BIGINT, stages ARRAY<STRUCT<name: STRING, key: STRING, penalty: DOUBLE>>"


@dataclass(frozen=True)
class AdditiveModel:
    """The mean `mu` of `n` training rows, and for each stage a table of key, `n` and `bias`."""

    mu: float | None
    n: int
    effects: dict[Stage, Dimension]

    @property
    def stages(self) -> list[Stage]:
        """The stages in the order in which they were fitted."""
        return list(self.effects)

    def predict(
        self, pairs: DataFrame, catalogue: DataFrame | None = None
    ) -> DataFrame:
        """Score rows that have `user_id` and `movie_id`.

        Adds `<stage>_bias` and `<stage>_n`, null for keys unseen in training; `n_missing`, the
        number of such stages; `prediction`, in which a missing bias counts as 0; and the movie
        features that the model uses.
        """
        return self.scorer(catalogue)(pairs)

    def scorer(
        self,
        catalogue: DataFrame | None = None,
        cache_table: Callable[[Dimension], Dimension] = lambda table: table,
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a scoring function equivalent to `predict` that can be reused across batches.

        `cache_table` is applied to the movie and user lookup tables so callers can cache them.
        """
        tables = {
            stage.key: effect.select(
                F.col("bias").alias(f"{stage.name}_bias"),
                F.col("n").alias(f"{stage.name}_n"),
            )
            for stage, effect in self.effects.items()
        }
        features = feature_keys(self.stages)
        if features:
            if catalogue is None:
                raise ValueError(f"Effects on {features} need the movie catalogue")
            # Combine movie biases and features into one table so the input needs only one movie join.
            movies = with_movie_features(catalogue).select("movie_id", *features)
            if MOVIE_STAGE.key in tables:
                movies = movies.join(tables[MOVIE_STAGE.key].frame, "movie_id", "full")
            tables[MOVIE_STAGE.key] = dimension(movies, "movie_id")

        bias_columns = [f"{stage.name}_bias" for stage in self.stages]
        bias_sum_sql = " + ".join(
            ["0D", *(f"coalesce({bias}, 0D)" for bias in bias_columns)]
        )
        n_missing_sql = " + ".join(
            ["0", *(f"int({bias} IS NULL)" for bias in bias_columns)]
        )
        prediction = F.lit(self.mu).cast("double") + F.expr(bias_sum_sql)
        id_tables = [
            cache_table(tables[key])
            for key in (MOVIE_STAGE.key, USER_STAGE.key)
            if key in tables
        ]
        added_columns = [
            name
            for table in id_tables
            for name in table.frame.columns
            if name not in table.keys
        ]

        def score(pairs: DataFrame) -> DataFrame:
            # Join the narrower user table first, as its columns are shuffled for the second join.
            enriched = join_movies(pairs, *reversed(id_tables)).select(
                pairs["*"], *added_columns
            )
            rows = lookup(enriched, *(tables[key] for key in features))
            return rows.withColumns(
                {"n_missing": F.expr(n_missing_sql), "prediction": prediction}
            )

        return score

    def only(self, stages: Sequence[Stage]) -> AdditiveModel:
        """Return a copy with the same mean and only the effects of `stages`, without refitting."""
        return replace(self, effects={stage: self.effects[stage] for stage in stages})

    def to_table(self) -> DataFrame:
        """Return the model as rows of `stage`, `key_value`, `n` and `bias`; stage `mean` holds mu."""
        table = literal_table(
            self.effects[self.stages[0]].frame.sparkSession,
            [("mean", None, self.n, self.mu)],
            "stage STRING, key_value STRING, n BIGINT, bias DOUBLE",
        )
        for stage, effect in self.effects.items():
            key_value = F.col(stage.key).cast("string")
            table = table.union(
                effect.frame.select(F.lit(stage.name), key_value, "n", "bias")
            )
        return table

    def save(self, outputs: Outputs) -> None:
        """Write the effect tables, then the settings, which act as the completion marker."""
        outputs.write_all(
            **{
                f"{stage.name}_effect": effect.frame
                for stage, effect in self.effects.items()
            }
        )
        settings = (self.mu, self.n, [vars(stage) for stage in self.stages])
        outputs.write(
            "settings", literal_table(outputs.spark, [settings], _SETTINGS_SCHEMA)
        )

    @staticmethod
    def is_saved(outputs: Outputs) -> bool:
        """Return whether `outputs` contains a fully saved model."""
        return outputs.has("settings")

    @classmethod
    def load(cls, outputs: Outputs) -> AdditiveModel:
        """Load a model written by `save`."""
        (settings,) = outputs.read("settings", _SETTINGS_SCHEMA).collect()
        stages = [Stage(*stage) for stage in settings.stages]

        def read_effect(stage: Stage) -> Dimension:
            table = outputs.read(f"{stage.name}_effect")
            return dimension(
                table, stage.key, null_is_key=stage.key in feature_keys(stages)
            )

        effects = run_concurrently(
            outputs.spark, *(partial(read_effect, stage) for stage in stages)
        )
        return cls(settings.mu, settings.n, dict(zip(stages, effects, strict=True)))


def fit_effects(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    stages: Sequence[Stage] = STAGES,
) -> AdditiveModel:
    """Fit `stages` in order. Each is fitted once and then frozen, so the order matters."""
    effects = {}
    with StagedFit.start(ratings, F.lit(False), catalogue, feature_keys(stages)) as fit:
        for stage in stages:
            residuals, bias = fit.residuals(stage.key), training_bias(stage.penalty)
            effects[stage] = residuals.select("n", bias.alias("bias"))
            if stage is not stages[-1]:
                fit = fit.plus(residuals, bias)
    return AdditiveModel(fit.means[0], fit.sizes[0], effects)


def fit_movie_means(ratings: DataFrame) -> AdditiveModel:
    """Fit the baseline: an unregularised movie effect, which predicts each movie's mean rating."""
    return fit_effects(ratings, stages=[replace(MOVIE_STAGE, penalty=0.0)])
