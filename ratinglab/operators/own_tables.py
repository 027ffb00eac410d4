"""Holdout splits and additive models for tables with custom column names and effect columns.

Column names are treated literally, so they may contain dots, spaces or backticks, or match the
library's internal names. Columns get positional names internally, and the original names are
restored in the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS, RATING_COLUMNS
from ratinglab.functions.vectors import is_finite
from ratinglab.operators.evaluation import accuracy
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.sampling import DEFAULT_SAMPLE_FRACTION
from ratinglab.operators.splits import nested_splits
from ratinglab.runtime import literal_table, run_concurrently
from ratinglab.sources.outputs import Outputs

_SETTINGS_SCHEMA = (
    "roles STRUCT<user: STRING, movie: STRING, rating: STRING, time: STRING>,"
    " mu DOUBLE, n BIGINT, effects ARRAY<STRUCT<column: STRING, penalty: DOUBLE>>"
)


@dataclass(frozen=True)
class Roles:
    """The names of a table's user, movie, rating and optional timestamp columns."""

    user: str = "user_id"
    movie: str = "movie_id"
    rating: str = "rating"
    time: str | None = "ts"

    def ratings(self, df: DataFrame) -> DataFrame:
        """Convert `df` to the standard ratings schema: `user_id`, `movie_id`, `rating` and `ts`.

        Rows without a user, a movie or a finite rating are dropped. Ratings are not rescaled.
        """
        return _with_roles(df, self).select(*RATING_COLUMNS)


@dataclass(frozen=True)
class Effect:
    """A bias term for each value of `column`, including null, regularised by `penalty`."""

    column: str
    penalty: float = 0.0

    def __post_init__(self) -> None:
        if self.penalty < 0:
            raise ValueError(f"The penalty must not be negative: {self}")


class HoldoutSplit(NamedTuple):
    """Dev and validation sets with the same columns as the source table."""

    dev: DataFrame
    validation: DataFrame


@dataclass(frozen=True)
class TableModel:
    """The global mean `mu` of `n` training rows, plus a `key`, `n` and `bias` table per effect."""

    roles: Roles
    mu: float | None
    n: int
    effects: Sequence[tuple[Effect, Dimension]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped `prediction` column, which is null for rows with an unseen key.

        Also adds the absolute `error` if `df` has ratings. If either name collides with an existing
        column, underscores are appended to the new column's name.
        """
        keyed_biases = [
            (_positional_name(df, effect.column), biases)
            for effect, biases in self.effects
        ]
        scored_df = _with_prediction(_with_positional_names(df), self.mu, keyed_biases)
        output_columns = [*df.columns, _unique_column_name("prediction", df.columns)]
        if self.roles.rating in df.columns:
            rating = F.col(_positional_name(df, self.roles.rating)).try_cast("double")
            scored_df = scored_df.withColumn(
                "error", F.abs(rating - F.col("prediction"))
            )
            output_columns.append(_unique_column_name("error", output_columns))
        return scored_df.toDF(*output_columns)

    def save(self, outputs: Outputs) -> None:
        """Write the effect tables, then the settings, which serve as the completion marker."""
        tables = {
            f"effect_{i}": biases.frame for i, (_, biases) in enumerate(self.effects, 1)
        }
        outputs.write_all(**tables)
        settings = (
            asdict(self.roles),
            self.mu,
            self.n,
            [asdict(effect) for effect, _ in self.effects],
        )
        outputs.write(
            "settings", literal_table(outputs.spark, [settings], _SETTINGS_SCHEMA)
        )

    @classmethod
    def load(cls, outputs: Outputs) -> TableModel:
        """Load a model written by `save`."""
        settings = outputs.read("settings", _SETTINGS_SCHEMA).first()

        def read_effect(index: int, effect: Sequence) -> tuple[Effect, Dimension]:
            return Effect(*effect), _build_bias_dimension(
                outputs.read(f"effect_{index}")
            )

        readers = (
            partial(read_effect, *args) for args in enumerate(settings.effects, 1)
        )
        return cls(
            Roles(*settings.roles),
            settings.mu,
            settings.n,
            run_concurrently(outputs.spark, *readers),
        )


def hold_out(
    df: DataFrame, roles: Roles, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> HoldoutSplit:
    """Split the rows accepted by `roles.ratings` using the first level of `nested_splits`."""
    splits = nested_splits(_with_roles(df, roles), "validation", fraction)
    subsets = splits.dev, splits.validation
    return HoldoutSplit(
        *(subset.drop(*RATING_COLUMNS).toDF(*df.columns) for subset in subsets)
    )


def fit_table_model(
    df: DataFrame, roles: Roles, effects: Sequence[Effect]
) -> TableModel:
    """Fit the global mean, then each of `effects` in order on the remaining residuals.

    Each effect takes one aggregation with a map-side combine, after skew-aware lookups.
    Only rows accepted by `roles.ratings` are used.
    """
    keys = [_positional_name(df, effect.column) for effect in effects]
    train_df = _with_roles(df, roles).select(*PAIR_KEYS, "rating", *dict.fromkeys(keys))
    n, mu = train_df.agg(F.count("*"), F.avg("rating")).first()
    keyed_biases, fitted_effects = [], []
    for effect, key in zip(effects, keys, strict=True):
        bias = F.expr("sum(rating - prediction)") / (F.count("*") + effect.penalty)
        grouped = _with_prediction(train_df, mu, keyed_biases).groupBy(
            F.col(key).alias("key")
        )
        biases = _build_bias_dimension(
            grouped.agg(F.count("*").alias("n"), bias.alias("bias"))
        )
        keyed_biases.append((key, biases))
        fitted_effects.append((effect, biases))
    return TableModel(roles, mu, n, fitted_effects)


def validate_table_model(
    df: DataFrame, roles: Roles, effects: Sequence[Effect], outputs: Outputs
) -> DataFrame:
    """Hold out 20% of `df`, fit `effects` on the rest, and return the scored holdout set.

    Writes `dev` and `validation` with the original column names, the `model`, and the
    `predictions` and `score` computed from the reloaded model.
    """
    dev_df, validation_df = outputs.write_all(**hold_out(df, roles)._asdict())
    fit_table_model(dev_df, roles, effects).save(outputs.within("model"))
    model = TableModel.load(outputs.within("model"))
    scored_df = outputs.write("predictions", model.predict(validation_df))
    names = roles.rating, scored_df.columns[len(df.columns)]
    eval_df = _with_positional_names(scored_df).select(
        *(_positional_name(scored_df, name) for name in names)
    )
    numeric_df = eval_df.toDF("stars", "prediction").selectExpr(
        "double(stars) AS rating", "*"
    )
    outputs.write("score", accuracy(numeric_df))
    return scored_df


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def _positional_name(df: DataFrame, name: str) -> str:
    """Return the name that `_with_positional_names` assigns to column `name`."""
    if df.columns.count(name) != 1:
        raise ValueError(f"{name!r} must name exactly one of the columns {df.columns}")
    return f"column_{df.columns.index(name)}"


def _with_roles(df: DataFrame, roles: Roles) -> DataFrame:
    user, movie, rating, timestamp = (
        (
            F.lit(None).cast("bigint")
            if name is None
            else F.col(_positional_name(df, name))
        )
        for name in astuple(roles)
    )
    role_columns = zip(
        RATING_COLUMNS, (user, movie, rating.try_cast("double"), timestamp), strict=True
    )
    ratings_df = _with_positional_names(df).withColumns(dict(role_columns))
    return ratings_df.dropna(subset=PAIR_KEYS).where(is_finite(F.col("rating")))


def _build_bias_dimension(df: DataFrame) -> Dimension:
    return dimension(df, "key", null_is_key=True)


def _with_prediction(
    df: DataFrame, mu: float | None, effects: Sequence[tuple[str, Dimension]]
) -> DataFrame:
    """Add `prediction`. Biases are looked up together so that sampling does not recompute joins."""
    bias_tables = {
        f"bias_{index}": biases.select("bias").renamed(key=key, bias=f"bias_{index}")
        for index, (key, biases) in enumerate(effects)
    }
    prediction = sum(map(F.col, bias_tables), F.lit(mu).cast("double"))
    return (
        lookup(df, *bias_tables.values())
        .withColumn("prediction", prediction)
        .drop(*bias_tables)
    )


def _unique_column_name(name: str, existing: Sequence[str]) -> str:
    return (
        _unique_column_name(f"{name}_", existing)
        if name in map(str.lower, existing)
        else name
    )
