"""Matrix factorization: a rating is predicted by the dot product of a user and a movie vector.

The loss for each training row is its squared error, plus `reg_user` and `reg_movie` times the
squared L2 norms of its two vectors. Fitting minimizes the total loss by alternating least squares
with count-weighted regularization (Zhou, Wilkinson, Schreiber and Pan, 2008).

The loss may also include `l1_user` and `l1_movie` times the L1 norms of the vectors, which makes
them sparse. A side with an L1 penalty is solved by coordinate descent.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratinglab.functions.vectors import DEFAULT_RANK, dot, vector_validation_error
from ratinglab.kernels.least_squares import ModelParams
from ratinglab.operators.evaluation import accuracy
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.rating_blocks import RatingBlocks
from ratinglab.operators.sides import SIDES, union_sides
from ratinglab.runtime import literal_table, run_concurrently, verify
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import CheckpointManager, checkpoint, collect_and_release

SETTINGS_SCHEMA = (
    "n_factors INT, reg_user DOUBLE, reg_movie DOUBLE, iterations INT, seed INT,"
    " l1_user DOUBLE, l1_movie DOUBLE, learning_rate DOUBLE"
)
TUNING_ITERATIONS = 20
TUNING_SEED = 4

# New users have few ratings, so their blocks hold nearly one vector of doubles per matrix entry.
FOLD_IN_BLOCK_SHARE = 0.125

# Scoring with a large model shuffles a vector with every rating, so users are scored in batches.
SCORING_BATCHES = 4


@dataclass(frozen=True)
class FactorSettings:
    """Factor model hyperparameters. `learning_rate` is set only for gradient descent training."""

    n_factors: int = DEFAULT_RANK
    reg_user: float = 0.1
    reg_movie: float = 0.1
    iterations: int = 30
    seed: int = 5
    l1_user: float = 0.0
    l1_movie: float = 0.0
    learning_rate: float | None = None

    def __post_init__(self) -> None:
        if min(self.n_factors, self.reg_user, self.reg_movie, self.iterations) <= 0:
            raise ValueError(f"Size, penalties and iterations must be positive: {self}")
        if min(self.l1_user, self.l1_movie) < 0:
            raise ValueError(f"L1 penalties must not be negative: {self}")

    def at_rate(self, learning_rate: float | None) -> FactorSettings:
        """Return a copy that records the learning rate used in training."""
        return replace(self, learning_rate=learning_rate)

    @property
    def stretch(self) -> float:
        """Scale of the user vectors relative to `balanced`. Movie vectors use its reciprocal."""
        return (self.reg_movie / self.reg_user) ** 0.25

    @property
    def balanced(self) -> ModelParams:
        """Parameters of the equivalent model with a single L2 penalty.

        Scaling user vectors up and movie vectors down by the same factor preserves predictions,
        so the two penalties are equivalent to their geometric mean applied to both sides.
        """
        l1 = self.l1_user * self.stretch, self.l1_movie / self.stretch
        return ModelParams(
            self.n_factors, math.sqrt(self.reg_user * self.reg_movie), *l1
        )

    def save(self, outputs: Outputs, name: str = "settings") -> None:
        """Write the settings as a single-row table."""
        outputs.write(
            name, literal_table(outputs.spark, [astuple(self)], SETTINGS_SCHEMA)
        )

    @classmethod
    def load(cls, outputs: Outputs, name: str = "settings") -> FactorSettings:
        """Load settings written by `save`, using defaults for missing values."""
        stored = outputs.read(name, SETTINGS_SCHEMA).first().asDict()
        return cls(
            **{field: value for field, value in stored.items() if value is not None}
        )


DEFAULT_SETTINGS = FactorSettings()

# Default hyperparameter grid over rank, user penalty and movie penalty.
DEFAULT_SEARCH = tuple(
    FactorSettings(*values) for values in product((20, 25), (0.01, 0.1), (0.01, 0.1))
)


@dataclass(frozen=True)
class FactorModel:
    """Valid `factors` by `user_id` and by `movie_id`. A fitted model also has row counts `n`."""

    users: Dimension
    movies: Dimension
    settings: FactorSettings

    @classmethod
    def from_tables(
        cls,
        users: DataFrame,
        movies: DataFrame,
        settings: FactorSettings = DEFAULT_SETTINGS,
    ) -> FactorModel:
        """Build a model from two factor tables, treating ids with invalid vectors as unknown."""
        tasks = (
            partial(dimension, usable_vectors(table, settings.n_factors), f"{side}_id")
            for side, table in zip(SIDES, (users, movies), strict=True)
        )
        return cls(*run_concurrently(users.sparkSession, *tasks), settings)

    def predict(self, pairs: DataFrame, *extra_dimensions: Dimension) -> DataFrame:
        """Add `has_user`, `has_movie` and the unclipped `prediction`, null unless both are true.

        Any `extra_dimensions` are joined in the same lookup as the vectors.
        """
        joined = lookup(
            pairs,
            *extra_dimensions,
            self.users.select(F.col("factors").alias("_user_vector")),
            self.movies.select(F.col("factors").alias("_movie_vector")),
        )
        score_columns = {
            "has_user": F.expr("_user_vector IS NOT NULL"),
            "has_movie": F.expr("_movie_vector IS NOT NULL"),
            "prediction": dot("_user_vector", "_movie_vector", self.settings.n_factors),
        }
        return joined.withColumns(score_columns).drop("_user_vector", "_movie_vector")

    def predict_in_turns(
        self, pairs: DataFrame, *columns: str, stored: CheckpointManager | None = None
    ) -> DataFrame:
        """Run `predict` eagerly and checkpoint `columns` in `stored`, replacing its contents.

        A large model is scored in batches of users, so only one batch's vectors are shuffled at a
        time. `pairs` is read once per batch.
        """

        def predict_batch(batch: int) -> DataFrame:
            in_batch = F.expr(
                f"pmod(hash(bigint(user_id)), {SCORING_BATCHES}) = {batch}"
            )
            return replace(self, users=self.users.where(in_batch)).predict(
                pairs.where(in_batch)
            )

        is_small = self.users.is_small and self.movies.is_small
        batches = (
            [self.predict(pairs)]
            if is_small
            else map(predict_batch, range(SCORING_BATCHES))
        )
        return (stored or CheckpointManager()).replace(
            *(df.select(*columns) for df in batches)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `prediction` and a `status` that is `ok` or indicates which vectors are missing."""
        status = """CASE WHEN has_user AND has_movie THEN 'ok'
                         WHEN has_movie THEN 'no_user'
                         WHEN has_user THEN 'no_movie'
                         ELSE 'neither' END AS status"""
        return self.predict(requests).select(
            *requests.columns, F.expr(status), "prediction"
        )

    def save(self, outputs: Outputs) -> None:
        """Write both factor tables, then the settings, which act as the completion marker."""
        outputs.write_all(
            user_factors=self.users.frame, movie_factors=self.movies.frame
        )
        self.settings.save(outputs)

    @staticmethod
    def is_saved(outputs: Outputs) -> bool:
        """Return whether `outputs` contains a complete model."""
        return outputs.has("settings")

    @classmethod
    def load(cls, outputs: Outputs) -> FactorModel:
        """Load a model written by `save`."""
        tables = (outputs.read(f"{side}_factors") for side in SIDES)
        return cls.from_tables(*tables, FactorSettings.load(outputs))


@dataclass(frozen=True)
class FactorSearchResult:
    """The result of `tune_factors`: the best settings, per-fold RMSE and mean RMSE."""

    best: FactorSettings
    fold_scores: DataFrame
    scores: DataFrame

    def save(self, outputs: Outputs, settings_name: str) -> None:
        """Write both tables, then the best settings as `settings_name`, the completion marker."""
        outputs.write_all(fold_scores=self.fold_scores, scores=self.scores)
        self.best.save(outputs, settings_name)


def usable_vectors(df: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Return the rows whose `factors` are exactly `rank` finite numbers."""
    return df.where(vector_validation_error("factors", rank).isNull())


def find_invalid_vectors(
    users: DataFrame, movies: DataFrame, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return the `side`, `id` and `fault` of each invalid vector in the two factor tables."""
    vectors = union_sides(users, movies, "factors")
    validated = vectors.withColumn("fault", vector_validation_error("factors", rank))
    return validated.where("fault IS NOT NULL").drop("factors")


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Fit a vector for every user and movie in `ratings`. Rows are not deduplicated.

    Up to rounding, the model depends only on the rows and the settings, not on how the input or
    the computation is partitioned.
    """
    return fit_factor_models(ratings, [settings])[settings]


def fit_factor_models(
    ratings: DataFrame, param_grid: Sequence[FactorSettings]
) -> dict[FactorSettings, FactorModel]:
    """Fit a model per `param_grid` entry, sharing the block layout and, where useful, the stages.

    All entries must have the same iterations and seed.
    """
    schedules = {(settings.iterations, settings.seed) for settings in param_grid}
    if len(schedules) != 1:
        raise ValueError("Give one or more settings with the same iterations and seed")
    ((iterations, seed),) = schedules
    models, fitted = (
        list(dict.fromkeys(settings.balanced for settings in param_grid)),
        {},
    )
    for blocks in RatingBlocks(
        ratings, models, seed=seed, scoring=False, in_turns=True
    ).passes():
        user_messages = blocks.iterate(blocks.from_seed(), iterations - 1)
        movie_factors = blocks.factors_by_model(
            "movie", blocks.step("user", user_messages)
        )
        if blocks.stores_results:
            blocks.forget_messages("user")
        sides = [blocks.factors_by_model("user", user_messages), movie_factors]
        model_indices = {
            model: index for index, model in enumerate(blocks.solver.models)
        }
        batch = [
            settings for settings in param_grid if settings.balanced in model_indices
        ]
        if len(batch) > 1:
            sides = run_concurrently(
                ratings.sparkSession, *(partial(checkpoint, s) for s in sides)
            )
        tasks = (
            partial(_to_unbalanced_model, sides, model_indices[s.balanced], s)
            for s in batch
        )
        fitted |= zip(
            batch, run_concurrently(ratings.sparkSession, *tasks), strict=True
        )
    return {settings: fitted[settings] for settings in param_grid}


def tune_factors(
    ratings: DataFrame,
    param_grid: Sequence[FactorSettings] = DEFAULT_SEARCH,
    folds: int = 5,
    iterations: int = TUNING_ITERATIONS,
    seed: int = TUNING_SEED,
) -> FactorSearchResult:
    """Select the best settings in `param_grid` by cross-validation, preferring the first on ties.

    Each fold's blocks are built once. If the data would leave task slots idle, folds and settings
    are trained in the same stages. Settings with the same `balanced` model are fitted once.
    The result tables include the L1 columns only if some entry has an L1 penalty.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs two or more folds")
    spark = ratings.sparkSession
    models = list(dict.fromkeys(settings.balanced for settings in param_grid))
    errors = defaultdict(list)
    for blocks in RatingBlocks(ratings, models, folds, seed, in_turns=True).passes():
        movie_messages = blocks.step(
            "user", blocks.iterate(blocks.from_seed(), iterations - 1)
        )
        for row in sorted(
            collect_and_release(blocks.held_errors("movie", movie_messages))
        ):
            errors[blocks.solver.models[row.model]].append(row)
    verify(bool(errors), "No held-out rating has a user and a movie in the other folds")

    fold_rows, mean_rmse = [], {}
    for settings in param_grid:
        fold_errors = errors[settings.balanced]
        fold_rows += [
            (*_tuned_hyperparameters(settings), r.fold, r.n, r.rmse)
            for r in fold_errors
        ]
        mean_rmse[settings] = math.fsum(r.rmse for r in fold_errors) / len(fold_errors)
    best = min(mean_rmse, key=mean_rmse.get)
    score_rows = [
        (*_tuned_hyperparameters(s), rmse, s == best) for s, rmse in mean_rmse.items()
    ]
    param_ddl = "n_factors INT, reg_user DOUBLE, reg_movie DOUBLE, l1_user DOUBLE, l1_movie DOUBLE"
    tables = (
        literal_table(
            spark, fold_rows, f"{param_ddl}, fold INT, n BIGINT, rmse DOUBLE"
        ),
        literal_table(spark, score_rows, f"{param_ddl}, cv_rmse DOUBLE, best BOOLEAN"),
    )
    if any(settings.l1_user or settings.l1_movie for settings in param_grid):
        return FactorSearchResult(best, *tables)
    return FactorSearchResult(
        best, *(table.drop("l1_user", "l1_movie") for table in tables)
    )


def factor_accuracy(model: FactorModel, ratings: DataFrame) -> Row:
    """Compute the `accuracy` of `model` on `ratings`, which is read once per scoring batch."""
    if model.users.is_small and model.movies.is_small:
        return collect_and_release(accuracy(model.predict(ratings)))[0]

    checkpoints = CheckpointManager()
    scored = model.predict_in_turns(ratings, "rating", "prediction", stored=checkpoints)
    (metrics,) = collect_and_release(accuracy(scored))
    checkpoints.clear()
    return metrics


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Fit vectors for users missing from `model`, using their ratings of movies in the model.

    Returns `user_id`, `n`, `factors` and `fit_rmse`. The movie vectors are held fixed.
    """
    new_ratings = model.users.not_matching(model.movies.matching(ratings))
    user_params = ModelParams(model.settings.n_factors, model.settings.reg_user)
    blocks = RatingBlocks(
        new_ratings, [user_params], exact=True, block_share=FOLD_IN_BLOCK_SHARE
    )
    user_factors = blocks.factors(
        "user", blocks.from_vectors("movie", model.movies.frame)
    )
    return user_factors.selectExpr(
        "user_id", "n", "factors", "sqrt(squares / n) AS fit_rmse"
    )


def _tuned_hyperparameters(params: FactorSettings) -> tuple[float, ...]:
    return (
        params.n_factors,
        params.reg_user,
        params.reg_movie,
        params.l1_user,
        params.l1_movie,
    )


def _to_unbalanced_model(
    sides: Sequence[DataFrame], number: int, settings: FactorSettings
) -> FactorModel:
    """Build the model for `settings` by rescaling the balanced model at index `number`."""
    scales = settings.stretch, 1 / settings.stretch
    tables = (
        table.where(f"model = {number}").selectExpr(
            f"{side}_id",
            "n",
            f"transform(factors, x -> float(x * {scale!r}D)) AS factors",
        )
        for side, table, scale in zip(SIDES, sides, scales, strict=True)
    )
    return FactorModel.from_tables(*tables, settings.at_rate(None))
