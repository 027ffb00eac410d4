"""Fit bias effects sequentially, each on the residuals of the previous stages.

    bias(key) = sum of the key's residuals / (the key's row count + penalty)

The fit stores one row per movie with the count, sum and sum of squares of its ratings. An effect
keyed by a movie attribute (id, genres or age) is fitted and scored from that table alone. Only the
user effect rescans the ratings: once to fit it, and once to subtract it from the moments, which
are then aggregated to the grain that later stages need. Large inputs are partitioned into user
blocks so that both passes share one shuffle.

Multiple model variants, such as cross-validation folds, share the same passes: the aggregate
tables have one row per variant, and ratings are expanded per variant only by the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.kernels.residual_sums import MOMENT_FIELDS, residual_sums
from ratinglab.operators.features import join_movies_to_aggregates
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.totals import MOVIE_PENALTY
from ratinglab.operators.user_blocks import UserBlocks
from ratinglab.runtime import literal_array

# Up to this row count, joining the ratings twice is faster than partitioning them into blocks.
FEW_ROWS = 4_000_000

# Approximate fraction of a block's memory used by each extra variant's lookup rows and aggregates.
VARIANT_OVERHEAD_RATIO = 0.2


@dataclass(frozen=True)
class Stage:
    """A single bias effect, where `key` is `user_id`, `movie_id` or a movie feature."""

    name: str
    key: str
    penalty: float


MOVIE_STAGE = Stage("movie", "movie_id", MOVIE_PENALTY)
USER_STAGE = Stage("user", "user_id", 5.5)
GENRE_STAGE = Stage("genre", "genre_key", 1200.0)
AGE_STAGE = Stage("age", "age", 40.0)
STAGES = (MOVIE_STAGE, USER_STAGE, GENRE_STAGE, AGE_STAGE)

_VARIANT_MOVIE_KEYS = ["variant", "movie_id"]

# Aggregates of `value` over the training rows and over the holdout rows.
_MOMENT_EXPRS = {
    "n": "count_if(NOT held)",
    "total": "sum(if(held, 0, value))",
    "held_n": "count_if(held)",
    "held_total": "sum(if(held, value, 0))",
    "held_squares": "sum(if(held, value * value, 0))",
}

# The same aggregates, merged from the partial count, sum and sum of squares of each `part`.
_PARTIAL_MOMENT_MERGE_EXPRS = {
    "n": "sum(if(held, 0, part_n))",
    "total": "sum(if(held, 0, part_total))",
    "held_n": "sum(if(held, part_n, 0))",
    "held_total": "sum(if(held, part_total, 0))",
    "held_squares": "sum(if(held, part_squares, 0))",
}


def feature_keys(stages: Sequence[Stage]) -> list[str]:
    """Validate `stages` and return the keys that come from the movie catalogue."""
    if not stages or len({stage.key for stage in stages}) < len(stages):
        raise ValueError("A model needs one or more stages, each with a key of its own")
    return [
        stage.key
        for stage in stages
        if stage.key not in (MOVIE_STAGE.key, USER_STAGE.key)
    ]


def moments_by(
    df: DataFrame, keys: Sequence[str], value_expr: str, held: Column, **extra_aggs: str
) -> DataFrame:
    """Compute the training (`n`, `total`) and holdout (`held_*`) moments of `value_expr` by key."""
    return (
        df.withColumns({"held": held, "value": F.expr(value_expr)})
        .where("held IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (_MOMENT_EXPRS | extra_aggs).items()
            )
        )
    )


def training_bias(penalty: Column | float) -> Column:
    """Return a key's regularized bias from its residual moments, or 0 without training rows."""
    return F.coalesce(F.try_divide("total", F.col("n") + penalty), F.lit(0.0))


def holdout_squares_after_shift(shift: Column | float) -> Column:
    """Return the holdout sum of squares after subtracting `shift` from every value."""
    return F.col("held_squares") - shift * (
        2 * F.col("held_total") - shift * F.col("held_n")
    )


def holdout_rmse(shift: Column | float = 0.0) -> Column:
    """Aggregate moments into the holdout RMSE, which is null if there are no holdout rows."""
    sum_of_squares = F.greatest(F.sum(holdout_squares_after_shift(shift)), F.lit(0.0))
    return F.sqrt(F.try_divide(sum_of_squares, F.sum("held_n")))


@dataclass(frozen=True)
class StagedFit:
    """The intermediate state of a staged fit.

    `movies` holds, per variant and movie, the residual moments and `level`: the global mean plus
    the movie-level biases. `means` holds each variant's mean, and `sizes` the row count it was
    computed from. `pending` lists the keys of `movies` that have not been fitted yet; the user
    stage rolls `movies` up to those keys.

    Use as a context manager. On exit, `blocks` is released and the fit's tables remain available.
    """

    ratings: DataFrame
    blocks: UserBlocks | None
    held: Column
    movies: Dimension
    pending: tuple[str, ...]
    means: dict[int, float | None]
    sizes: dict[int, int]

    @classmethod
    def start(
        cls,
        ratings: DataFrame,
        part: Column,
        catalogue: DataFrame | None = None,
        features: Sequence[str] = (),
        variants: Sequence[int] = (0,),
        pool_mean: bool = False,
        held: str = "part",
    ) -> StagedFit:
        """Initialize a model that predicts the training mean; `pool_mean` includes holdout rows.

        `part` assigns each rating to one of a few subsets, and `held` is a SQL expression over
        `part` and `variant`. It is false for a subset the variant trains on, true for one it is
        evaluated on, and null for one it ignores.
        """
        id_cols = [
            key for key in (MOVIE_STAGE.key, USER_STAGE.key) if key in ratings.columns
        ]
        ratings = ratings.select(*id_cols, "rating", part.alias("part"))
        variant_ids = literal_array(variants, "INT")
        moments_df = _movie_moments(ratings, F.expr(held), variants)
        if features:
            if catalogue is None:
                raise ValueError(
                    f"Effects on {list(features)} need the movie catalogue"
                )
            moments_df = join_movies_to_aggregates(moments_df, catalogue, *features)

        def sum_for_variant(moment: str, variant: int) -> Column:
            value_expr = f"{moment} + held_{moment}" if pool_mean else moment
            return F.expr(f"coalesce(sum(if(variant = {variant}, {value_expr}, 0)), 0)")

        measure_keys = product(("n", "total"), variants)
        measures = {
            f"{moment} {variant}": sum_for_variant(moment, variant)
            for moment, variant in measure_keys
        }
        row_counts = (
            F.expr(f"sum(if(variant = {variant}, n + held_n, 0))")
            for variant in variants
        )
        measures["ratings"] = F.array_max(F.array(F.lit(0), *row_counts))
        movie_dim = dimension(moments_df, "movie_id", **measures)
        sizes = {variant: movie_dim.measures[f"n {variant}"] for variant in variants}
        totals = {
            variant: movie_dim.measures[f"total {variant}"] for variant in variants
        }
        means = {
            variant: totals[variant] / n if n else None for variant, n in sizes.items()
        }
        mean_by_variant = F.map_from_arrays(
            variant_ids, literal_array(means.values(), "DOUBLE")
        )
        blocks = _user_blocks(ratings, movie_dim.measures["ratings"], len(variants))
        movie_dim, pending = movie_dim.with_column("level", F.lit(0.0)), (
            MOVIE_STAGE.key,
            *features,
        )
        fit = cls(ratings, blocks, F.expr(held), movie_dim, pending, means, sizes)
        return fit._raised(fit.movies.frame, mean_by_variant[F.col("variant")])

    def __enter__(self) -> StagedFit:
        return self

    def __exit__(self, *_: object) -> None:
        if self.blocks is not None:
            self.blocks.close()

    def residuals(self, key: str) -> Dimension:
        """Return the current residual moments, grouped by variant and `key`."""
        if key == MOVIE_STAGE.key:
            return self.movies
        if key == USER_STAGE.key:
            return dimension(self._from_ratings([key]), key)
        moments_df = _sum_moments(self.movies.frame, "variant", key)
        return dimension(moments_df, key, null_is_key=True)

    def plus(self, residuals: Dimension, bias: Column) -> StagedFit:
        """Add an effect by evaluating `bias` on the moments returned by `residuals()`."""
        (key,) = residuals.keys
        fit = replace(self, pending=tuple(name for name in self.pending if name != key))
        if key == MOVIE_STAGE.key:
            return fit._raised(self.movies.frame, bias)
        if key == USER_STAGE.key:
            return self._plus_user_effect(residuals, bias)
        bias_dim = residuals.select("variant", bias.alias("bias")).keyed_by(
            key, "variant"
        )
        return fit._raised(lookup(self.movies.frame, bias_dim), F.col("bias"))

    def plus_stage(self, stage: Stage) -> StagedFit:
        """Fit `stage` on the training rows and add it to the model."""
        return self.plus(self.residuals(stage.key), training_bias(stage.penalty))

    def beside(self, other: StagedFit, renumber_by: int) -> StagedFit:
        """Union this fit with a branch of it, offsetting the branch's variants by `renumber_by`."""
        renumbered_df = other.movies.frame.withColumn(
            "variant", F.col("variant") + renumber_by
        )
        combined_df = self.movies.frame.unionByName(
            renumbered_df, allowMissingColumns=True
        )
        return replace(
            other,
            movies=dimension(combined_df, "movie_id"),
            means=self.means
            | {variant + renumber_by: mu for variant, mu in other.means.items()},
            sizes=self.sizes
            | {variant + renumber_by: n for variant, n in other.sizes.items()},
        )

    def scores(self) -> DataFrame:
        """Return `n_train` and the holdout metrics `n`, `n_cold` and `rmse` for each variant.

        A row is cold-start if its movie or, after the user stage, its user has no training rows.
        """
        return self.movies.frame.groupBy("variant").agg(
            F.sum("n").alias("n_train"),
            F.sum("held_n").alias("n"),
            F.expr("sum(if(n = 0, held_n, held_cold))").alias("n_cold"),
            holdout_rmse().alias("rmse"),
        )

    def _raised(self, moments_df: DataFrame, bias: Column) -> StagedFit:
        return replace(
            self,
            movies=replace(self.movies, frame=_apply_bias_to_level(moments_df, bias)),
        )

    def _plus_user_effect(self, residuals: Dimension, bias: Column) -> StagedFit:
        if self.pending:
            user_dim = residuals.select(
                "variant", bias.alias("bias"), F.expr("n = 0 AS new_user")
            )
            updated_df = self._from_ratings(
                self.pending, user_dim.keyed_by(USER_STAGE.key, "variant")
            )
        else:
            # Only scoring remains, and the per-user moments are sufficient for that.
            cold_count = F.expr("if(n = 0, held_n, held_cold)")
            non_null_users_df = residuals.frame.where("user_id IS NOT NULL")
            moments_df = non_null_users_df.withColumns(
                {"level": F.lit(0.0), "held_cold": cold_count}
            )
            updated_df = _sum_moments(_apply_bias_to_level(moments_df, bias), "variant")
        return replace(
            self,
            movies=dimension(updated_df.withColumn("level", F.lit(0.0)), "movie_id"),
        )

    def _from_ratings(
        self, keys: Sequence[str], user_dim: Dimension | None = None
    ) -> DataFrame:
        """Compute the moments of rating minus level and user bias, by variant and `keys`."""
        group_cols = ["variant", *keys]
        features = [key for key in keys if key not in PAIR_KEYS]
        movie_dim = self.movies.select(
            "variant", "level", F.expr("n = 0 AS new_movie"), *features
        )
        if self.blocks is not None:
            variant = F.explode(literal_array(self.means, "INT"))
            part_variants_df = self.blocks.distinct("part").withColumn(
                "variant", variant
            )
            holdout_flags = part_variants_df.withColumn("held", self.held).toArrow()
            lookup_dfs = [dim.frame for dim in (movie_dim, user_dim) if dim is not None]
            kernel = partial(residual_sums, roles=holdout_flags, keys=keys)
            return self.blocks.totals(kernel, group_cols, MOMENT_FIELDS, *lookup_dfs)
        joined_df = lookup(self.ratings, movie_dim, how="inner")
        if user_dim is None:
            joined_df = joined_df.withColumns(
                {"bias": F.lit(0.0), "new_user": F.lit(False)}
            )
        else:
            joined_df = lookup(joined_df, user_dim, how="inner")
        cold_count = "count_if(held AND (new_movie OR new_user))"
        return moments_by(
            joined_df,
            group_cols,
            "rating - level - bias",
            self.held,
            held_cold=cold_count,
        )


def _movie_moments(
    ratings: DataFrame, held: Column, variants: Sequence[int]
) -> DataFrame:
    """Compute moments per variant and movie, pre-aggregating by `part` for multiple variants."""
    if len(variants) == 1:
        variant_df = ratings.withColumn("variant", F.lit(variants[0]))
        return moments_by(
            variant_df, _VARIANT_MOVIE_KEYS, "rating", held, held_cold="0L"
        )
    partial_aggs = (
        "count(*) AS part_n",
        "sum(rating) AS part_total",
        "sum(rating * rating) AS part_squares",
    )
    return (
        ratings.groupBy("movie_id", "part")
        .agg(*map(F.expr, partial_aggs))
        .repartition("movie_id")
        .withColumn("variant", F.explode(literal_array(variants, "INT")))
        .withColumn("held", held)
        .where("held IS NOT NULL")
        .groupBy(*_VARIANT_MOVIE_KEYS)
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in _PARTIAL_MOMENT_MERGE_EXPRS.items()
            )
        )
        .withColumn("held_cold", F.expr("0L"))
    )


def _user_blocks(ratings: DataFrame, n_rows: int, n_variants: int) -> UserBlocks | None:
    if n_rows <= FEW_ROWS:
        return None
    cast_df = ratings.withColumn("rating", F.col("rating").cast("double"))
    return UserBlocks(
        cast_df, n_rows, block_share=1 / (1 + VARIANT_OVERHEAD_RATIO * (n_variants - 1))
    )


def _sum_moments(moments_df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in (*_MOMENT_EXPRS, "held_cold"))
    return moments_df.groupBy(*keys).agg(*sum_exprs)


def _apply_bias_to_level(moments_df: DataFrame, bias: Column) -> DataFrame:
    """Add `bias` to each row's `level` and update its moments to match the reduced residuals."""
    updated_cols = {
        "level": F.expr("level + bias"),
        "total": F.expr("total - n * bias"),
        "held_total": F.expr("held_total - held_n * bias"),
        "held_squares": holdout_squares_after_shift(F.col("bias")),
    }
    return moments_df.withColumn("bias", bias).withColumns(updated_cols).drop("bias")
