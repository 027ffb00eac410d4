"""Movie and user effects fitted jointly, as the unique solution of one ridge regression.

Given the movie biases, each user's bias has a closed form. Substituting it leaves a linear system
in the movie biases alone, which preconditioned conjugate gradients solve in a few steps. Simply
alternating between the two sides can stall far from the minimum when one user and one movie share
many rows. The recurrences are those of Chronopoulos and Gear (1989), which need only one global
reduction per step.

Ratings stay partitioned into user blocks, so for each movie a step exchanges only one scalar in
each direction with every block that contains it.
"""

from __future__ import annotations

import logging
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.kernels.joint_sums import (
    ABSORBED_SUM_FIELDS,
    INITIAL_SUM_FIELDS,
    USER_SUM_FIELDS,
    absorbed_sums,
    first_sums,
    user_sums,
)
from ratinglab.operators.lookup import Dimension, dimension
from ratinglab.operators.sides import union_sides
from ratinglab.operators.staged_fit import MOVIE_STAGE, USER_STAGE
from ratinglab.operators.user_blocks import UserBlocks
from ratinglab.runtime import VerificationError
from ratinglab.sources.storage import checkpoint

logger = logging.getLogger(__name__)

# A sum over n rows can accumulate a floating-point error of about n times this value.
ROUNDING_ERROR_PER_ROW = 1e-13

# Solver state per movie, including the current bias, its residual, the last search direction and
# `image`, the product of the system matrix and that direction.
_STATE_COLUMNS = ("n", "diagonal", "bias", "residual", "direction", "image")


def fit_joint_effects(
    ratings: DataFrame,
    movie_penalty: float = MOVIE_STAGE.penalty,
    user_penalty: float = USER_STAGE.penalty,
    tolerance: float = 2e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Return one row per `side` and `id` with `n`, `bias` and `adjusted_mean` (mean plus bias).

    The system is diagonally dominant by the penalty, so the error in any bias is at most the
    largest residual divided by `movie_penalty`. The fit stops when that is within `tolerance`.
    """
    if min(movie_penalty, user_penalty) <= 0:
        raise ValueError("The minimum is unique only if both penalties are positive")
    n_rows, mean = ratings.agg(F.count("*"), F.avg("rating")).first()
    mu = F.lit(mean).cast("double")
    centered = F.coalesce(F.col("rating") - mu, F.lit(0.0)).alias("value")
    with closing(
        UserBlocks(ratings.select("movie_id", "user_id", centered), n_rows)
    ) as blocks:
        movies = _solve_movie_biases(
            blocks, movie_penalty, user_penalty, tolerance, max_steps
        ).frame
        offsets = movies.selectExpr("movie_id", "-bias AS shift")
        bias = (F.col("total") / (F.col("n") + user_penalty)).alias("bias")
        residual_totals = _user_totals(blocks, offsets, with_values=True)
        users = checkpoint(residual_totals.select("user_id", "n", bias))
    return union_sides(users, movies, "n", "bias").withColumn(
        "adjusted_mean", mu + F.col("bias")
    )


def _solve_movie_biases(
    blocks: UserBlocks,
    movie_penalty: float,
    user_penalty: float,
    tolerance: float,
    max_steps: int,
) -> Dimension:
    movies = _initial_state(blocks, movie_penalty, user_penalty)
    step_size = prev_gamma = None
    for step in range(max_steps):
        error_bound = _max_residual(movies) / movie_penalty
        logger.info(
            "After %d steps, the joint effects are within %.2g", step, error_bound
        )
        if error_bound <= tolerance:
            break
        state = _with_preconditioned_residual(
            blocks, movies, movie_penalty, user_penalty
        )
        gamma = state.measures["progress"]
        curvature = state.measures["curvature"]
        beta = 0.0
        if prev_gamma is not None:
            beta = gamma / prev_gamma
            curvature -= beta * gamma / step_size
        step_size, prev_gamma = gamma / curvature, gamma
        movies = _apply_solver_step(state, beta, step_size)
    else:
        raise VerificationError(
            f"The joint effects did not settle in {max_steps} steps"
        )
    return movies


def _user_totals(
    blocks: UserBlocks, *offsets: DataFrame, with_values: bool
) -> DataFrame:
    """Compute each user's row count `n` and `total` of row values, movie `offsets`, or both."""
    kernel = partial(user_sums, with_values=with_values)
    return blocks.totals(kernel, ["user_id"], USER_SUM_FIELDS, *offsets)


def _multi_block_user_totals(
    blocks: UserBlocks, *offsets: DataFrame, with_values: bool
) -> pa.Table:
    """Collect totals for the few users that span multiple blocks. No job runs if there are none."""
    return (
        _user_totals(blocks, *offsets, with_values=with_values)
        .where(blocks.is_spread)
        .toArrow()
    )


def _initial_state(
    blocks: UserBlocks, movie_penalty: float, user_penalty: float
) -> Dimension:
    multi_block_totals = _multi_block_user_totals(blocks, with_values=True)
    kernel = partial(first_sums, spread=multi_block_totals, penalty=user_penalty)
    sums = blocks.totals(kernel, ["movie_id"], INITIAL_SUM_FIELDS)
    state = sums.withColumn("diagonal", F.col("diagonal") + movie_penalty)
    zeros = dict.fromkeys(("bias", "direction", "image"), F.lit(0.0))
    return dimension(state.withColumns(zeros), "movie_id")


def _max_residual(movies: Dimension) -> float:
    excess_residual = F.abs("residual") - F.col("n") * ROUNDING_ERROR_PER_ROW
    return movies.frame.agg(F.max(excess_residual)).first()[0] or 0.0


def _with_preconditioned_residual(
    blocks: UserBlocks, movies: Dimension, movie_penalty: float, user_penalty: float
) -> Dimension:
    """Add `trial` (the preconditioned residual) and `trial_image` (system matrix times `trial`)."""
    preconditioned = F.expr("residual / diagonal").alias("trial")
    offsets = movies.frame.select("movie_id", preconditioned.alias("shift"))
    multi_block_totals = _multi_block_user_totals(blocks, offsets, with_values=False)
    kernel = partial(absorbed_sums, spread=multi_block_totals, penalty=user_penalty)
    partial_sums = blocks.apply(kernel, ["movie_id"], ABSORBED_SUM_FIELDS, offsets)
    # Merge the state with a union and aggregation. A join would square the optimizer's size
    # estimate at every step, until the number grew large enough to stall query planning.
    state = (
        partial_sums.unionByName(movies.frame, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in (*_STATE_COLUMNS, "absorbed")
            )
        )
        .select("*", preconditioned)
        .withColumn("trial_image", F.expr(f"(n + {movie_penalty}D) * trial - absorbed"))
    )
    gamma = F.expr("sum(residual * trial)")
    curvature = F.expr("sum(trial_image * trial)")
    return dimension(state, "movie_id", progress=gamma, curvature=curvature)


def _apply_solver_step(state: Dimension, beta: float, step_size: float) -> Dimension:
    direction = F.col("trial") + beta * F.col("direction")
    direction_matvec = F.col("trial_image") + beta * F.col("image")
    return state.select(
        "n",
        "diagonal",
        (F.col("bias") + step_size * direction).alias("bias"),
        (F.col("residual") - step_size * direction_matvec).alias("residual"),
        direction.alias("direction"),
        direction_matvec.alias("image"),
    )
