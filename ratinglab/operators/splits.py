"""Stratified holdout splits that contain no cold-start users or movies.

Rows are sampled in order of the MD5 hash of their user and movie, so other tools can reproduce
the splits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS, pair_digest
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.operators.sampling import (
    DEFAULT_SAMPLE_FRACTION,
    SamplePlan,
    advance_to_next_sample,
    plan_sample,
    prepare_sampling,
)
from ratinglab.runtime import run_concurrently
from ratinglab.sources.storage import scratch_table

# Up to this row count, rewriting all rows is faster than compiling a filter to skip some of them.
FEW_ROWS = 4_000_000


class SplitLevel(NamedTuple):
    """One level of the nested splits: its seed and the labels of its holdout and remainder."""

    seed: int
    held: str
    rest: str


SPLIT_LEVELS = (
    SplitLevel(1, "validation", "dev"),
    SplitLevel(2, "test", "train"),
    SplitLevel(3, "tune", "fit"),
)


@dataclass(frozen=True)
class Splits:
    """Ratings labelled by a `split` column. Train is fit plus tune, and dev is train plus test.

    Splits nested below the last computed holdout are empty. `returned` maps each holdout sampled
    here to the rows that were moved back to its training set.
    """

    rows: DataFrame
    returned: dict[str, DataFrame] = field(default_factory=dict)

    def run(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent `steps` that process these rows and return their results.

        Small datasets leave task slots idle, so the steps run concurrently. On large datasets they
        run sequentially, since concurrency would gain little and put every step's intermediate
        data on disk at once.
        """
        if self._are_few:
            return run_concurrently(self.rows.sparkSession, *steps)
        return [step() for step in steps]

    @cached_property
    def _are_few(self) -> bool:
        return self.rows.count() <= FEW_ROWS

    def _part(self, *labels: str) -> DataFrame:
        return self.rows.where(F.col("split").isin(*labels)).drop("split")

    @property
    def validation(self) -> DataFrame:
        """Rows reserved for the final evaluation."""
        return self._part("validation")

    @property
    def dev(self) -> DataFrame:
        """All rows except the validation set."""
        return self._part("dev", "test", "train", "tune", "fit")

    @property
    def test(self) -> DataFrame:
        """Rows used to compare models."""
        return self._part("test")

    @property
    def train(self) -> DataFrame:
        """The dev set excluding the test set."""
        return self._part("train", "tune", "fit")

    @property
    def tune(self) -> DataFrame:
        """Rows used to tune regularization penalties."""
        return self._part("tune")

    @property
    def fit(self) -> DataFrame:
        """The train set excluding the tune set."""
        return self._part("fit")


def warm_holdout(
    ratings: DataFrame, share: float = DEFAULT_SAMPLE_FRACTION, seed: int = 1
) -> DataFrame:
    """Add `stratum` and `status`: `kept` if not sampled, otherwise `held` or `returned`.

    A sampled row is returned to the training set if its user or its movie has no `kept` row.
    """
    prepared_df = prepare_sampling(ratings, pair_digest(seed))
    plan = plan_sample(prepared_df, pair_digest(seed), share)
    status = F.expr(
        "CASE WHEN held THEN 'held' WHEN drawn THEN 'returned' ELSE 'kept' END"
    )
    candidates_df = _mark_holdout(prepared_df.where(plan.is_near), prepared_df, plan)
    non_candidates_df = prepared_df.where(~plan.is_near).select(
        *ratings.columns, plan.stratum, F.lit("kept")
    )
    return candidates_df.select(
        *ratings.columns, plan.stratum, status.alias("status")
    ).union(non_candidates_df)


def nested_splits(
    ratings: DataFrame, until: str = "tune", share: float = DEFAULT_SAMPLE_FRACTION
) -> Splits:
    """Hold out validation, then test from the remainder, then tune, stopping after `until`.

    The ratings are materialized once. Each level rewrites only its sampling candidates, about
    `share` of the rows, and reads the others from the original table through a cheap filter.
    """
    holdout_names = [level.held for level in SPLIT_LEVELS]
    if until not in holdout_names:
        raise ValueError(f"until must be one of {holdout_names}, not {until!r}")
    levels = SPLIT_LEVELS[: holdout_names.index(until) + 1]

    base_df = prepare_sampling(ratings, *(pair_digest(level.seed) for level in levels))
    rewritten_df = base_df.limit(0)
    split_dfs = []
    returned_by_holdout = {}
    for level in levels:
        remaining_df = base_df.union(rewritten_df)
        plan = plan_sample(remaining_df, pair_digest(level.seed), share)
        should_rewrite = plan.is_near if plan.n_rows > FEW_ROWS else F.lit(True)
        flagged_df = _mark_holdout(
            base_df.where(should_rewrite).union(rewritten_df), remaining_df, plan
        )
        flagged_df = scratch_table(advance_to_next_sample(flagged_df))
        base_df = advance_to_next_sample(base_df.where(~should_rewrite))
        rewritten_df = flagged_df.where("NOT held").select(*remaining_df.columns)
        returned_by_holdout[level.held] = flagged_df.where("drawn AND NOT held").select(
            *ratings.columns
        )
        holdout_df = flagged_df.where("held").select(*ratings.columns)
        split_dfs.append(holdout_df.withColumn("split", F.lit(level.held)))
    split_dfs.append(
        base_df.union(rewritten_df).select(*ratings.columns, F.lit(levels[-1].rest))
    )
    return Splits(reduce(DataFrame.union, split_dfs), returned_by_holdout)


def _mark_holdout(
    candidates_df: DataFrame, population_df: DataFrame, plan: SamplePlan
) -> DataFrame:
    """Flag sampled rows as `drawn`, and as `held` if their user and movie have unsampled rows."""
    # Look up the fully sampled users and movies: they are far fewer than those with unsampled rows.
    stacked_ids = F.expr("stack(2, user_id, NULL, NULL, movie_id)").alias(*PAIR_KEYS)
    stacked_df = population_df.select(*PAIR_KEYS, plan.drawn).select(
        stacked_ids, "drawn"
    )
    id_flags_df = stacked_df.groupBy(*PAIR_KEYS).agg(
        F.bool_and("drawn").alias("all_drawn")
    )
    fully_sampled_dim = dimension(id_flags_df.where("all_drawn"))
    user_dim, movie_dim = (
        fully_sampled_dim.keyed_by(key).select(F.col("all_drawn").alias(f"_lost_{key}"))
        for key in PAIR_KEYS
    )
    is_holdout = F.expr("drawn AND _lost_user_id IS NULL AND _lost_movie_id IS NULL")
    joined_df = lookup(candidates_df.select("*", plan.drawn), user_dim, movie_dim)
    return joined_df.select(*population_df.columns, "drawn", is_holdout.alias("held"))
