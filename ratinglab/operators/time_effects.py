"""Time-aware models: point-in-time predictions and monthly bias effects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.metrics import residual
from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.functions.utc import utc_month_text
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.ordering import with_exclusive_prefix_sums
from ratinglab.operators.staged_fit import holdout_rmse, moments_by, training_bias
from ratinglab.operators.totals import MOVIE_PENALTY, rating_totals
from ratinglab.runtime import run_concurrently

MONTH_PENALTY = 40.0

# Movies with more ratings than this are aggregated in time buckets instead of one window partition.
MAX_WINDOW_ROWS = 50_000

# About twelve days. Ten-digit Unix timestamps span fewer than 10,000 buckets of this size.
SLICE_SECONDS = 1 << 20


def predict_point_in_time(
    ratings: DataFrame, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Predict each timestamped rating from strictly earlier ones with the regularized movie model.

    Adds `n_before`, the movie's prior rating count, along with `mu` and `prediction`, which are
    null when no movie has an earlier rating.
    """
    timestamped_df = ratings.where("ts IS NOT NULL")

    def compute_prior_totals(df: DataFrame, *group_cols: str) -> DataFrame:
        per_second_df = rating_totals(df, *group_cols, "ts")
        return with_exclusive_prefix_sums(
            per_second_df, group_cols, "ts", ["n", "total"], SLICE_SECONDS
        )

    def build_prior_global_means() -> Dimension:
        means_df = compute_prior_totals(timestamped_df).selectExpr(
            "ts", "try_divide(total_before, n_before) AS mu"
        )
        return dimension(means_df, "ts")

    def with_prior_movie_totals() -> DataFrame:
        counts_df = timestamped_df.groupBy("movie_id").count()
        hot_movie_dim = dimension(
            counts_df.where(F.col("count") > MAX_WINDOW_ROWS), "movie_id"
        )
        movie_window = Window.partitionBy("movie_id").orderBy("ts")
        prior_window = movie_window.rangeBetween(Window.unboundedPreceding, -1)
        totals = {
            "n_before": F.count("*").over(prior_window),
            "total_before": F.sum("rating").over(prior_window),
        }
        non_skewed_df = hot_movie_dim.not_matching(timestamped_df).withColumns(totals)
        skewed_df = hot_movie_dim.matching(timestamped_df)
        prior_totals_dim = dimension(
            compute_prior_totals(skewed_df, "movie_id").drop("n", "total"),
            "movie_id",
            "ts",
        )
        return non_skewed_df.unionByName(lookup(skewed_df, prior_totals_dim))

    joined_df = lookup(
        *run_concurrently(
            timestamped_df.sparkSession,
            with_prior_movie_totals,
            build_prior_global_means,
        )
    )
    regularized_total = F.coalesce("total_before", F.lit(0)) + penalty * F.col("mu")
    prediction = F.try_divide(regularized_total, F.col("n_before") + penalty)
    return joined_df.select(
        *ratings.columns, "n_before", "mu", prediction.alias("prediction")
    )


def evaluate_month_effect(
    train: DataFrame,
    test: DataFrame,
    penalty: float = MONTH_PENALTY,
    score: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fit a bias per UTC `month` on training residuals and report test RMSE before and after.

    Both inputs need a `prediction` column unless `score` adds it. `score` runs on their union, so
    a large model is shuffled only once. Rows with a null timestamp form a separate group.
    """
    columns = (
        *(PAIR_KEYS if score else ["prediction"]),
        "rating",
        utc_month_text().alias("month"),
    )
    flagged_train_df = train.select(*columns, F.lit(False).alias("is_test"))
    combined_df = flagged_train_df.union(test.select(*columns, F.lit(True)))
    residuals_df = (score(combined_df) if score else combined_df).withColumn(
        "miss", residual()
    )
    bias = training_bias(penalty)
    return (
        moments_by(residuals_df, ["month"], "miss", F.col("is_test"))
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_train"),
            F.sum("held_n").alias("n_test"),
            F.sum(bias).alias("bias"),
            holdout_rmse().alias("rmse_before"),
            holdout_rmse(bias).alias("rmse_after"),
        )
    )
