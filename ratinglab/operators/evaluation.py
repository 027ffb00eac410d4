"""Error metrics for scored rows, which have a `rating` and a `prediction` from any model."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.metrics import (
    absolute_error,
    round_for_ranking,
    residual,
    root_mean_square,
)
from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.functions.vectors import is_finite
from ratinglab.operators.features import join_movies_to_aggregates
from ratinglab.operators.smoothing import local_trend
from ratinglab.runtime import literal_table
from ratinglab.sources.storage import checkpoint_with_metrics

# Approximate number of ratings a movie or user needs for reliable predictions.
SUPPORT_CUTOFF = 20

# Z-score for a two-sided 95% confidence interval.
INTERVAL_Z = 1.96

_ERROR_TOTAL_COLUMNS = ("n", "absolute", "squares")


def with_error(scored: DataFrame) -> DataFrame:
    """Add `error`, the absolute difference between rating and prediction."""
    return scored.withColumn("error", absolute_error())


def accuracy(scored: DataFrame) -> DataFrame:
    """Return a single row with `n`, `n_missing`, `rmse` and `mae`.

    The errors are null if any prediction is missing, because an average that skipped those rows
    would favour a model that makes no prediction for hard cases.
    """
    return accuracy_by_scope(scored).where("scope = 'all'").drop("scope")


def accuracy_by_scope(scored: DataFrame) -> DataFrame:
    """Compute `accuracy` for all rows (scope `all`) and rows with a prediction (scope `scored`)."""
    valid_residual = F.when(is_finite(F.col("prediction")), residual()).alias("miss")
    totals = scored.select(valid_residual).agg(
        F.count("*").alias("n_rows"),
        F.count("miss").alias("n_scored"),
        root_mean_square(F.col("miss")).alias("rmse"),
        F.avg(F.abs("miss")).alias("mae"),
    )
    scopes = totals.selectExpr(
        "*", "stack(2, 'all', n_rows, 'scored', n_scored) AS (scope, n)"
    )
    return scopes.selectExpr(
        "scope",
        "n",
        "n - n_scored AS n_missing",
        "if(n = n_scored, rmse, NULL) AS rmse",
        "if(n = n_scored, mae, NULL) AS mae",
    )


def compare_predictions(
    scored: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return `model` (1-based), `method`, `n`, `n_missing` and `rmse` per method, in one pass."""
    entries = []
    for model_number, (method, prediction) in enumerate(predictions.items(), 1):
        n_missing = F.count_if(~is_finite(prediction))
        rmse = F.when(n_missing == 0, root_mean_square(F.col("rating") - prediction))
        entry = {
            "model": F.lit(model_number),
            "method": F.lit(method),
            "n": F.count("*"),
            "n_missing": n_missing,
            "rmse": rmse,
        }
        entries.append(F.struct(*(value.alias(name) for name, value in entry.items())))
    return scored.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def error_totals(scored: DataFrame, key: str) -> DataFrame:
    """Aggregate row count (`n`), absolute error (`absolute`) and squared error (`squares`) by `key`."""
    return scored.groupBy(key).agg(
        F.count("*").alias("n"),
        F.sum(absolute_error()).alias("absolute"),
        F.sum(residual() * residual()).alias("squares"),
    )


def error_totals_by_title(scored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute `error_totals` per title. Untitled and unknown movies form a single group."""
    per_movie = join_movies_to_aggregates(
        error_totals(scored, "movie_id"), catalogue, "title"
    )
    return per_movie.groupBy("title").agg(
        *(F.sum(name).alias(name) for name in _ERROR_TOTAL_COLUMNS)
    )


def error_by_support(totals: DataFrame) -> DataFrame:
    """Group error totals by support `n`, returning `n_keys`, `n_rows` and per-row `mean_error`."""
    return totals.groupBy("n").agg(
        F.count("*").alias("n_keys"),
        F.sum("n").alias("n_rows"),
        (F.sum("absolute") / F.sum("n")).alias("mean_error"),
    )


def error_by_side(scored: DataFrame) -> DataFrame:
    """Compute `error_by_support` for movies and for users, labelled by `side`."""
    movies, users = (
        error_by_support(error_totals(scored, f"{side}_id")).withColumn(
            "side", F.lit(side)
        )
        for side in ("movie", "user")
    )
    return movies.union(users).select("side", "n", "n_rows", "mean_error")


def error_trend_by_side(report: DataFrame) -> DataFrame:
    """Fit a smoothed error trend for each side of an `error_by_side` report."""
    return local_trend(report, "n", "mean_error", by=["side"])


def rmse_around_cutoff(totals: DataFrame, cutoff: int = SUPPORT_CUTOFF) -> DataFrame:
    """Compute row counts and RMSE from error totals for keys with support below and above `cutoff`.

    Keys exactly at the cutoff are counted separately and excluded from both RMSEs.
    """
    n = F.col("n")
    buckets = {"low": n < cutoff, "equal": n == cutoff, "high": n > cutoff}
    row_counts = {
        bucket: F.sum(F.when(condition, n)) for bucket, condition in buckets.items()
    }
    squared_errors = {
        bucket: F.sum(F.when(buckets[bucket], F.col("squares")))
        for bucket in ("low", "high")
    }
    return totals.agg(
        *(
            F.coalesce(count, F.lit(0)).alias(f"n_{bucket}")
            for bucket, count in row_counts.items()
        ),
        *(
            F.sqrt(total / row_counts[bucket]).alias(f"rmse_{bucket}")
            for bucket, total in squared_errors.items()
        ),
    )


def error_by_segment(scored: DataFrame, band_years: int = 10) -> DataFrame:
    """Aggregate residuals by `genre_key` and `age_band`, with subtotals identified by `level`."""
    age_band = (F.floor(F.col("age") / band_years) * band_years).cast("int")
    segment_totals = scored.groupBy("genre_key", age_band.alias("age_band")).agg(
        F.count("*").alias("size"),
        F.sum(residual()).alias("total"),
        F.sum(residual() * residual()).alias("squares"),
    )
    levels = F.array(*map(F.lit, ("both", "genre", "age", "all")))
    return (
        segment_totals.cube("genre_key", "age_band")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("size").alias("n"),
            F.expr("sum(total) / sum(size) AS mean_residual"),
            F.expr("sqrt(sum(squares) / sum(size)) AS rmse"),
        )
        .select("level", "genre_key", "age_band", "n", "mean_residual", "rmse")
    )


def largest_errors(scored: DataFrame, k: int) -> DataFrame:
    """Return the `k` rows with the largest `error`, ranked by a 1-based `position`."""
    order = [round_for_ranking("error").desc(), *PAIR_KEYS, "rating"]
    top_errors = with_error(scored).orderBy(*order).limit(k)
    return top_errors.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    )


def rmse_gain_intervals(
    scored: DataFrame, baseline: Column, steps: Mapping[str, Column]
) -> DataFrame:
    """Compute each step's RMSE reduction over the previous one, with a 95% confidence interval.

    A user's errors are correlated, so standard errors are clustered by user. They use the
    infinitesimal jackknife, a closed-form approximation to bootstrapping users with no sampling noise.
    """
    predictions = [baseline, *steps.values()]
    sse_columns = [f"squares_{index}" for index in range(len(predictions))]
    per_user = scored.groupBy("user_id").agg(
        F.count("*").alias("n"),
        *(
            F.sum((F.col("rating") - prediction) ** 2).alias(name)
            for name, prediction in zip(sse_columns, predictions, strict=True)
        ),
    )
    per_user, sums = checkpoint_with_metrics(
        per_user, **{name: F.sum(name) for name in ["n", *sse_columns]}
    )
    schema = "stage STRING, gain DOUBLE, std_error DOUBLE"
    rows = [(stage, None, None) for stage in steps]
    if sums["n"]:
        rmses = [math.sqrt(sums[name] / sums["n"]) for name in sse_columns]
        # A user's influence is the change in each RMSE from adding one more copy of that user.
        influences = [
            (
                (F.col(name) - F.col("n") * rmse**2) / (2 * sums["n"] * rmse)
                if rmse
                else F.lit(0.0)
            )
            for name, rmse in zip(sse_columns, rmses, strict=True)
        ]
        variances = (
            F.sum((influences[index] - influences[index + 1]) ** 2)
            for index in range(len(steps))
        )
        std_errors = per_user.agg(*map(F.sqrt, variances)).first()
        rows = [
            (stage, rmses[index] - rmses[index + 1], std_errors[index])
            for index, stage in enumerate(steps)
        ]
    margin = INTERVAL_Z * F.col("std_error")
    table = literal_table(scored.sparkSession, rows, schema)
    return table.withColumns(
        {"low": F.col("gain") - margin, "high": F.col("gain") + margin}
    )
