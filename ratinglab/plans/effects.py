"""Jobs that fit and apply additive models: a global mean plus regularized effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.functions.ratings import RATING_COLUMNS
from ratinglab.operators.additive import AdditiveModel, fit_effects, fit_movie_means
from ratinglab.operators.cold_start import fit_cold_start, build_movie_examples
from ratinglab.operators.evaluation import accuracy, with_error
from ratinglab.operators.joint_effects import fit_joint_effects
from ratinglab.operators.time_effects import (
    MONTH_PENALTY,
    evaluate_month_effect,
    predict_point_in_time,
)
from ratinglab.operators.totals import MOVIE_PENALTY, rating_totals, with_shrunk_bias
from ratinglab.plans.common import fit_additive_trial, split_ratings
from ratinglab.runtime import run_concurrently
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import checkpoint
from ratinglab.sources.tables import read_table, read_valid_ratings


def movie_effect(
    spark: SparkSession, data_dir: str, *, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Compute each movie's offset from the global mean: raw `bias` and regularized `bias_reg`."""
    totals = checkpoint(rating_totals(read_valid_ratings(spark, data_dir), "movie_id"))
    return with_shrunk_bias(totals, penalty).selectExpr(
        "movie_id",
        "n",
        "total / n AS mean_rating",
        "(total - n * mu) / n AS bias",
        "bias AS bias_reg",
    )


def movie_effect_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    splits_dir: str | None = None,
) -> DataFrame:
    """Score the test split with each movie's mean train rating, as a baseline for other models.

    Writes the `model`, the `predictions` with their errors, and the accuracy metrics in `score`.
    """
    outputs = Outputs.of_job(spark, "movie_effect_model", out_dir)
    splits = split_ratings(spark, data_dir, splits_dir)
    model = fit_movie_means(splits.train)
    scored = with_error(
        model.predict(splits.test).select(*RATING_COLUMNS, "prediction")
    )
    (predictions, _), _ = run_concurrently(
        spark,
        lambda: outputs.write_all(predictions=scored, score=accuracy(scored)),
        lambda: model.save(outputs.within("model")),
    )
    return predictions


def staged_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit movie, user, genre and age effects on all ratings and return them. Writes the `model`."""
    outputs = Outputs.of_job(spark, "staged_effects", out_dir)
    model = fit_effects(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    model.save(outputs.within("model"))
    return model.to_table()


def predict_additive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the requested user-movie pairs with a saved additive model.

    `prediction` is null if the model lacks any effect for a request; `fallback` uses the available
    effects. Without `model_dir`, a `model` is first fitted on all ratings. Writes the `predictions`.
    """
    outputs = Outputs.of_job(spark, "predict_additive", out_dir)
    movies, requests = (
        read_table(spark, data_dir, name) for name in ("movies", "score_pairs")
    )
    if model_dir is None:
        model_dir = outputs.path("model")
        fit_effects(read_valid_ratings(spark, data_dir), movies).save(
            Outputs(spark, model_dir)
        )
    scored = AdditiveModel.load(Outputs(spark, model_dir)).predict(requests, movies)
    predictions = scored.selectExpr(
        *requests.columns,
        "n_missing",
        "if(n_missing = 0, prediction, NULL) AS prediction",
        "prediction AS fallback",
    )
    return outputs.write("predictions", predictions)


def joint_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly, so that the result does not depend on fitting order."""
    return fit_joint_effects(read_valid_ratings(spark, data_dir)).drop("bias")


def time_effect_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = MONTH_PENALTY,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit a rating-month effect and report the monthly test error with and without it."""
    trial = fit_additive_trial(spark, data_dir, splits_dir)
    return evaluate_month_effect(
        trial.splits.train, trial.splits.test, penalty, trial.score
    )


def point_in_time_predictions(
    spark: SparkSession, data_dir: str, *, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Predict each timestamped rating from strictly earlier ones, as a leakage-free feature."""
    return predict_point_in_time(read_valid_ratings(spark, data_dir), penalty)


def cold_movie_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a cold-start model and predict each movie's mean rating from its genres and age.

    A quarter of the movies are `held_out` for evaluation. Writes the `model`.
    """
    outputs = Outputs.of_job(spark, "cold_movie_model", out_dir)
    ratings = read_valid_ratings(spark, data_dir)
    catalogue = read_table(spark, data_dir, "movies")
    movies = checkpoint(build_movie_examples(ratings, catalogue))
    model = fit_cold_start(movies.where("n > 0 AND NOT held_out"))
    model.write().overwrite().save(outputs.path("model"))
    return model.transform(movies).select(
        "movie_id", "n", "mean_rating", "held_out", "prediction"
    )
