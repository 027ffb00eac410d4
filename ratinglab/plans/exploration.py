"""Exploratory data analysis jobs. Those used for feature selection exclude held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators.exploration import (
    MIN_RATINGS_PER_AGE,
    estimate_audience,
    genre_depth_study,
    genre_groups,
    genre_losses,
    ratings_by_age,
    ratings_by_month,
    summarise_genres,
    summarise_ratings,
)
from ratinglab.operators.smoothing import local_trend
from ratinglab.plans.common import split_ratings
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import read_table, read_valid_ratings


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, min, max and mean of ratings, timestamps and user/movie activity."""
    return summarise_ratings(read_valid_ratings(spark, data_dir))


def genre_profile(
    spark: SparkSession, data_dir: str, *, splits_dir: str | None = None
) -> DataFrame:
    """Summarise genres per rating and the number of distinct genre lists in the dev split."""
    dev = split_ratings(spark, data_dir, splits_dir, "validation").dev
    return summarise_genres(dev, read_table(spark, data_dir, "movies"))


def genre_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group size and mean rating for each genre list prefix of length one to five."""
    groups = genre_groups(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return groups.where("depth IS NOT NULL")


def genre_reduction_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare cardinality reduction with signal loss when truncating genre lists in the dev split.

    Writes the `study`, and `losses` with both percentages at the depth that the models use.
    """
    outputs = Outputs.of_job(spark, "genre_reduction_study", out_dir)
    dev = split_ratings(spark, data_dir, splits_dir, "validation").dev
    study = outputs.write(
        "study", genre_depth_study(dev, read_table(spark, data_dir, "movies"))
    )
    outputs.write("losses", genre_losses(study))
    return study


def age_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS_PER_AGE,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the mean train rating by movie age and its spread across ages with enough ratings."""
    train = split_ratings(spark, data_dir, splits_dir).train
    return ratings_by_age(train, read_table(spark, data_dir, "movies"), min_ratings)


def age_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = MIN_RATINGS_PER_AGE,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit a smooth curve to the mean rating by movie age, using only ages with enough ratings."""
    ages = age_profile(spark, data_dir, min_ratings=min_ratings, splits_dir=splits_dir)
    return local_trend(ages.where("kept"), "age", "mean_rating")


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating volume, active and new users, and mean rating by UTC month."""
    return ratings_by_month(read_valid_ratings(spark, data_dir))


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts for each genre key, per year and overall."""
    return estimate_audience(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
