"""Sampling and holdout jobs. A given seed selects the same rows regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import sampling, splits
from ratinglab.operators.audits import audit_splits
from ratinglab.plans.common import split_ratings
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import read_table, read_valid_ratings


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = sampling.DEFAULT_SAMPLE_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Flag an exact fraction of the ratings as `drawn`, stratified across low and high ratings."""
    return sampling.stratified_sample(read_valid_ratings(spark, data_dir), share, seed)


def warm_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = sampling.DEFAULT_SAMPLE_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Hold out a stratified fraction of the ratings, excluding cold-start rows.

    Writes the `holdout` and the `training` set, which includes the rows excluded from the holdout.
    """
    outputs = Outputs.of_job(spark, "warm_holdout", out_dir)
    labeled = splits.warm_holdout(
        read_valid_ratings(spark, data_dir, spread=True), share, seed
    )
    holdout, training = outputs.write_all(
        holdout=labeled.where("status = 'held'"),
        training=labeled.where("status != 'held'"),
    )
    return holdout.union(training)


def nested_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label ratings `validation`, `test`, `tune` or `fit`. Writes `splits` partitioned by label."""
    outputs = Outputs.of_job(spark, "nested_splits", out_dir)
    return outputs.write(
        "splits", split_ratings(spark, data_dir, None, "tune").rows, ["split"]
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each holdout for size, balance, unseen users or movies, and leaked user-movie pairs."""
    return audit_splits(split_ratings(spark, data_dir, None, "tune"))


def trial_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Sample a fraction of users with their complete histories, to test a job before a full run.

    Writes their rows to `sample`, a directory usable as another job's `data_dir`. Returns
    every user with their row count and a `sampled` flag.
    """
    outputs = Outputs.of_job(spark, "trial_sample", out_dir)
    ratings = read_table(spark, data_dir, "ratings")
    is_sampled = sampling.user_is_sampled(share, seed)
    outputs.within("sample").write("ratings.parquet", ratings.where(is_sampled))
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n"))
        .withColumn("sampled", is_sampled)
    )
