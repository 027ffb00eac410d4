"""Incremental merge jobs. Rerun a job with the same `out_dir` to process new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.metrics import regularized_bias
from ratinglab.functions.ratings import RATING_COLUMNS
from ratinglab.operators.lookup import dimension
from ratinglab.operators.totals import MOVIE_PENALTY, roll_up_totals, rating_totals
from ratinglab.operators.versions import (
    get_latest_movies,
    upsert_catalogue,
    merge_rating_versions,
    merge_by_max_count,
)
from ratinglab.runtime import run_concurrently
from ratinglab.sources.change_log import MergedTable
from ratinglab.sources.lines import parse_movie_lines, parse_rating_lines
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import scratch_table
from ratinglab.sources.tables import SCHEMAS, read_table, read_valid_ratings

START = "start"
TARGET_SCHEMA = f"{SCHEMAS['ratings']}, status STRING"
STATE_SCHEMA = "delivery INT, movie_id BIGINT, n_new BIGINT, n BIGINT, total DOUBLE, mu DOUBLE, bias DOUBLE"


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings, keeping the latest rating for each user and movie.

    Each delivery is recorded as one change set in `target`, so merge cost scales with the delivery
    size and reruns skip applied deliveries. `status` compares each pair with the initial table.
    Invalid lines are written to `rejected`.
    """
    outputs = Outputs.of_job(spark, "upsert_ratings", out_dir)
    target = MergedTable(outputs.within("target"), TARGET_SCHEMA, merge_rating_versions)
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    existing_df = read_valid_ratings(spark, data_dir).withColumn(
        "status", F.lit("unchanged")
    )

    def apply_change_set(label: str, df: DataFrame) -> None:
        if label not in target.labels():
            target.apply(label, merge_rating_versions(df))

    incoming_df, *_ = run_concurrently(
        spark,
        lambda: scratch_table(
            parsed.accepted.select(*RATING_COLUMNS, "delivery"), ["delivery"]
        ),
        lambda: apply_change_set(START, existing_df),
        lambda: outputs.write("rejected", parsed.rejected),
    )
    for (delivery,) in sorted(incoming_df.select("delivery").distinct().collect()):
        delivery_df = incoming_df.where(F.col("delivery") == delivery)
        apply_change_set(
            _delivery_label(delivery),
            delivery_df.withColumn("status", F.lit("inserted")),
        )
    target.compact()
    return target.read()


def upsert_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert an incoming catalogue file into the stored catalogue and report the changes.

    Each run reads the latest version in `target` and writes a new one, so readers never see a
    partial merge. Lines without a valid id are written to `rejected`.
    """
    outputs = Outputs.of_job(spark, "upsert_movies", out_dir)
    parsed = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    outputs.write("rejected", parsed.rejected)

    target, version = outputs.within("target"), 0
    target.once(
        "version_0", lambda: read_table(spark, data_dir, "movies"), SCHEMAS["movies"]
    )
    while target.has(f"version_{version + 1}"):
        version += 1
    current_df = target.read(f"version_{version}", SCHEMAS["movies"])
    merged_df = upsert_catalogue(current_df, get_latest_movies(parsed.accepted))
    return target.write(f"version_{version + 1}", merged_df)


def refresh_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalty: float = MOVIE_PENALTY,
) -> DataFrame:
    """Incrementally update the regularized movie effects after each delivery.

    `state` stores a count and a sum per movie, which reproduce a full refit exactly without
    rescanning earlier ratings. Returns the state of each delivery's movies as of that delivery.
    """
    outputs = Outputs.of_job(spark, "refresh_movie_effects", out_dir, penalty)
    state = MergedTable(
        outputs.within("state"), STATE_SCHEMA, merge_by_max_count("movie_id")
    )
    accepted_df = parse_rating_lines(
        read_table(spark, data_dir, "rating_lines", spread=True)
    ).accepted
    initial_totals = rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    incoming_totals, _ = run_concurrently(
        spark,
        lambda: dimension(
            rating_totals(accepted_df, "delivery", "movie_id"), "movie_id"
        ),
        lambda: state.apply(START, initial_totals),
    )

    applied_labels = state.labels()
    overall_n, overall_total = roll_up_totals(state.read()).fillna(0).first()
    for delivery, n, total in sorted(
        roll_up_totals(incoming_totals.frame, "delivery").collect()
    ):
        if _delivery_label(delivery) not in applied_labels:
            overall_n = overall_n + n
            overall_total = overall_total + total
            delta = incoming_totals.where(F.col("delivery") == delivery)
            updated_df = _update_totals(state.read(only=delta.matching), delta.frame)
            mu = F.lit(overall_total / overall_n)
            bias = regularized_bias(F.col("total"), F.col("n"), mu, penalty)
            state.apply(
                _delivery_label(delivery),
                updated_df.withColumns({"mu": mu, "bias": bias}),
            )
    return state.history().where("delivery IS NOT NULL").drop("total")


def _delivery_label(delivery: int) -> str:
    return f"delivery-{delivery}"


def _update_totals(state_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    previous_df = state_df.selectExpr("movie_id", "n AS old_n", "total AS old_total")
    return delta_df.join(previous_df, "movie_id", "left").selectExpr(
        "delivery",
        "movie_id",
        "n AS n_new",
        "n + coalesce(old_n, 0) AS n",
        "total + coalesce(old_total, 0) AS total",
    )
