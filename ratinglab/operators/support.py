"""Rating support counts, cold-start classification of requests, and dense user/movie indexes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.ratings import PAIR_KEYS
from ratinglab.operators.features import join_movies_to_aggregates
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.operators.ordering import number_rows
from ratinglab.operators.versions import get_latest_ratings
from ratinglab.runtime import run_concurrently
from ratinglab.sources.storage import scratch_table


@dataclass(frozen=True)
class RatingMatrix:
    """The `cells` of a sparse matrix, with lookup tables that map its indexes back to ids."""

    cells: DataFrame
    users: DataFrame
    movies: DataFrame


def with_support(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the rating counts per user, movie and title as `n_user`, `n_movie` and `n_title`.

    The counts are aggregated and joined back; a window would send all of a popular movie's rows
    to one task.
    """

    def count_by(entity: str) -> DataFrame:
        return ratings.groupBy(f"{entity}_id").agg(F.count("*").alias(f"n_{entity}"))

    def build_movie_counts() -> Dimension:
        movie_dim = dimension(
            join_movies_to_aggregates(count_by("movie"), catalogue, "title"), "movie_id"
        )
        title_counts_df = movie_dim.frame.groupBy("title").agg(
            F.sum("n_movie").alias("n_title")
        )
        joined_df = lookup(
            movie_dim.frame, dimension(title_counts_df, "title", null_is_key=True)
        )
        return dimension(joined_df.drop("title"), "movie_id")

    build_user_counts = partial(dimension, count_by("user"), "user_id")
    return lookup(
        ratings,
        *run_concurrently(ratings.sparkSession, build_user_counts, build_movie_counts),
    )


def classify_pairs(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `status`: `incomplete`, `rated`, `warm`, `new_user`, `new_movie` or `both_new`."""

    def build_existence_lookup(flag_col: str, *keys: str) -> Dimension:
        requested_df = requests.select(*keys).distinct()
        matched_df = (
            ratings.select(*keys).distinct().join(requested_df, list(keys), "left_semi")
        )
        return dimension(matched_df.withColumn(flag_col, F.lit(True)), *keys)

    flag_dims = run_concurrently(
        ratings.sparkSession,
        partial(build_existence_lookup, "has_pair", *PAIR_KEYS),
        partial(build_existence_lookup, "has_user", "user_id"),
        partial(build_existence_lookup, "has_movie", "movie_id"),
    )
    status = F.expr("""CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'incomplete'
                WHEN has_pair THEN 'rated'
                WHEN has_user AND has_movie THEN 'warm'
                WHEN has_movie THEN 'new_user'
                WHEN has_user THEN 'new_movie'
                ELSE 'both_new' END""")
    return lookup(requests, *flag_dims).select(
        *requests.columns, status.alias("status")
    )


def index_matrix(ratings: DataFrame) -> RatingMatrix:
    """Build a matrix of each pair's latest rating, with contiguous 1-based indexes in id order."""

    def build_index(entity: str) -> Dimension:
        ids_df = ratings.select(f"{entity}_id").distinct()
        return dimension(
            number_rows(ids_df, [f"{entity}_id"], f"{entity}_index"), f"{entity}_id"
        )

    user_dim, movie_dim, latest_df = run_concurrently(
        ratings.sparkSession,
        partial(build_index, "user"),
        partial(build_index, "movie"),
        lambda: scratch_table(get_latest_ratings(ratings).drop("ts")),
    )
    cells_df = lookup(latest_df, user_dim, movie_dim).select(
        "user_index", "movie_index", *PAIR_KEYS, "rating"
    )
    return RatingMatrix(
        cells_df,
        user_dim.frame.select("user_index", "user_id"),
        movie_dim.frame.select("movie_index", "movie_id"),
    )
