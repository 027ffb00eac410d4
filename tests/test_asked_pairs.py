"""Test item-based neighbourhood corrections, which aggregate only the requested movie pairs."""

import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.operators import co_ratings
from ratinglab.runtime import literal_table
from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_IDS

PREDICTION_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction DOUBLE"


def reference_corrections(train, test, max_history, min_common):
    residuals_by_pair = defaultdict(list)
    mean_residuals = defaultdict(dict)
    user_counts = Counter(r[0] for r in train)
    for user, movie, rating, prediction in train:
        residuals_by_pair[user, movie].append(rating - prediction)
    for (user, movie), residuals in residuals_by_pair.items():
        mean_residuals[movie][user] = np.mean(residuals)

    def cosine_similarity(movie, other):
        common_users = (
            mean_residuals.get(movie, {}).keys() & mean_residuals[other].keys()
        )
        if movie == other or len(common_users) < min_common:
            return 0
        x, y = (
            np.array([mean_residuals[m][user] for user in common_users])
            for m in (movie, other)
        )
        return x @ y / math.sqrt((x @ x) * (y @ y))

    for user, movie, rating, baseline in (
        row for row in test if user_counts[row[0]] <= max_history
    ):
        candidates = [
            (cosine_similarity(movie, m), by_user[user])
            for m, by_user in mean_residuals.items()
            if user in by_user
        ]
        neighbours = [
            (weight, residual) for weight, residual in candidates if weight > 0
        ]
        correction = sum(w * residual for w, residual in neighbours) / (
            1 + sum(w for w, _ in neighbours)
        )
        yield user, movie, rating, baseline, len(neighbours), float(
            baseline + correction
        )


@pytest.mark.parametrize(
    "limits", [{}, {"BULK_HISTORY": 12, "SEGMENT_RATINGS": 3, "MAX_FILTER_WORDS": 32}]
)
def test_corrections_include_all_users_regardless_of_batching_and_segmentation(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(co_ratings, name, value)
    rng = random.Random(0)
    movies = [*EDGE_CASE_IDS, *range(100, 130)]

    def generate_rows(history_lengths):
        pairs = (
            (user, m)
            for user, n in enumerate(history_lengths)
            for m in rng.choices(movies, k=n)
        )
        return [(*pair, rng.uniform(1, 5), rng.uniform(2, 4)) for pair in pairs]

    train, test = generate_rows(
        [60] * 5 + [12] * 30 + [1, 2, 3, 4, 5, 6] * 10
    ), generate_rows([2] * 100)
    test += [test[-20], (40, 999, 3.0, 3.0)]
    expected = list(reference_corrections(train, test, max_history=5, min_common=7))
    assert {0, 1, 2} <= {row[4] for row in expected}
    dfs = (literal_table(spark, rows, PREDICTION_SCHEMA) for rows in (train, test))
    assert_same_rows(co_ratings.correct_by_neighbours(*dfs, 5, 7), expected)


def test_unrequested_pairs_are_not_shuffled(spark, monkeypatch, shuffled_by):
    # Small stripes simulate a large table, where few pairs in a user's history share a stripe.
    monkeypatch.setattr(co_ratings, "STRIPE_ENTRIES", 20_000)
    n_users, history_length = 200, 100
    active_user_ratings_df = spark.range(n_users * history_length).select(
        F.expr(f"id DIV {history_length} AS user_id"),
        F.expr("pmod(xxhash64(id), 400) AS movie_id"),
        F.expr("3 + sin(id) AS rating"),
        F.expr("3D AS prediction"),
    )
    train_df = active_user_ratings_df.union(
        literal_table(spark, [(-1, m, 4.0, 3.0) for m in range(20)], PREDICTION_SCHEMA)
    )
    test_df = literal_table(spark, [(-1, 50, 4.0, 3.0)], PREDICTION_SCHEMA)
    apply_corrections = partial(
        co_ratings.correct_by_neighbours, train_df, test_df, min_common=7
    )
    (row,), shuffle_sizes = shuffled_by(lambda: apply_corrections().collect())
    assert row.n_neighbours > 0
    assert sum(shuffle_sizes) < 50 * n_users * history_length
