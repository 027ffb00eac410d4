"""Test error metrics, smoothed trends and estimates against brute-force implementations."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ratinglab.operators.evaluation import accuracy, error_totals, rmse_around_cutoff
from ratinglab.plans import exploration
from ratinglab.runtime import literal_table
from tests.comparison import assert_same_rows, query_reference_sql
from tests.samples import NAN

PREDICTION_SCHEMA = "movie_id BIGINT, rating DOUBLE, prediction DOUBLE"


def compute_exact_trend(points):
    """Yield the quadratic LOESS fit at 80 grid points, using exact rational arithmetic."""
    points = [(Fraction(x), Fraction(y)) for x, y in points]
    min_x, max_x = min(points)[0], max(points)[0]
    for index in range(80):
        grid_x = min_x + (max_x - min_x) * index / 79
        bandwidth = [0, *sorted(abs(x - grid_x) for x, _ in points)][
            len(points) * 3 // 4
        ]
        neighbours = [(x - grid_x, y) for x, y in points if abs(x - grid_x) < bandwidth]
        fitted = None
        if len(neighbours) >= 3:
            terms = [(d, y, (1 - abs(d / bandwidth) ** 3) ** 3) for d, y in neighbours]
            s0, s1, s2, s3, s4 = (
                sum(w * d**power for d, _, w in terms) for power in range(5)
            )
            t0, t1, t2 = (
                sum(w * y * d**power for d, y, w in terms) for power in range(3)
            )
            a = s2 * s4 - s3 * s3
            b = s2 * s3 - s1 * s4
            c = s1 * s3 - s2 * s2
            fitted = float((t0 * a + t1 * b + t2 * c) / (s0 * a + s1 * b + s2 * c))
        yield index + 1, float(grid_x), fitted


@pytest.mark.parametrize("missing", [None, NAN])
def test_missing_prediction_makes_error_metrics_null(spark, missing):
    scored_df = literal_table(
        spark, [(1, 4.0, 3.0), (1, 4.0, missing)], PREDICTION_SCHEMA
    )
    assert_same_rows(accuracy(scored_df), [(2, 1, None, None)])


def test_count_equal_to_cutoff_is_excluded_from_both_groups(spark):
    scored_df = literal_table(
        spark, [(1, 4.0, 2.0)] * 19 + [(2, 4.0, 3.0)] * 20, PREDICTION_SCHEMA
    )
    assert_same_rows(
        rmse_around_cutoff(error_totals(scored_df, "movie_id")),
        [(19, 20, 0, 2.0, None)],
    )


def test_age_trend_fits_only_ages_with_enough_ratings(spark, data_dir):
    query = "SELECT age, mean_rating FROM result WHERE n > 20 AND age IS NOT NULL"
    points = query_reference_sql(data_dir, "age_profile", query)
    assert_same_rows(
        exploration.age_trend(spark, data_dir, min_ratings=20),
        compute_exact_trend(points),
    )
