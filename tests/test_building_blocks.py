"""Test lookups, ranks, running totals and quantiles against plain Python and NumPy."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.functions.ratings import pair_digest
from ratinglab.operators import versions
from ratinglab.operators.lookup import BROADCAST_BYTES_CONFIG_KEY, dimension, lookup
from ratinglab.operators.ordering import (
    number_rows,
    number_within_groups,
    top_per_group,
    with_exclusive_prefix_sums,
)
from ratinglab.operators.quantiles import Summary, summarise
from ratinglab.operators.sampling import plan_sample, prepare_sampling
from ratinglab.runtime import literal_table
from tests.comparison import assert_same_rows
from tests.samples import NAN, generate_skewed_ratings_df


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE and automatic broadcast joins so shuffle partition sizes can be inspected."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_lookup_matches_null_keys_only_when_enabled(spark, both_paths):
    fact_df = literal_table(spark, [[1]] * 40 + [[None]] * 40 + [[2]], "key INT")
    dim_df = literal_table(
        spark, [(1, "one"), (None, "none"), (3, "three")], "key INT, name STRING"
    )
    default_dim = dimension(dim_df, "key")
    null_safe_dim = dimension(dim_df, "key", null_is_key=True)
    non_null_key_rows = [(1, "one")] * 40 + [(2, None)]
    assert_same_rows(
        lookup(fact_df, default_dim), non_null_key_rows + [(None, None)] * 40
    )
    assert_same_rows(
        lookup(fact_df, null_safe_dim), non_null_key_rows + [(None, "none")] * 40
    )
    assert_same_rows(default_dim.matching(fact_df), [[1]] * 40)
    assert_same_rows(default_dim.not_matching(fact_df), [[None]] * 40 + [[2]])


def test_hot_keys_match_across_integer_types(spark, large_data_paths):
    fact_df = spark.range(100).selectExpr("int(id % 2) AS key")
    dim = dimension(spark.range(2).selectExpr("id AS key"), "key")
    assert dim.matching(fact_df).count() == 100


def test_string_length_counts_towards_broadcast_threshold(spark):
    spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, "100000")
    try:
        short_text_df, long_text_df = (
            spark.range(100).selectExpr("id", f"repeat('x', {n}) s") for n in (9, 9999)
        )
        assert dimension(short_text_df, "id").is_small
        assert not dimension(long_text_df, "id").is_small
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY)


def test_lookup_distributes_hot_key_across_partitions(spark, fixed_shuffles):
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    dim = dimension(
        spark.range(-1, 90_000).selectExpr("id AS key", "id AS value"), "key"
    )
    partition_sizes = (
        lookup(fact_df, dim)
        .groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 30_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_shuffles_fact_rows_once_for_two_large_dimensions(
    spark, large_data_paths, capsys, how
):
    fact_df = spark.range(30_000, numPartitions=3).selectExpr(
        "int(if(id % 3 = 0, 7, nullif(id % 400, 5))) AS user_id",
        "nullif(id % 301, 9) AS movie_id",
    )
    users_df = spark.range(350).selectExpr("id AS user_id", "2 * id AS of_user")
    movies_df = spark.range(280).selectExpr(
        "nullif(id, 9) AS movie_id", "3 * id AS of_movie"
    )
    dims = dimension(users_df, "user_id"), dimension(
        movies_df, "movie_id", null_is_key=True
    )
    joined_df = lookup(fact_df, *dims, how=how)
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 3

    user_values = dict(users_df.collect())
    movie_values = dict(movies_df.collect())
    expected = [
        (*row, user_values.get(row[0]), movie_values.get(row[1]))
        for row in fact_df.collect()
    ]
    expected = [row for row in expected if how == "left" or None not in row[2:]]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, fixed_shuffles):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 500, id * 7 % 1000) AS v"
    )
    numbered = number_rows(df, [F.desc("v")], "number").orderBy("number").collect()
    assert [row.number for row in numbered] == list(range(1, 3001))
    assert [row.v for row in numbered] == sorted(
        (row.v for row in df.collect()), reverse=True
    )


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], 2
    )
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_row_numbering_is_consistent_for_large_and_small_groups(spark):
    group_sizes = {"hot": 300, None: 40, "a": 5, "b": 1}
    rows = [
        (group, -value) for group, size in group_sizes.items() for value in range(size)
    ]
    df = literal_table(spark, rows, "group STRING, value INT").repartition(3)
    numbered_df = number_within_groups(df, "group", ["value"], "place", window_rows=5)
    assert_same_rows(
        numbered_df,
        [(group, value, group_sizes[group] + value) for group, value in rows],
    )


def test_prefix_sums_carry_across_slices_and_gaps(spark):
    rng, rows, expected = random.Random(0), [], []
    for group in range(3):
        timestamps = sorted(rng.sample(range(-40, 200), 30))
        amounts = [rng.randrange(9) for _ in timestamps]
        for ts, amount, prefix_sum in zip(
            timestamps, amounts, accumulate(amounts, initial=0), strict=False
        ):
            rows.append((group, ts, amount))
            expected.append((group, ts, amount, prefix_sum))
    df = literal_table(spark, rows, "g INT, ts BIGINT, n BIGINT")
    assert_same_rows(
        with_exclusive_prefix_sums(df, ["g"], "ts", ["n"], slice_width=16), expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [2.5],
        [1.0, 2.0],
        [-3.0, -0.0, 0.0, 0.0, 1e-300, 4.0, 1e300],
        list(np.random.default_rng(0).normal(size=2001)),
        [1e9 + step * 1e-6 for step in range(9000)] + [1e9 + 5] * 1000,
    ],
)
def test_quartiles_are_exact(spark, values):
    df = literal_table(spark, [[value] for value in [*values, None, NAN]], "v DOUBLE")
    minimum, q1, median, q3, maximum = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    summary = summarise(df, "v")
    expected = Summary(len(values), minimum, q1, median, summary.mean, q3, maximum)
    assert summary == pytest.approx(expected, rel=2e-16, abs=0)
    assert summary.mean == pytest.approx(np.mean(values))


def test_summarise_handles_frequency_weights_and_empty_input(spark):
    df = literal_table(spark, [(1, 1), (2, 2), (10, 3)], "v INT, w BIGINT")
    assert summarise(df, "v", weight="w") == Summary(6, 1, 2, 6, 35 / 6, 10, 10)
    assert summarise(df.where("v > 10"), "v") == Summary(0)


def test_version_merge_bounds_task_size_for_one_large_partition(spark, monkeypatch):
    versions_df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 1, id % 20000) AS user_id",
        "if(id % 3 = 0, 1, nullif(id % 5, 0)) AS movie_id",
        "double(1 + id % 4) AS rating",
        "nullif(id % 7, 0) AS ts",
        "if(id < 15000, 'unchanged', 'inserted') AS status",
    )
    expected = versions.merge_rating_versions(versions_df).collect()
    monkeypatch.setattr(versions, "TASK_ROWS", 1500)
    merged = (
        versions.merge_rating_versions(versions_df)
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in merged) == Counter(map(tuple, expected))
    assert max(Counter(row[-1] for row in merged).values()) <= 1500


def test_stratified_sample_is_planned_in_two_passes(spark):
    rows_read = spark.sparkContext.accumulator(0)
    digest = pair_digest(1)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    prepared_df = prepare_sampling(
        generate_skewed_ratings_df(spark, 100, 50, 10), digest
    )
    sample_plan = plan_sample(
        prepared_df.mapInArrow(count_rows, prepared_df.schema), digest, 0.2
    )
    assert rows_read.value == 2 * sample_plan.n_rows == 2000
    strata = (
        prepared_df.groupBy(sample_plan.stratum)
        .agg(F.count("*"), F.count_if(sample_plan.drawn))
        .collect()
    )
    assert len(strata) == 4 and all(
        n_sampled == -(-size // 5) for _, size, n_sampled in strata
    )
