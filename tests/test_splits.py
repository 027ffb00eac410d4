"""Test samples and holdout splits for exact sizes, determinism and no cold-start keys."""

import hashlib
import math
import random
from collections import Counter

import pytest
from ratinglab.operators.sampling import stratified_sample
from ratinglab.operators.splits import Splits, nested_splits, warm_holdout
from ratinglab.plans import sampling
from ratinglab.sources.storage import scratch_table
from ratinglab.sources.tables import read_table, read_valid_ratings
from tests.comparison import assert_matches_sql, assert_same_rows, query_reference_sql
from tests.samples import create_ratings_df, write_tables


def digest(user, movie):
    return hashlib.md5(f"1:{user}:{movie}".encode()).hexdigest()


def test_splits_are_independent_of_partitioning_and_row_order(spark, small_dir):
    shuffled_df = (
        read_valid_ratings(spark, small_dir)
        .repartition(13, "ts")
        .sortWithinPartitions("rating")
    )
    assert_matches_sql(nested_splits(shuffled_df).rows, small_dir, "nested_splits")


def test_large_input_is_fully_materialized_only_once(
    spark, small_dir, large_data_paths, monkeypatch
):
    scratch_dfs = []

    def scratch_table_spy(df):
        scratch_dfs.append(scratch_table(df))
        return scratch_dfs[-1]

    for module in ("sampling", "splits"):
        monkeypatch.setattr(
            f"ratinglab.operators.{module}.scratch_table", scratch_table_spy
        )
    splits_df = nested_splits(read_valid_ratings(spark, small_dir)).rows
    assert_matches_sql(splits_df, small_dir, "nested_splits")
    first_count, *later_counts = (df.count() for df in scratch_dfs)
    assert first_count == splits_df.count() > sum(later_counts)


def test_sample_cutoff_can_fall_within_duplicate_rows(spark, tmp_path, both_paths):
    rng = random.Random(0)
    rows = [
        (rng.randrange(60), rng.randrange(60), 3.0, n % 7 or None) for n in range(400)
    ]
    lowest_hash_row = min(rows, key=lambda row: digest(*row[:2]))
    data_dir = write_tables(tmp_path, {"ratings": rows + [lowest_hash_row] * 200})
    labelled_df = warm_holdout(read_valid_ratings(spark, data_dir))
    assert_matches_sql(labelled_df, data_dir, "warm_holdout")
    assert labelled_df.where("status != 'kept'").count() == 120


def test_continuous_ratings_are_sampled_proportionally_per_stratum(spark):
    rng = random.Random(1)
    rows = [(n, n % 9, rng.uniform(0.5, 5)) for n in range(1003)]
    sample = stratified_sample(
        create_ratings_df(spark, rows), share=0.3, seed=8
    ).collect()
    stratum_sizes = Counter(row.stratum for row in sample)
    assert stratum_sizes == {0: 251, 1: 251, 2: 250, 3: 251}
    sampled_counts = Counter(row.stratum for row in sample if row.drawn)
    assert sampled_counts == {
        stratum: math.ceil(size * 3 / 10) for stratum, size in stratum_sizes.items()
    }


def test_sample_is_unbiased_with_duplicates_and_independent_of_partitioning(
    spark, awkward_dir, monkeypatch
):
    sample = sampling.stratified_sample(spark, awkward_dir).collect()
    strata = query_reference_sql(
        awkward_dir, "warm_holdout", "SELECT * EXCLUDE (status) FROM result"
    )
    assert_same_rows([row[:-1] for row in sample], strata)
    for key in ("user_id", "movie_id"):
        sampled_counts = Counter(row[key] for row in sample if row.drawn)
        for value, n in Counter(row[key] for row in sample).items():
            assert abs(sampled_counts[value] - n / 5) <= 1.5 * math.sqrt(n) + 1

    monkeypatch.setattr("ratinglab.operators.sampling.COPIES_PER_RUN", 100)
    assert_same_rows(
        stratified_sample(read_valid_ratings(spark, awkward_dir).repartition(7)), sample
    )


def test_cold_start_user_rows_return_to_training_set(spark):
    labelled_df = warm_holdout(
        create_ratings_df(spark, [(user, 1, 4.0) for user in range(10)])
    )
    assert Counter(row.status for row in labelled_df.collect()) == {
        "kept": 8,
        "returned": 2,
    }


def test_empty_input_returns_empty_splits(spark):
    assert nested_splits(create_ratings_df(spark, []), until="test").rows.isEmpty()


@pytest.mark.parametrize("arguments", [{"share": 0}, {"share": 1.5}, {"until": "fit"}])
def test_invalid_arguments_raise_value_error(spark, arguments):
    with pytest.raises(ValueError, match="must"):
        nested_splits(create_ratings_df(spark, [(1, 1, 1.0)]), **arguments)


def test_split_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    splits_df = sampling.nested_splits(spark, awkward_dir, str(tmp_path))
    tune_df = spark.read.parquet(str(tmp_path / "splits" / "split=tune"))
    assert_same_rows(tune_df, Splits(splits_df).tune)


def test_trial_sample_includes_all_ratings_of_sampled_users(spark, small_dir, tmp_path):
    users = sampling.trial_sample(spark, small_dir, str(tmp_path)).collect()
    sampled_counts = {row.user_id: row.n for row in users if row.sampled}
    assert abs(len(sampled_counts) - len(users) / 10) <= 1.5 * math.sqrt(len(users)) + 1
    sample_df = read_table(spark, str(tmp_path / "sample"), "ratings")
    assert dict(sample_df.groupBy("user_id").count().collect()) == sampled_counts
