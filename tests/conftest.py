"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextvars import Context
from pathlib import Path

import pytest

from ratinglab.operators import (
    co_ratings,
    lookup,
    rating_blocks,
    sampling,
    splits,
    time_effects,
    vector_search,
)
from ratinglab.plans import common
from ratinglab.session import build_session
from ratinglab.sources import storage
from tests.footprint import ShuffleSizeTracker
from tests.samples import generate_edge_case_tables, write_tables

# Use a large UTC offset to expose any dependence on the session time zone.
SESSION_TIME_ZONE = "Pacific/Apia"

# The tests run thousands of tiny stages, so full JIT compilation and checksum files don't pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        metavar="NAME",
        help="check the jobs on this folder of TEST_DATA_DIR instead of on the built-in tables",
    )


def pytest_generate_tests(metafunc):
    dataset_names = metafunc.config.getoption("--tables", default=None)
    if dataset_names and "data_dir" in metafunc.fixturenames:
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough vectors for approximate search to prune some."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write edge-case tables in which a third of the ratings are duplicates of one row."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir) -> str:
    """Return the input path for end-to-end job tests: `--tables` if set, else the edge cases."""
    dataset_name = getattr(request, "param", None)
    return (
        awkward_dir
        if dataset_name is None
        else str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)
    )


@pytest.fixture
def large_data_paths(spark, monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-data code paths."""
    monkeypatch.setattr(sampling, "MAX_LOCAL_KEYS", 0)
    monkeypatch.setattr(splits, "FEW_ROWS", 0)
    monkeypatch.setattr(rating_blocks, "MIN_BLOCK_SHARE", 2e-5)
    monkeypatch.setattr(rating_blocks, "HOT_BLOCK_SHARE", 5e-6)
    monkeypatch.setattr(co_ratings, "BULK_HISTORY", 15)
    monkeypatch.setattr(co_ratings, "SEGMENT_RATINGS", 8)
    monkeypatch.setattr(vector_search, "REGION_ITEMS", 20)
    monkeypatch.setattr(vector_search, "SHARD_ITEMS", 12)
    monkeypatch.setattr(time_effects, "MAX_WINDOW_ROWS", 50)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 0.5)
    spark.conf.set(lookup.BROADCAST_BYTES_CONFIG_KEY, "0")
    yield
    spark.conf.unset(lookup.BROADCAST_BYTES_CONFIG_KEY)


@pytest.fixture(params=["small", "large"])
def both_paths(request):
    """Run a test once with the default thresholds and once with `large_data_paths`."""
    if request.param == "large":
        request.getfixturevalue("large_data_paths")


@pytest.fixture
def shuffled_by(spark, monkeypatch):
    """Provide a helper that returns an action's result and the bytes shuffled between cleanups."""

    def measure_shuffle_bytes(action):
        tracker = ShuffleSizeTracker(spark)
        original_release = storage._release_shuffles
        shuffle_sizes = []

        def record_and_release(df):
            shuffle_sizes.append(tracker.new_bytes())
            original_release(df)

        with monkeypatch.context() as patch:
            patch.setattr(storage, "_release_shuffles", record_and_release)
            return action(), [*shuffle_sizes, tracker.new_bytes()]

    return measure_shuffle_bytes


@pytest.fixture(scope="session", autouse=True)
def split_each_table_once():
    """Cache splits across jobs. Splitting is deterministic and is tested separately."""
    split_cache = {}

    def get_cached_splits(ratings, until):
        cache_key = (*ratings.inputFiles(), until)
        if cache_key not in split_cache:
            # Use a separate context so the splits outlive the first calling job's scratch scope.
            split_cache[cache_key] = Context().run(splits.nested_splits, ratings, until)
        return split_cache[cache_key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(common, "nested_splits", get_cached_splits)
        yield
