"""Test that factor fits and the jobs that run them keep peak disk usage low."""

import threading
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.kernels.arrays import compress, decompress
from ratinglab.kernels.least_squares import ModelParams
from ratinglab.operators import rating_blocks, splits
from ratinglab.operators.factorization import FactorSettings, fit_factors
from ratinglab.operators.rating_blocks import RatingBlocks
from ratinglab.operators.versions import get_latest_ratings
from ratinglab.plans import common
from ratinglab.sources.storage import checkpoint, get_checkpoint_dir
from tests.comparison import assert_same_rows
from tests.footprint import list_checkpoint_dirs
from tests.samples import generate_skewed_ratings_df

FAST_FIT_SETTINGS = FactorSettings(2, iterations=1)


class FitReached(Exception):
    """Raised to abort a job when it reaches its factor fit."""


@pytest.fixture(autouse=True)
def own_splits(monkeypatch):
    """Make jobs compute their own data splits, as they do in production."""
    monkeypatch.setattr(common, "nested_splits", splits.nested_splits)


def list_scratch_dirs(spark) -> set[Path]:
    return set(
        Path(urlparse(get_checkpoint_dir(spark)).path).glob("ratinglab/scratch-*")
    )


def probe_at_call(monkeypatch, module, function_name, probe, job):
    """Run `job` with large-data splits until it calls `function_name`, then return `probe()`."""

    def probe_and_abort(*_):
        raise FitReached(probe())

    monkeypatch.setattr(splits, "FEW_ROWS", 0)
    monkeypatch.setattr(module, function_name, probe_and_abort)
    with pytest.raises(FitReached) as exc_info:
        job()
    return exc_info.value.args[0]


def is_main_thread() -> bool:
    return threading.current_thread() is threading.main_thread()


def sum_part_file_bytes(directories) -> int:
    return sum(
        file.stat().st_size
        for directory in directories
        for file in directory.glob("part-*")
    )


@pytest.mark.parametrize(
    "values",
    [
        np.array([2**63 - 1, -(2**63), 0, -1]),
        np.array([2**31 - 1, -(2**31), 7], np.int32),
        np.array([np.nan, -0.0, np.inf, 0.1]),
        np.array([0.1, 4.5], np.float32),
        np.array([True, False]),
        np.zeros(0, np.int32),
    ],
)
def test_compression_is_lossless(values):
    restored = decompress(pa.py_buffer(compress(values)), values.dtype.type)
    assert restored.dtype == values.dtype and restored.tobytes() == values.tobytes()


def test_checkpointed_blocks_use_under_ten_bytes_per_rating(spark):
    ratings_df = generate_skewed_ratings_df(spark, 3000, 2000, 40)
    blocks = RatingBlocks(ratings_df, [ModelParams(20, 0.1)])
    dirs_before = list_checkpoint_dirs(spark)
    next(blocks.passes())
    assert (
        sum_part_file_bytes(list_checkpoint_dirs(spark) - dirs_before)
        < 10 * ratings_df.count()
    )


def test_fit_stores_residuals_once_per_side_in_single_precision(spark, monkeypatch):
    residuals_df = generate_skewed_ratings_df(spark, 3000, 2000, 40).withColumn(
        "rating", F.randn(1)
    )
    checkpoint_sizes = []
    original_pack_sides = RatingBlocks._pack_sides

    def pack_and_record_size(blocks):
        dirs_before = list_checkpoint_dirs(spark)
        packed = original_pack_sides(blocks)
        checkpoint_sizes.append(
            sum_part_file_bytes(list_checkpoint_dirs(spark) - dirs_before)
        )
        return packed

    monkeypatch.setattr(RatingBlocks, "_pack_sides", pack_and_record_size)
    model = fit_factors(residuals_df, FAST_FIT_SETTINGS)
    n_rows = residuals_df.count()
    assert max(checkpoint_sizes) < 14 * n_rows
    assert model.users.frame.agg(F.sum("n")).first()[0] == n_rows


def test_large_fit_shuffles_rating_history_in_batches(spark, monkeypatch, shuffled_by):
    ratings_df = generate_skewed_ratings_df(spark, 3000, 2000, 40)
    history_df = get_latest_ratings(
        ratings_df.withColumn("ts", F.xxhash64("movie_id", "user_id"))
    )
    _, unbatched_sizes = shuffled_by(lambda: checkpoint(history_df))
    expected = fit_factors(history_df, FAST_FIT_SETTINGS)
    monkeypatch.setattr(rating_blocks, "CHAINED_BYTES", 0)
    monkeypatch.setattr(
        rating_blocks, "BLOCK_NUMBERS", 15_000 * FAST_FIT_SETTINGS.n_factors
    )
    monkeypatch.setattr(rating_blocks, "task_slots", lambda _: 1)
    model, batched_sizes = shuffled_by(
        lambda: fit_factors(history_df, FAST_FIT_SETTINGS)
    )
    assert max(batched_sizes) < max(unbatched_sizes) / 2
    assert_same_rows(model.users.frame, expected.users.frame, tolerance=1e-4)
