"""Test that resumed and rerun jobs produce the same rows as a single uninterrupted run."""

from contextlib import contextmanager

import pytest
from ratinglab.plans import upkeep
from ratinglab.registry import JOBS
from ratinglab.sources.outputs import Outputs
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import generate_edge_case_tables, write_tables


@contextmanager
def stopped_after(output):
    """Make the job fail just after it has written the output whose path ends in `output`."""
    original_write = Outputs.write

    def write_then_fail(self, name, *args):
        written_df = original_write(self, name, *args)
        if self.path(name).endswith(output):
            raise RuntimeError("made-up stop")
        return written_df

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Outputs, "write", write_then_fail)
        yield


def get_marker_mtimes(directory, pattern="**/_SUCCESS"):
    return {marker: marker.stat().st_mtime_ns for marker in directory.glob(pattern)}


@pytest.mark.parametrize(
    ("name", "output"),
    [
        ("upsert_ratings", "delivery-2"),
        ("refresh_movie_effects", "delivery-1"),
    ],
)
def test_resumed_job_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name, output
):
    with stopped_after(output):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    committed_mtimes = get_marker_mtimes(tmp_path, "*/changes/*/_SUCCESS")
    assert committed_mtimes
    assert_matches_sql(JOBS[name](spark, awkward_dir, str(tmp_path)), awkward_dir, name)
    assert committed_mtimes.items() < get_marker_mtimes(tmp_path).items()


def test_upsert_ratings_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    last_batch = [line for line in tables["rating_lines"] if line[1] == 3]
    upkeep.upsert_ratings(
        spark, write_tables(data_dir, tables | {"rating_lines": last_batch}), out_dir
    )
    merged_df = upkeep.upsert_ratings(spark, write_tables(data_dir, tables), out_dir)
    assert_matches_sql(merged_df, awkward_dir, "upsert_ratings")


def test_upsert_movies_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = upkeep.upsert_movies(spark, awkward_dir, str(tmp_path)).collect()
    rerun_df = upkeep.upsert_movies(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, [(*row[:3], "unchanged") for row in initial_rows])
