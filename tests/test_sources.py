"""Test text formats, output directories and change logs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratinglab.operators.totals import TOTALS_SCHEMA, roll_up_totals
from ratinglab.plans import ingest
from ratinglab.runtime import literal_table, run_concurrently
from ratinglab.sources.change_log import ChangeLog, MergedTable
from ratinglab.sources.lines import parse_movie_lines, parse_rating_lines
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import (
    ScratchSeries,
    scratch_scope,
    scratch_table,
    get_checkpoint_dir,
)
from ratinglab.sources.tables import read_table
from ratinglab.sources.triplets import (
    import_pairs,
    import_triplets,
    format_pair_lines,
    triplet_lines,
)
from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_IDS, create_ratings_df, write_tables


def create_lines_df(spark, lines):
    return literal_table(spark, [[line] for line in lines], "raw_line STRING")


def source_dir_exists(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent.exists()


def test_invalid_rating_line_reports_first_validation_error(spark):
    # Synthetic malformed lines.
    expected_errors = {
        "1::2::4": "field_count",
        "x::2::y::z": "bad_id",
        "1::2::y::z": "bad_rating",
        "1::2::9::z": "bad_ts",
        "1::2::4::5\u2028": "bad_ts",
        "1::2::9::5": "off_scale",
    }
    parsed = parse_rating_lines(
        create_lines_df(spark, [*expected_errors, "01::2::4.50::5"])
    )
    assert dict(parsed.rejected.collect()) == expected_errors
    assert_same_rows(parsed.accepted, [(1, 2, 4.5, 5)])


def test_parse_movie_lines_preserves_text(spark):
    lines = ['1::"Quoted" Film, The (1999)::A', "2::A::B (2000)::C", "3.0:: Short "]
    expected = [
        (1, '"Quoted" Film, The (1999)', "A"),
        (2, "A", "B (2000)::C"),
        (3, " Short ", ""),
    ]
    assert_same_rows(
        parse_movie_lines(create_lines_df(spark, lines)).accepted, expected
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.read_ratings, "rating_lines"),
        (ingest.read_movies, "movie_lines"),
        (ingest.read_triplets, "triplet_lines"),
    ],
)
def test_every_line_is_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path, job, table
):
    accepted_df = job(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select("raw_line")
    raw_df = read_table(spark, awkward_dir, table).select("raw_line")
    assert rejected_df.count() > 0
    assert accepted_df.count() + rejected_df.count() == raw_df.count()
    assert rejected_df.exceptAll(raw_df).isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "line"),
    [
        (ingest.read_ratings, "rating_lines", (1, "\ufeff1::2::4::5")),
        (ingest.read_movies, "movie_lines", ("\ufeff1::Film::A",)),
        (ingest.read_triplets, "triplet_lines", ("\ufeff1 2 3",)),
    ],
)
def test_byte_order_mark_is_rejected_even_on_first_line(
    spark, tmp_path, job, table, line
):
    # Synthetic lines, intentionally malformed.
    data_dir = write_tables(tmp_path / "data", {table: [(1, *line), (2, *line)]})
    assert job(spark, data_dir, str(tmp_path / "out")).isEmpty()
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert [row.raw_line for row in rejected_df.collect()] == [line[-1]] * 2


def test_triplets_and_pairs_round_trip(spark, tmp_path):
    rows = [
        (key, key, rating) for key in EDGE_CASE_IDS for rating in (4.0, 0.5, 10 / 3)
    ]
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_text(
        "triplets", triplet_lines(create_ratings_df(spark, [(1, 1, 1.0)]))
    )
    outputs.write_text("triplets", triplet_lines(create_ratings_df(spark, rows)))
    outputs.write_text("pairs", format_pair_lines(create_ratings_df(spark, rows)))
    assert_same_rows(
        import_triplets(spark, outputs.path("triplets")), rows, tolerance=0
    )
    assert_same_rows(
        import_pairs(spark, outputs.path("pairs")), [row[:2] for row in rows]
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch_table(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_output_dir_must_be_empty_or_match_job_and_source(spark, tmp_path):
    job_dir = str(tmp_path / "own")
    Outputs.of_job(spark, "study", job_dir, "january").write("numbers", spark.range(1))
    assert Outputs.of_job(spark, "study", job_dir, "january").finished() == ["numbers"]
    for job, out_dir, source in [
        ("study", job_dir, "march"),
        ("audit", job_dir, "january"),
    ]:
        with pytest.raises(FileExistsError):
            Outputs.of_job(spark, job, out_dir, source)
    with pytest.raises(FileExistsError):
        Outputs.of_job(spark, "study", str(tmp_path), "january")


def test_once_rebuilds_only_incomplete_outputs(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    incomplete_dir = Path(outputs.path("numbers"))
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("made-up remains of a stopped write")
    assert outputs.once("numbers", lambda: spark.range(3)).count() == 3
    assert outputs.once("numbers", lambda: spark.range(5)).count() == 3


def test_scratch_scope_deletes_only_tables_created_within_it(spark, tmp_path):
    before_df = scratch_table(spark.range(3))
    with scratch_scope():
        (outer_df,) = run_concurrently(spark, lambda: scratch_table(before_df))
        with pytest.raises(TimeoutError), scratch_scope():
            inner_df = scratch_table(outer_df)
            raise TimeoutError
        assert source_dir_exists(outer_df) and not source_dir_exists(inner_df)
        result_df = Outputs(spark, str(tmp_path)).write("result", outer_df)
    after_df = scratch_table(result_df)
    assert not source_dir_exists(outer_df)
    assert before_df.count() == result_df.count() == after_df.count() == 3


def test_scratch_series_retains_only_latest_table(spark):
    series = ScratchSeries()
    first_df = series.store(spark.range(3))
    second_df = series.store(first_df.selectExpr("id + 1 AS id"))
    assert not source_dir_exists(first_df)
    assert_same_rows(second_df, [[1], [2], [3]])


def test_change_log_apply_is_idempotent_and_ignores_failed_writes(spark, tmp_path):
    log = ChangeLog(Outputs(spark, str(tmp_path)), "id BIGINT")
    assert log.read().isEmpty()
    assert log.apply("first", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        log.apply(
            "second", spark.range(2).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    assert not log.apply("first", spark.range(9))
    assert log.apply("second", spark.range(1))
    assert log.labels() == ["first", "second"]
    assert_same_rows(log.read(), [[0], [0], [1]])


def test_compaction_preserves_merged_table_contents(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    table = MergedTable(
        outputs,
        TOTALS_SCHEMA,
        lambda df: roll_up_totals(df, "movie_id"),
        compact_every=2,
    )
    for batch_id in range(1, 5):
        changes_df = literal_table(
            spark, [(0, 1, 2.0), (batch_id, 1, 1.0)], TOTALS_SCHEMA
        )
        table.apply(f"change-{batch_id}", changes_df)
        single_rating_totals = [(movie, 1, 1.0) for movie in range(1, batch_id + 1)]
        assert_same_rows(
            table.read(), [(0, batch_id, 2.0 * batch_id), *single_rating_totals]
        )
    assert len(outputs.within("snapshots").finished()) == 1


def test_large_table_is_rewritten_only_when_changes_reach_its_size(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    snapshots = outputs.within("snapshots")

    def open_table():
        return MergedTable(
            outputs, TOTALS_SCHEMA, lambda df: roll_up_totals(df, "movie_id"), 3
        )

    def create_totals_df(n_movies):
        movies_df = spark.range(n_movies, numPartitions=1)
        return movies_df.selectExpr(
            "xxhash64(id) AS movie_id", "1L AS n", "2D AS total"
        )

    open_table().apply("stored", create_totals_df(20_000))
    for batch_id in range(7):
        open_table().apply(f"change-{batch_id}", create_totals_df(2))
    assert {snapshots.read(name).count() for name in snapshots.finished()} == {2}
    assert_same_rows(open_table().read().groupBy("n").count(), [(1, 19_998), (8, 2)])

    for batch_id in range(2):
        open_table().apply(f"reload-{batch_id}", create_totals_df(30_000))
    assert max(snapshots.read(name).count() for name in snapshots.finished()) == 30_000
    assert_same_rows(
        open_table().read().groupBy("n").count(), [(2, 10_000), (3, 19_998), (10, 2)]
    )


def test_merged_table_does_not_relist_history_after_opening(
    spark, tmp_path, monkeypatch
):
    outputs = Outputs(spark, str(tmp_path))
    table = MergedTable(outputs, "id BIGINT", lambda df: df.distinct(), compact_every=2)
    with monkeypatch.context() as patch:
        patch.setattr(
            Outputs, "finished", lambda _: pytest.fail("The history was listed")
        )
        for batch_id in range(4):
            table.apply(f"change-{batch_id}", spark.range(batch_id + 1))
    reopened = MergedTable(outputs, "id BIGINT", table.merge)
    assert reopened.labels() == table.labels()
    assert_same_rows(reopened.read(), spark.range(4))
