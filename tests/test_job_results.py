"""Test that every job with a reference SQL query matches that query's result."""

import pytest

from ratinglab.registry import JOBS, load_sql_definitions
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in load_sql_definitions()]


@pytest.fixture
def explain_every_step(spark, monkeypatch):
    """Print the physical plan before each DataFrame write, checkpoint or collect."""
    dataframe_cls = type(spark.range(0))

    def with_explain(action):
        def wrapper(df, *args):
            df.explain()
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_explain(dataframe_cls.write.fget))
    )
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, with_explain(getattr(dataframe_cls, name))
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_and_avoids_slow_operators(
    spark, data_dir, name, explain_every_step, capsys
):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
