"""Test column-adding operators on empty input, duplicate rows, nulls and column name conflicts."""

import re

import pytest
from pyspark.sql import functions as F

from ratinglab.llm.html_extraction import extract_main_text
from ratinglab.llm.language_id import (
    TrainingSettings,
    fit_language_model,
    identify_languages,
)
from ratinglab.llm.licenses import scan_licenses
from ratinglab.llm.mixing import plan_mix
from ratinglab.llm.packing import pack_pieces
from ratinglab.llm.quality import apply_policy, build_rule_ledger
from ratinglab.llm.token_counts import Vocabulary, count_tokens
from ratinglab.llm.url_filter import UrlModel, classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA

SINGLE_STEP_TRAINING = TrainingSettings(n_steps=1)
OPERATORS = {
    "quality": lambda df: apply_policy(build_rule_ledger(df)),
    "mixing": plan_mix,
    "urls": lambda df: classify_urls(df, UrlModel((0.5, -0.5), 0.0)),
    "extraction": extract_main_text,
    "packing": pack_pieces,
    "licenses": scan_licenses,
    "tokens": lambda df: count_tokens(df, Vocabulary(frozenset("A"), frozenset("l"))),
    "language": lambda df: identify_languages(
        df, fit_language_model(df, SINGLE_STEP_TRAINING)
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    populated_row = (
        1,
        "All rights reserved",
        "en",
        "web",
        "http://a.test/",
        "<p>Hello",
        3,
    )
    schema = f"{DOCUMENT_SCHEMA}, url STRING, html STRING, length INT"
    return spark.createDataFrame(
        [populated_row, populated_row, (*[None] * 6, 1)], schema
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(rows, name):
    baseline_df = OPERATORS[name](rows)
    wide_df = OPERATORS[name](
        rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    )
    assert baseline_df.count() == 3
    assert_same_rows(wide_df.select(baseline_df.columns), baseline_df)
    extra_cols = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in baseline_df.columns
    ]
    assert sorted(wide_df.columns) == sorted(baseline_df.columns + extra_cols)
    assert {row[column] for row in wide_df.collect() for column in extra_cols} == {
        "mine"
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(rows, name):
    assert OPERATORS[name](rows.where("length < 0")).collect() == []
    assert OPERATORS[name](rows.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["mixing", "urls", "licenses"])
def test_native_operators_avoid_python_udfs_and_cross_joins(rows, name, capsys):
    OPERATORS[name](rows).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", ["quality", "tokens", "language"])
def test_filter_on_computed_column_evaluates_udf_once_without_shuffle(
    rows, name, capsys
):
    result_df = OPERATORS[name](rows)
    result_df.where(F.col(result_df.columns[-2]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
