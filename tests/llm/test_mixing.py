"""Test that mix targets respect the weights and upsampling cap, and sampling approximates them."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratinglab.llm import jobs
from ratinglab.llm.mixing import Mixture, explode_copies, plan_mix
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_sorted_by_id

DOC_COUNTS_BY_SOURCE = {
    "hot": 900,
    "B": 12,
    "a": 200,
    "é": 30,
    "\U0001f600": 150,
    "\uff21": 3,
    None: 120,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = [
        source for source, n_docs in DOC_COUNTS_BY_SOURCE.items() for _ in range(n_docs)
    ]
    rows = [
        (doc_id, "w " * rng.randint(0, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (-1, None, None, "void"), (-2, "", None, "a")], DOCUMENT_SCHEMA
    )


def reference_capped_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        size_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_redistributes_excess_budget_and_meets_targets(docs, both_paths):
    plan_rows = collect_sorted_by_id(plan_mix(docs))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        assert row.size == len((row.text or "").split())
        assert math.floor(row.rate) <= row.n_copies <= min(math.ceil(row.rate), 3)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.n_copies
    targets = reference_capped_targets(source_sizes)
    assert len(plan_rows) == docs.count()
    assert {row.source: row.source_size for row in plan_rows} == dict(source_sizes)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    plan_rows = collect_sorted_by_id(plan_mix(docs))
    assert collect_sorted_by_id(plan_mix(docs.repartition(5))) == plan_rows
    assert collect_sorted_by_id(plan_mix(docs, Mixture(seed=100))) != plan_rows


@pytest.mark.parametrize("n_sources", [1, 4000, 20_000])
def test_extra_copy_probability_matches_fractional_part_of_rate(spark, n_sources):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"id % {n_sources} AS source"
    )
    plan_df = plan_mix(docs_df, Mixture([1.0], budget=1.3), size=F.lit(1))
    copy_counts = dict(explode_copies(plan_df).groupBy("copy").count().collect())
    assert copy_counts == {0: 20_000, 1: pytest.approx(6000, abs=260)}


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = spark.range(12_000).selectExpr("id AS doc_id", "id DIV 3 AS source")
    plan_df = plan_mix(
        docs_df, Mixture([1.0], budget=0.4), size=F.expr("pow(10, doc_id % 3)")
    )
    rates_by_size = dict(plan_df.groupBy("size").avg("n_copies").collect())
    assert rates_by_size == pytest.approx({1: 0.4, 10: 0.4, 100: 0.4}, abs=0.03)


def test_named_weights_exclude_unlisted_sources(docs):
    mixed_df = explode_copies(plan_mix(docs, Mixture({"a": 1, None: 1})))
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "a": 3 * 201,
        None: 3 * 120,
    }


def test_job_approximately_preserves_total_word_count(spark, medium_dir):
    input_words, sampled_words = (
        jobs.plan_source_mix(spark, medium_dir)
        .agg(F.sum("size"), F.sum("taken"))
        .first()
    )
    assert sampled_words == pytest.approx(input_words, rel=0.01)
