"""Test near-duplicate components against an all-pairs comparison of full shingle sets."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import components, jobs, near_duplicates
from ratinglab.llm.kernels import sketches
from ratinglab.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from ratinglab.llm.rare_shingles import split_large_groups
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def generate_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def brute_force_clusters(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common and 100 * n_common >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_common
        ):
            low, high = sorted([labels[a], labels[b]])
            labels |= {
                doc_id: low
                for doc_id in labels
                if low != high and labels[doc_id] == high
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_handles_edge_cases_chains_and_threshold_boundary(spark, both_paths):
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 500, 1),
    ]
    texts += [generate_numbered_words(0, 104), generate_numbered_words(0, 79)]
    texts += [generate_numbered_words(200, 304), generate_numbered_words(200, 278)]
    texts += [
        generate_numbered_words(start, start + 100) for start in range(1300, 1000, -10)
    ]
    texts += ["a b c d e a b c d", "c d e a b c d e a b c"]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert [row[3] for row in expected[24:28]] == [True, False, True, True]
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, texts)), expected
    )


@pytest.mark.parametrize("n_anchors", [0, 4])
def test_groups_exceeding_block_size_match_brute_force(spark, monkeypatch, n_anchors):
    monkeypatch.setattr(components, "MAX_BLOCK_WEIGHT", 16)
    monkeypatch.setattr(components, "N_ANCHORS", n_anchors)
    base = generate_text(2, 150)
    variants = [replace_random_words(base, 1 + seed % 8, seed) for seed in range(120)]
    texts = [
        *variants,
        *(replace_random_words(text, 1, 999) for text in variants[7::8]),
        *[base] * 80,
    ]
    texts += [f"{generate_text(3, 60)} {generate_text(seed, 12)}" for seed in range(50)]
    random.Random(0).shuffle(texts)
    actual_df = near_duplicate_components(create_documents_df(spark, texts))
    assert_same_rows(actual_df, brute_force_clusters(dict(enumerate(texts))))


def generate_templated_page(page_id, n_unique_words):
    """Return 100 template words followed by words unique to this page.

    Two pages are near duplicates if they have at most 32 unique words combined.
    """
    return f"{generate_numbered_words(0, 100)} {generate_numbered_words(1000 * page_id, 1000 * page_id + n_unique_words)}"


def test_large_group_of_templated_pages_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_BLOCK_WEIGHT", 16)
    texts = [
        generate_templated_page(page_id, 22 + page_id % 40) for page_id in range(1, 200)
    ]
    texts += [replace_random_words(texts[i], 1, i) for i in range(0, 60, 5)]
    texts += [
        generate_templated_page(300, 10),
        generate_templated_page(301, 16),
        texts[9] + " one more",
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 15 < sum(not row[3] for row in expected) < 30
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, texts)), expected
    )


def test_split_large_groups_returns_only_candidate_documents(spark):
    texts = [
        generate_templated_page(page_id, 17 + page_id % 9) for page_id in range(1, 3000)
    ]
    texts += [texts[5] + " again", texts[6] + " again"]
    cliques = {len(texts) - 1: 6}
    rows = [
        (7, doc_id, text, 1.0, cliques.get(doc_id, doc_id))
        for doc_id, text in enumerate(texts)
    ]
    large_group_df = spark.createDataFrame(
        rows, ["group", "doc_id", "payload", "weight", "clique"]
    )
    assert sorted(
        row.doc_id for row in split_large_groups(large_group_df, 5, 75).collect()
    ) == [5, 2999]


def test_candidate_groups_split_chains_by_bucket_and_keep_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_BLOCK_WEIGHT", 16)
    chain = range(200)
    dense_cluster = range(1000, 1200)
    pair = range(2000, 2002)
    buckets = [
        *itertools.pairwise(chain),
        dense_cluster[:180],
        dense_cluster[20:],
        pair,
    ]
    component_rows = [
        (doc_id, ids[0]) for ids in (chain, dense_cluster, pair) for doc_id in ids
    ]
    bucket_rows = [
        (doc_id, bucket_id) for bucket_id, ids in enumerate(buckets) for doc_id in ids
    ]
    groups_df = components.choose_candidate_groups(
        spark.createDataFrame(component_rows, "doc_id BIGINT, component_id BIGINT"),
        spark.createDataFrame(bucket_rows, "doc_id BIGINT, group BIGINT"),
    )
    actual_df = groups_df.groupBy("group").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    expected = [*itertools.pairwise(chain), dense_cluster, pair]
    assert sorted(row.ids for row in actual_df.collect()) == list(map(list, expected))


def test_sliding_window_chain_splits_only_below_threshold(
    spark, monkeypatch, both_paths
):
    monkeypatch.setattr(components, "MAX_BLOCK_WEIGHT", 16)
    # A 13-word shift gives 76% Jaccard similarity; a 14-word shift gives just under 75%.
    starts = itertools.accumulate(14 if i % 100 == 0 else 13 for i in range(400))
    texts = [generate_numbered_words(start, start + 100) for start in starts]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert sum(row[3] for row in expected) == 4
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, texts)), expected
    )


def test_duplicate_ids_do_not_group_unrelated_documents(spark, monkeypatch):
    compared_groups = set()

    def spy_link_within_groups(members_df, *args):
        groups = members_df.groupBy("group").agg(F.collect_set("doc_id")).collect()
        compared_groups.update(frozenset(ids) for _, ids in groups)
        return components.link_within_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", spy_link_within_groups)
    rows = [(n, generate_numbered_words(1000 * n, 1000 * n + 100)) for n in range(20)]
    rows.append((20, generate_numbered_words(0, 99)))
    rows += [(n, f"{text} revised" if n % 2 else text) for n, text in rows]
    actual_df = near_duplicate_components(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    )
    assert_same_rows(
        actual_df.select("doc_id", "component_id"), [(n, n % 20) for n, _ in rows]
    )
    assert compared_groups == {frozenset([0, 20])}


def test_long_shuffled_chain_forms_single_component(spark):
    ids = random.Random(0).sample(range(-(10**12), 10**12), 300)
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(ids), (1, 2)], "doc_id BIGINT, root BIGINT"
    )
    expected = [*((doc_id, min(ids)) for doc_id in ids), (1, 1), (2, 1)]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_chain_requiring_many_iterations_forms_single_component(spark):
    edges_df = spark.range(70_000).selectExpr("id + 1 AS doc_id", "id AS root")
    sizes_df = components.connected_components(edges_df).groupBy("component_id").count()
    assert_same_rows(sizes_df, [(0, 70_001)])


@pytest.mark.parametrize("n_common", [100, 150, 180, 196])
def test_odd_sketches_estimate_high_similarities(n_common):
    starts = range(0, 200_000, 1000)
    texts = [
        generate_numbered_words(start, start + 4 + n)
        for start in starts
        for n in (200, n_common)
    ]
    odd_sketches = sketches.odd_sketches(
        sketches.minhash_signatures(*sketches.shingle_sets(pa.array(texts), 5))
    )
    distances = np.bitwise_count(odd_sketches[::2] ^ odd_sketches[1::2]).sum(axis=1)
    n_bits = sketches.SKETCH_BITS
    estimates = 1 + n_bits / (4 * sketches.N_SAMPLES) * np.log(
        1 - 2 * distances / n_bits
    )
    assert (
        estimates.mean() == pytest.approx(n_common / 200, abs=0.01)
        and estimates.std() < 0.05
    )
    pass_rate = (distances <= SimilaritySettings().max_sketch_distance).mean()
    assert pass_rate == 1 if n_common >= 150 else pass_rate < 0.1


def test_lsh_banding_meets_false_negative_bound():
    n_bands, n_rows = SimilaritySettings().banding
    assert (
        1 - 0.75**n_rows
    ) ** n_bands <= 3e-6 and n_bands * n_rows <= sketches.N_SAMPLES


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    duplicate_text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [
        (5, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, other_text),
        (None, other_text),
        (6, None),
        (7, None),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "aa", None) for row in rows], DOCUMENT_SCHEMA
    )
    expected = [(*row, "aa", None) for row in rows[2:]]
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_job_matches_brute_force(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_same_rows(
        jobs.find_near_duplicates(spark, small_dir),
        brute_force_clusters(dict(docs_df.collect())),
    )
