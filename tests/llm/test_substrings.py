"""Test anchor-based substring deduplication against a brute-force comparison of all windows."""

import random

import pytest
from pyspark.sql import functions as F

from ratinglab.llm import jobs, substrings
from ratinglab.llm.sql import read_sql
from ratinglab.llm.substrings import remove_duplicate_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    run_duckdb_query,
)


def brute_force_deduplicate(rows, width):
    """Return (doc_id, word count, removed word count, remaining text) for each (doc_id, text)."""
    tokenized_docs = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    ]
    first_doc_ids = {}
    result = []

    def extract_windows(words):
        return [
            (start, tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]

    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for _, window in extract_windows(words):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, window in extract_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return result


def assert_equals_brute_force(spark, rows, width):
    deduplicated_rows = remove_duplicate_substrings(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), width
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(WORD_PATTERN.findall(r.text)))
        for r in deduplicated_rows
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, width))


def test_detects_only_passages_of_at_least_fifty_words_at_any_offset(spark):
    rows = []
    for offset in range(26):
        for length in (49, 50, 51):
            passage = generate_text(1000 * offset + length, length)
            for prefix_length in (offset, 7):
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(len(rows), prefix_length)} {passage} end{len(rows)}",
                    )
                )
    assert {row[2] for row in brute_force_deduplicate(rows, 50)} >= {0, 50, 51}
    assert_equals_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_handles_overlapping_and_periodic_repeats(spark, monkeypatch, width):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 500)
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(150)]
    ids = [rng.randrange(-60, 60) for _ in texts[3:]]
    rows = list(zip([None, 2**63 - 1, -(2**63), *ids], texts, strict=True))
    assert_equals_brute_force(spark, rows, width)


def test_handles_edge_cases_duplicates_and_high_frequency_passage(spark):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text}",
        passage.upper(),
        f"{generate_text(3, 60)} " * 3,
    ]
    texts += [
        f"{generate_text(seed, seed % 40)}\n{passage}\t{generate_text(-seed, 5)}"
        for seed in range(10, 300)
    ]
    rows = [
        *enumerate([*texts, *[generate_text(4, 70)] * 100]),
        (-1, passage),
        (-1, passage),
    ]
    assert_equals_brute_force(spark, [*rows, (None, passage)], 50)


def test_reports_maximal_repeats_with_source_and_preserves_whitespace(spark):
    texts = ["a b c d e f", "u v w x", " one\ta b c d e\n\ntwo  three\nv w x", None]
    docs_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    source_row, _, deduplicated_row, empty_row = collect_sorted_by_id(
        remove_duplicate_substrings(docs_df, 3)
    )
    assert (source_row.text, source_row.repeats, source_row.shard) == (
        texts[0],
        [],
        "mine",
    )
    assert (deduplicated_row.text, deduplicated_row.repeats) == (
        " one\ttwo  three\n",
        [(1, 5, 0), (8, 3, 1)],
    )
    assert (empty_row.text, empty_row.n_words, empty_row.n_removed) == ("", 0, 0)
    assert remove_duplicate_substrings(docs_df.where("doc_id < 0")).collect() == []


def test_job_matches_reference_sql_and_shuffles_texts_once(spark, medium_dir, capsys):
    actual_df = jobs.repeated_passages(spark, medium_dir)
    assert_same_rows(
        actual_df,
        run_duckdb_query(medium_dir, "documents", read_sql("repeated_passages")),
    )
    actual_df.explain()
    assert (
        capsys.readouterr().out.partition("Initial Plan")[0].count("ReusedExchange")
        == 2
    )
