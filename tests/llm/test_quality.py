"""Test the rule ledger's metrics and the policies and ablations based on its failure bitmask."""

from collections import Counter

import pytest

from ratinglab.llm import jobs, quality
from ratinglab.llm.sql import read_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    run_duckdb_query,
)

CLEAN_TEXT = generate_text(1, 120)
# Synthetic low-quality texts, each keyed by a rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 49),
    "repeated_phrases": " ".join([generate_text(3, 30)] * 3),
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "odd_word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "repeated_lines": CLEAN_TEXT + "\nhome" * 9,
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
}


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_repeat_words": len(repeated_positions),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


@pytest.mark.parametrize("n_partitions", [1, 24])
def test_metrics_match_brute_force(spark, n_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a b c",
        "a a a a",
        *LOW_QUALITY_TEXTS.values(),
        generate_text(4, 200_000),
    ]
    ledger_rows = collect_sorted_by_id(
        quality.build_rule_ledger(
            create_documents_df(spark, texts).repartition(n_partitions)
        )
    )
    for row, text in zip(ledger_rows, texts, strict=True):
        assert {
            name: row[name] for name in quality.MEASUREMENTS
        } == brute_force_metrics(text)


def test_each_rule_sets_its_failure_bit(spark):
    ledger_df = quality.build_rule_ledger(
        create_documents_df(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    )
    clean_row, *low_quality_rows = collect_sorted_by_id(quality.apply_policy(ledger_df))
    assert (clean_row.failure_bits, clean_row.kept, clean_row.policy_version) == (
        0,
        True,
        2,
    )
    masks = {rule.name: rule.mask for rule in quality.RULES}
    for row, name in zip(low_quality_rows, LOW_QUALITY_TEXTS, strict=True):
        assert row.failure_bits & masks[name] and not row.kept
    base_policy_rows = collect_sorted_by_id(
        quality.apply_policy(ledger_df.drop("text"), quality.BASE_POLICY)
    )
    assert [row.doc_id for row in base_policy_rows if not row.kept] == [1, 2]


def test_ablations_report_data_recovered_by_dropping_each_rule(spark):
    rules = [
        quality.Rule(bit, name, "false")
        for bit, name in [(0, "a"), (1, "b"), (62, "c")]
    ]
    rows = [(0, 5), (1, 7), (1, 7), (3, 11), (2 + (1 << 62), 13)]
    ledger_df = spark.createDataFrame(rows, "failure_bits BIGINT, n_words BIGINT")
    policies = [quality.Policy(1, tuple(rules[:2])), quality.Policy(2, tuple(rules))]
    expected = [
        (1, "a", 3, 2, 14, 0, 2),
        (1, "b", 2, 1, 13, 0, 1),
        (2, "a", 3, 2, 14, 0, 2),
        (2, "b", 2, 0, 0, 0, 1 + (1 << 62)),
        (2, "c", 1, 0, 0, 2, 2),
    ]
    assert_same_rows(quality.compute_rule_ablations(ledger_df, policies), expected)
    assert quality.compute_rule_ablations(ledger_df.limit(0)).count() == 0


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_rule_ledger(
            create_documents_df(spark, []), [quality.RULES[0]] * 2
        )


def test_job_matches_reference_sql_and_writes_ledger_and_ablations(
    spark, medium_dir, tmp_path
):
    verdicts_df = jobs.quality_verdicts(spark, medium_dir, str(tmp_path))
    assert_same_rows(
        verdicts_df,
        run_duckdb_query(medium_dir, "documents", read_sql("quality_verdicts")),
    )
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == verdicts_df.count()
    assert spark.read.parquet(str(tmp_path / "ablations")).count() == 10
