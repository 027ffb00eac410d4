"""Quality filtering based on a ledger of rule failure bitmasks.

The corpus is scanned once. The ledger stores each document's metrics and one bit per rule, so
policy changes and rule ablations read only a few numeric columns instead of rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import sanitize_text, with_arrow_fields
from ratinglab.llm.kernels.text_measures import measure_texts
from ratinglab.runtime import literal_array

MAX_RULES = 63
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "n_top_word",
    "n_lines",
    "n_dup_lines",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Stored ledgers rely on `bit`, so never reuse one."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def failures(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(F.lit(self.mask).cast("long"))

    def keeps(self) -> Column:
        """Return whether a ledger row passes every rule in this policy."""
        return self.failures() == 0


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(4, "mostly_capitals", "100 * n_upper_words > 50 * n_words"),
    Rule(5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(7, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
)
BASE_POLICY = Policy(1, RULES[:2])
CURRENT_POLICY = Policy(2, RULES)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the `MEASUREMENTS` for each full `text`, and `failure_bits` with one bit per failed rule.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_repeat_words` the words in trigrams that occur more than once, and
    `n_top_word` the occurrences of the most frequent word. Lines are split on `\\n` and blank lines
    are ignored; `n_dup_lines` counts those that duplicate an earlier line.

    All metrics are 0 for null or empty text. Each row, including duplicates, is evaluated
    independently without a shuffle. Other columns are preserved unless they collide with a result
    column. Empty input produces empty output.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits) & set(range(MAX_RULES))) < len(bits):
        raise ValueError(f"Each rule needs a bit of its own below {MAX_RULES}")
    with_metrics = with_arrow_fields(
        docs, measure_texts, dict.fromkeys(MEASUREMENTS, "BIGINT"), sanitize_text()
    )
    failure_masks = (
        F.when(F.expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    )
    failure_bits = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), failure_masks, F.lit(0).cast("long")
    )
    return with_metrics.withColumn("failure_bits", failure_bits)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute, per policy and rule, what the rule rejects and what removing it would recover.

    `n_failed` documents fail the rule. `n_recovered` of them, totalling `words_recovered` words,
    fail no other rule in the policy. `implied_bits` marks the other rules that every failing
    document also fails, making this one redundant, and `overlap_bits` those that at least one
    fails. Both are null if no document fails the rule. An empty ledger produces no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = literal_array(
        (
            {"policy_version": policy.version, "policy": policy.mask, "rule": rule.name}
            | {"mask": rule.mask}
            for policy in policies
            for rule in policy.rules
        ),
        "STRUCT<policy_version: INT, policy: BIGINT, rule: STRING, mask: BIGINT>",
    )
    failures = F.col("failure_bits").bitwiseAND(F.col("policy"))
    fails_rule = failures.bitwiseAND(F.col("mask")) != 0
    other_failures = F.when(fails_rule, failures.bitwiseXOR(F.col("mask")))
    return (
        pattern_counts.select("*", F.inline(policy_rules))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(other_failures == 0, F.col("n_docs")).otherwise(0)).alias(
                "n_recovered"
            ),
            F.sum(F.when(other_failures == 0, F.col("n_words")).otherwise(0)).alias(
                "words_recovered"
            ),
            F.bit_and(other_failures).alias("implied_bits"),
            F.bit_or(other_failures).alias("overlap_bits"),
        )
    )
