"""Detect licence notices anywhere in a text using only DataFrame expressions.

A notice is a tiny part of a document, so a document-level signature would never match it.
Instead, MinHash band keys are computed over short sliding windows and joined to a broadcast index
of templates. Windows and keys stream through one codegen stage and are never stored or shuffled.
Each candidate is then verified by exact containment: the fraction of its shingles in the text.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import passthrough_struct, sanitize_text
from ratinglab.llm.license_templates import NOTICES, Notice
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.runtime import literal_array, literal_table

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
MAX_TWO_ROW_BANDS = 24
MAX_INDEX_ROWS = 4_000_000

# Two notices are related if they share at least this fraction of the shorter one's shingles.
RELATED_OVERLAP_THRESHOLD = 0.5
RESULT_COLUMNS = ("license", "containment", "matches")

_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1
_MATCH_TYPE = (
    "STRUCT<license: STRING, template: INT, n_shared: INT, containment: DOUBLE>"
)
_NOTICE_TYPE = (
    "STRUCT<license: STRING, precedence: INT, phrase: STRING, shingles: ARRAY<STRING>,"
    " relatives: ARRAY<INT>>"
)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: `n_bands` band keys of `n_rows` MinHash values each."""

    n_rows: int
    n_bands: int

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two windows of this Jaccard similarity share no band key."""
        return (1 - similarity**self.n_rows) ** self.n_bands


def min_window_similarity(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between notice and template windows.

    An edit inside a notice breaks every shingle spanning it, which limits the number of edits and
    guarantees a contiguous run of intact shingles. One of the sliding windows covers most of it.
    """
    n_intact = math.ceil(min_containment * n_shingles - 1e-9)
    n_runs = (n_shingles - n_intact) // (SHINGLE_WORDS - 1) + 1
    run_length = math.ceil(n_intact / n_runs)
    n_shared = min(
        run_length,
        WINDOW_SHINGLES,
        math.ceil((run_length + WINDOW_SHINGLES - WINDOW_STRIDE) / 2),
    )
    return n_shared / (WINDOW_SHINGLES + min(n_shingles, WINDOW_SHINGLES) - n_shared)


def choose_banding(similarity: float, max_miss: float) -> Banding:
    """Choose the fewest bands that satisfy `max_miss`: two-row bands if cheap, else one-row."""

    def minimize_bands(n_rows: int) -> Banding:
        miss_prob = Banding(n_rows, 1).miss_probability(similarity)
        return Banding(
            n_rows, math.ceil(math.log(max_miss, miss_prob)) if miss_prob else 1
        )

    return (
        minimize_bands(2)
        if minimize_bands(2).n_bands <= MAX_TWO_ROW_BANDS
        else minimize_bands(1)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Notice | tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Add all `matches` in each full `text`, plus the best match's `license` and `containment`.

    `templates` are (licence, notice) pairs, with at least three words per notice. Words are
    lower-cased runs of letters and digits, so line wrapping, punctuation and comment markers are
    ignored. A match contains at least `min_containment` of the template's distinct three-word
    shingles. Whether verbatim or edited, it is missed with probability at most `max_miss`.

    Related licences differ by a word or two, and a long text may contain the shingles of several.
    Matches are therefore ranked by precedence, then verbatim first, then by containment, shared
    shingle count and index in `templates`. A non-verbatim match is dropped if a related notice
    ranks higher, since that notice better explains the shingles.

    If nothing matches, as with null or empty text, `matches` is empty and the other two columns are
    null. Each input row, including duplicates, produces one output row. Other columns are preserved
    unless they collide with a result column. Empty input produces empty output.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss < 1):
        raise ValueError("min_containment and max_miss must lie between 0 and 1")
    rows = [
        (template_id, *Notice(*template))
        for template_id, template in enumerate(templates)
    ]
    schema = "template INT, license STRING, text STRING, precedence INT"
    notices = literal_table(docs.sparkSession, rows, schema)
    notice_records = _build_notice_records(notices)
    shingle_counts = [len(notice["shingles"]) for notice in notice_records]
    if min(shingle_counts, default=0) == 0:
        raise ValueError(
            f"There must be templates, each of {SHINGLE_WORDS} words or more"
        )
    bandings = [
        choose_banding(min_window_similarity(n, min_containment), max_miss)
        for n in shingle_counts
    ]
    if (
        sum(shingle_counts) * max(banding.n_bands for banding in bandings)
        > MAX_INDEX_ROWS
    ):
        raise ValueError(
            "The templates are too long to broadcast; scan for them in several runs"
        )

    hashed_docs = docs.select(
        passthrough_struct(docs, *RESULT_COLUMNS),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    with_candidates = lookup(
        hashed_docs, dimension(_find_candidates(docs, notices, bandings), "text_hash")
    )
    verified_matches = _verify_candidates(
        sanitize_text("row.text"), F.col("candidates"), notice_records, min_containment
    )
    no_matches = F.array().cast(f"ARRAY<{_MATCH_TYPE}>")
    matches = F.when(F.col("candidates").isNotNull(), verified_matches).otherwise(
        no_matches
    )
    best_match_columns = {
        name: F.get("matches", 0)[name] for name in ("license", "containment")
    }
    with_matches = with_candidates.withColumn("matches", matches).withColumns(
        best_match_columns
    )
    return with_matches.select("row.*", *RESULT_COLUMNS)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, pos: F.concat_ws(
            " ", *(words[pos + i] for i in range(SHINGLE_WORDS))
        ),
    )


def _to_padded_phrase(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda argument so it is evaluated only once."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _build_notice_records(notices: DataFrame) -> list[dict]:
    """Build a record with the fields of `_NOTICE_TYPE` for each template."""
    words = _tokenize(sanitize_text())
    shingles = F.array_distinct(_bind_once(words, _build_shingles)).alias("shingles")
    phrase = _to_padded_phrase(words).alias("phrase")
    rows = notices.select("license", "precedence", phrase, shingles).collect()
    shingle_sets = [set(row.shingles) for row in rows]

    def find_related(target: set[str]) -> list[int]:
        overlaps = (
            len(target & other) / max(min(len(target), len(other)), 1)
            for other in shingle_sets
        )
        return [
            template_id
            for template_id, overlap in enumerate(overlaps)
            if overlap >= RELATED_OVERLAP_THRESHOLD
        ]

    return [
        {**row.asDict(), "relatives": find_related(set(row.shingles))} for row in rows
    ]


def _find_candidates(
    docs: DataFrame, notices: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Return candidate template ids by text hash, for texts with at least one band key match."""
    bands = _build_band_multipliers(bandings)
    template_band_rows = literal_array((banding.n_rows for banding in bandings), "INT")[
        F.col("template")
    ]
    index = (
        _compute_band_keys(notices, F.col("template"), bands, stride=1)
        .withColumnRenamed("owner", "template")
        .where(F.col("n_rows") == template_band_rows)
        .select("band_key", "template")
        .distinct()
    )
    return (
        _compute_band_keys(docs, F.xxhash64(sanitize_text()), bands, WINDOW_STRIDE)
        .join(F.broadcast(index), "band_key")
        .select(F.col("owner").alias("text_hash"), "template")
        .distinct()
        .groupBy("text_hash")
        .agg(F.collect_list("template").alias("candidates"))
    )


def _build_band_multipliers(bandings: Sequence[Banding]) -> Column:
    """Build the odd multipliers that permute each band's hashes. One-row bands use theirs twice."""
    rng, bands = random.Random(0), []
    for n_rows in (1, 2):
        n_bands = max(
            (banding.n_bands for banding in bandings if banding.n_rows == n_rows),
            default=0,
        )
        for _ in range(n_bands):
            multipliers = [rng.getrandbits(_HASH_BITS) | 1 for _ in range(n_rows)]
            bands.append(
                {"n_rows": n_rows, "first": multipliers[0], "second": multipliers[-1]}
            )
    return literal_array(bands, "STRUCT<n_rows: INT, first: BIGINT, second: BIGINT>")


def _compute_band_keys(
    texts: DataFrame, text_id: Column, bands: Column, stride: int
) -> DataFrame:
    """Return one row per window and band. Trailing windows are padded with the last shingle."""
    words = F.col("words")
    last_start = F.size("words") - SHINGLE_WORDS
    window_starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    )
    shingle_columns = [f"shingle_{offset}" for offset in range(WINDOW_SHINGLES)]

    def shingle_hash(offset: int) -> Column:
        pos = F.least(F.col("start") + offset, last_start)
        hashed = F.xxhash64(*(words[pos + i] for i in range(SHINGLE_WORDS)))
        return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(1).alias(shingle_columns[offset])

    def min_hash(multiplier_column: str) -> Column:
        products = (F.col(name) * F.col(multiplier_column) for name in shingle_columns)
        return F.least(*(product.bitwiseAND(_HASH_MASK) for product in products))

    band_key = F.shiftleft(min_hash("first"), _HASH_BITS).bitwiseOR(min_hash("second"))
    return (
        texts.select(text_id.alias("owner"), _tokenize(sanitize_text()).alias("words"))
        .select("owner", "words", F.explode(window_starts).alias("start"))
        .select("owner", *map(shingle_hash, range(WINDOW_SHINGLES)))
        .select("*", F.inline(bands))
        .select("owner", "n_rows", band_key.alias("band_key"))
    )


def _verify_candidates(
    text: Column, candidates: Column, notice_records: list[dict], min_containment: float
) -> Column:
    """Return the candidates that meet `min_containment`, best match first."""
    notices = literal_array(notice_records, _NOTICE_TYPE)

    def score_candidate(template_id: Column, features: Column) -> Column:
        notice = notices[template_id]
        n_shared = F.size(F.array_intersect(notice["shingles"], features["shingles"]))
        containment = n_shared / F.size(notice["shingles"])
        is_verbatim = (containment == 1) & features["phrase"].contains(notice["phrase"])
        match = F.struct(notice["license"], template_id, n_shared, containment).cast(
            _MATCH_TYPE
        )
        sort_keys = (
            notice["precedence"],
            is_verbatim.alias("exact"),
            containment,
            n_shared,
            -template_id,
        )
        return F.struct(*sort_keys, match.alias("match"))

    def rank_candidates(features: Column) -> Column:
        entries = F.transform(
            candidates, lambda template_id: score_candidate(template_id, features)
        )
        qualifying = F.filter(
            entries, lambda entry: entry["match"]["containment"] >= min_containment
        )
        return F.sort_array(qualifying, asc=False)

    def drop_redundant_matches(entries: Column) -> Column:
        def should_keep(entry: Column, pos: Column) -> Column:
            higher_ranked_ids = F.slice(entries, 1, pos)["match"]["template"]
            related_ids = notices[entry["match"]["template"]]["relatives"]
            return entry["exact"] | ~F.arrays_overlap(higher_ranked_ids, related_ids)

        return F.filter(entries, should_keep)["match"]

    def extract_features(words: Column) -> Column:
        candidate_shingles = F.flatten(
            F.transform(
                candidates, lambda template_id: notices[template_id]["shingles"]
            )
        )
        shingles = F.array_intersect(_build_shingles(words), candidate_shingles)
        return F.struct(
            shingles.alias("shingles"), _to_padded_phrase(words).alias("phrase")
        )

    return _bind_once(
        _bind_once(_bind_once(_tokenize(text), extract_features), rank_candidates),
        drop_redundant_matches,
    )
