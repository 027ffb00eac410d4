"""Test the license scan against a brute-force comparison of every text with every template."""

import itertools
import re

import pytest

from ratinglab.llm import jobs, licenses
from ratinglab.llm.license_templates import NOTICES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {0}General Public License as published by the Free Software Foundation, either
version {1} of the License, or (at your option) any later version."""
BSD_CLAUSES = """All rights reserved. Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met:"""
LICENSE_CASES = {
    GNU_HEADER.format("", "2"): "GPL-2.0",
    GNU_HEADER.format("Affero ", "3"): "AGPL-3.0",
    GNU_HEADER.format("Affero ", "3").replace("published", "issued"): "AGPL-3.0",
    GNU_HEADER.format("Lesser ", "3"): "LGPL-3.0",
    GNU_HEADER.format("Lesser ", "2.1")
    + " Or version 2 of the GNU General Public": "LGPL-2.1",
    GNU_HEADER.format("", "3")
    + " It may meet terms of the GNU Affero General Public": "GPL-3.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "LGPL-2.1",
    BSD_CLAUSES: "BSD-2-Clause",
    f"""{BSD_CLAUSES} 3. Neither the name of the University nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission.""": "BSD-3-Clause",
    "MOZILLA PUBLIC LICENSE\n Version 1.1\n Copyright (C) ______. All Rights Reserved.": "MPL-1.1",
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": "CC0-1.0",
    "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
    "SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
    "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "Photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "CC-BY-NC-ND-4.0",
    "(c) 2020. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "The GNU General Public License is popular, and so is MIT.": None,
}


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


NOTICE_SHINGLES = [shingles(tokenize_words(notice.text)) for notice in NOTICES]


def brute_force_matches(text):
    words = tokenize_words(text)
    candidates = []
    matches = []
    text_shingles = shingles(words)
    for notice_index, (notice, notice_shingles) in enumerate(
        zip(NOTICES, NOTICE_SHINGLES, strict=True)
    ):
        n_shared = len(notice_shingles & text_shingles)
        if n_shared / len(notice_shingles) >= 0.8:
            is_verbatim = (
                f" {' '.join(tokenize_words(notice.text))} " in f" {' '.join(words)} "
            )
            candidates.append(
                (
                    notice.precedence,
                    is_verbatim,
                    n_shared / len(notice_shingles),
                    n_shared,
                    -notice_index,
                )
            )
    candidates.sort(reverse=True)
    for rank, (_, is_verbatim, containment, n_shared, negated_index) in enumerate(
        candidates
    ):
        notice_shingles, higher_ranked = NOTICE_SHINGLES[-negated_index], [
            NOTICE_SHINGLES[-candidate[-1]] for candidate in candidates[:rank]
        ]
        if is_verbatim or all(
            2 * len(notice_shingles & other) < min(len(notice_shingles), len(other))
            for other in higher_ranked
        ):
            matches.append(
                (NOTICES[-negated_index].license, -negated_index, n_shared, containment)
            )
    return matches


def assert_equals_brute_force(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force_matches(text)
        assert [tuple(match) for match in row.matches] == expected
        assert (row.license, row.containment) == (
            expected[0][::3] if expected else (None, None)
        )


def test_distinguishes_related_licenses(spark):
    expected_licenses = LICENSE_CASES | {
        notice.text: notice.license for notice in NOTICES
    }
    rows = licenses.scan_licenses(
        create_documents_df(spark, expected_licenses)
    ).collect()
    assert {row.text: row.license for row in rows} == expected_licenses
    (affero_matches,) = (
        row.matches for row in rows if row.text == GNU_HEADER.format("Affero ", "3")
    )
    assert {match.license for match in affero_matches} == {"AGPL-3.0"}


def test_notices_are_found_at_every_offset_and_after_edits(spark, both_paths):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 100_000)} All rights reserved",
        "rights reserved all",
    ]
    for seed, (_, notice, _) in enumerate(NOTICES):
        variants = (
            notice,
            "# " + notice.upper().replace(" ", "\n# "),
            replace_random_words(notice, 1, seed),
        )
        texts += [
            f"{generate_text(seed, n)} {variant} {generate_text(n, n)}"
            for variant in variants
            for n in range(4)
        ]
    texts.append(" ".join(notice.text for notice in NOTICES))
    assert_equals_brute_force(
        collect_sorted_by_id(licenses.scan_licenses(create_documents_df(spark, texts))),
        texts,
    )


@pytest.mark.parametrize("n_words", [3, 4, 5, 6, 7, 12, 17, 22])
def test_lsh_similarity_lower_bound_holds_for_allowed_edits(n_words):
    n_shingles = n_words - 2
    window_size = licenses.WINDOW_SHINGLES
    min_similarity = licenses.min_window_similarity(n_shingles, 0.8)
    assert (
        licenses.choose_banding(min_similarity, 1e-4).miss_probability(min_similarity)
        <= 1e-4
    )
    template_windows = [
        set(range(start, min(start + window_size, n_shingles)))
        for start in range(n_shingles)
    ]
    for edits in itertools.combinations_with_replacement(range(-1, n_words), 2):
        intact_shingles = {
            i for i in range(n_shingles) if not any(i <= edit < i + 3 for edit in edits)
        }
        for offset in range(
            licenses.WINDOW_STRIDE if len(intact_shingles) >= 0.8 * n_shingles else 0
        ):
            starts = range(offset - window_size, n_shingles, licenses.WINDOW_STRIDE)
            text_windows = [
                intact_shingles & set(range(start, start + window_size))
                for start in starts
            ]
            similarities = (
                len(a & b) / (window_size + len(b - a))
                for a in text_windows
                for b in template_windows
            )
            assert max(similarities) >= min_similarity


@pytest.mark.parametrize("templates", [[], [("short", "two words")]])
def test_rejects_templates_without_shingles(spark, templates):
    with pytest.raises(ValueError, match="3 words or more"):
        licenses.scan_licenses(create_documents_df(spark, []), templates)


def test_job_finds_notices_in_stored_documents(spark, medium_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    rows = collect_sorted_by_id(jobs.find_license_matches(spark, medium_dir))
    assert any(row.license for row in rows)
    assert_equals_brute_force(rows, texts)
