"""Exact word and line statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.llm.kernels.words import MEBIBYTE, factorize, map_in_chunks, split_words

REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute word and line statistics over each full text."""
    return map_in_chunks(
        texts,
        MEBIBYTE,
        lambda chunk: _compute_word_stats(chunk) | _compute_line_stats(chunk),
    )


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocabulary = words.vocabulary
    term_ids = factorize(words.owners * len(vocabulary) + words.ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owners, np.bincount(term_ids)[term_ids])
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_repeat_words": np.bincount(
            words.owners[_is_repeated(term_ids)], minlength=len(texts)
        ),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_top_word": top_word_counts,
    }


def _is_repeated(term_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    A term id identifies a (text, word) pair, so an n-gram spanning two texts never repeats.
    """
    ngram_ids = term_ids
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids[:-1] * len(term_ids) + term_ids[offset:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(term_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    _, first_indices = np.unique(
        text_indices * len(line_ids) + line_ids, return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(text_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
