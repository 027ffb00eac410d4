"""Measures the fraction of a text's byte trigrams that are common in a model's training data.

A trigram is one byte of a letter plus its two neighbours. Non-letter ASCII is treated as blank.
"""

from __future__ import annotations

import numpy as np

# A language's common trigrams are the smallest set covering this fraction of its occurrences.
COMMON_TRIGRAM_COVERAGE = 0.98

_BYTES = np.arange(256, dtype=np.uint32)
_LETTERS = np.where(
    ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128), _BYTES, 0
)


def find_common_trigrams(windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the trigrams common in at least one language, given rows of lower-case bytes."""
    common_trigrams = []
    for label in np.unique(labels):
        trigrams, is_letter = _extract_trigrams(windows[labels == label])
        distinct, counts = np.unique(trigrams[is_letter], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        n_preceding = np.cumsum(counts[order]) - counts[order]
        common_trigrams.append(
            distinct[order[n_preceding < COMMON_TRIGRAM_COVERAGE * counts.sum()]]
        )
    return np.unique(np.concatenate(common_trigrams))


def compute_trigram_coverage(
    windows: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
    common_trigrams: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each text's trigrams in `common_trigrams`, or 0 if it has none."""
    is_common = np.zeros(1 << 24, bool)
    is_common[common_trigrams] = True
    trigrams, is_letter = _extract_trigrams(windows)
    n_common, n_total = (
        np.bincount(text_indices, np.count_nonzero(mask, axis=1), n_texts)
        for mask in (is_common.take(trigrams), is_letter)
    )
    return n_common / np.maximum(n_total, 1)


def _extract_trigrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = np.pad(_LETTERS.take(windows), ((0, 0), (1, 1)))
    middle = letters[:, 1:-1]
    return letters[:, :-2] << 16 | middle << 8 | letters[:, 2:], middle > 0
