"""Tokenizes documents and splits the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import AddedToken, Tokenizer

from ratinglab.kernels.arrays import (
    concatenated_ranges,
    from_bytes,
    to_bytes,
    to_list_array,
)
from ratinglab.llm.kernels.words import (
    MEBIBYTE,
    WordCache,
    iter_chunk_slices,
    split_words,
    to_strings,
)

WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_PROBE_TEXT = " It's  Two\twords,\r\n\nor\x0b3\x0c4 é ! ? THE end?! "


class Encoder:
    """Encodes texts to token ids, caching per word when the tokenizer allows it.

    If the tokenizer drops whitespace, ignores case and splits off trailing punctuation, a text's
    ids are the concatenated ids of its word stems and punctuation suffixes. Each distinct part then
    needs encoding only once. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._endings = "".join(set(string.punctuation).difference(*added_tokens))
        self._ids = partial(_encode_text, tokenizer)
        self._cache = None
        parts = self._stems_and_endings(pa.array(_PROBE_TEXT.split()))
        part_token_ids = list(chain.from_iterable(map(self._ids, to_strings(parts))))
        if part_token_ids == self._ids(_PROBE_TEXT) and not any(
            map(str.isalpha, added_tokens)
        ):
            tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
            self._cache = WordCache(partial(_encode_words, tokenizer))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the token count per text."""
        if self._cache is None:
            ids = [np.array(self._ids(text), np.uint32) for text in to_strings(texts)]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])
        words = split_words(texts)
        parts = self._stems_and_endings(words.vocabulary).dictionary_encode()
        part_token_ids = self._cache(parts.dictionary).take(parts.indices)
        ids = pa.ListArray.from_arrays(
            part_token_ids.offsets[::2], part_token_ids.values
        )
        return ids.take(words.ids).flatten().to_numpy(), words.total(
            pc.list_value_length(ids)
        )

    def _stems_and_endings(self, words: pa.Array) -> pa.Array:
        """Split each word in two: its letters, with A-Z lower-cased, and its trailing punctuation.

        A word of any other form is returned unchanged, followed by an empty string.
        """
        stems = pc.ascii_rtrim(words, self._endings)
        ends_in_ascii_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
        is_splittable = pc.and_(pc.utf8_is_alpha(stems), ends_in_ascii_letter)
        word_lengths = pc.binary_length(words).to_numpy()
        stem_lengths = pc.binary_length(
            pc.if_else(is_splittable, stems, words)
        ).to_numpy()
        normalized = pa.chunked_array(
            [pc.if_else(is_splittable, pc.ascii_lower(words), words)]
        )
        lengths = np.stack([stem_lengths, word_lengths - stem_lengths], axis=1).ravel()
        return to_bytes(from_bytes(normalized, np.uint8), lengths).cast(pa.string())


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words in batches, delimited by a separator token that no word can contain."""
    encoded_batches = (
        _encode_text(
            tokenizer, _SEPARATOR.join([*words[start : start + WORDS_PER_CALL], ""])
        )
        for start in range(0, len(words), WORDS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(encoded_batches), np.uint32)
    is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
    return to_list_array(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


def cut_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each (`doc_id`, `text`) and yield one row per piece, with ids packed into bytes."""
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], 4 * MEBIBYTE):
            ids, counts = worker_state["encoder"](batch["text"][rows])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
            n_pieces = counts // max_tokens + 1
            text_indices = np.repeat(np.arange(len(counts)), n_pieces)
            piece_indices = concatenated_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                counts[text_indices] + 1 - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": to_bytes(ids, lengths),
                }
            )
