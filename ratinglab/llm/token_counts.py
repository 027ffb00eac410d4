"""Counts WordPiece tokens without materialising them.

The vocabulary is compiled into a trie with failure links, each storing the number of tokens it
pops. Each word is then scanned once from left to right, keeping only a running count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ratinglab.llm.columns import sanitize_text, with_arrow_fields
from ratinglab.llm.kernels.word_pieces import build_automaton, count_texts

RESULT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_word_list(cls, path: str, prefix: str = "##") -> Vocabulary:
        """Load a file with one piece per line, where `prefix` marks continuation pieces."""
        pieces = set(Path(path).read_text(encoding="utf-8").split("\n")) - {""}
        continuing = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        unprefixed = frozenset(piece.removeprefix(prefix) for piece in continuing)
        return cls(frozenset(pieces - continuing), unprefixed)

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model's text pieces. Any single-character piece may start a word."""
        model = SentencePieceProcessor(model_file=str(path))
        pieces = {
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        continuing = {
            piece for piece in pieces if not piece.startswith(_WORD_START_MARKER)
        }
        initial = {piece[1:] for piece in pieces - continuing} - {""}
        characters = {piece for piece in continuing if len(piece) == 1}
        return cls(frozenset(initial | characters), frozenset(continuing))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full `text`.

    Words are split on ASCII whitespace, have no length limit, and are tokenized by greedy longest
    match. A word that cannot be tokenized counts as one unknown token. All counts are 0 for null or
    empty text. Each row is processed independently without a shuffle. Other columns are preserved
    unless they collide with a result column. Empty input produces empty output.
    """
    automaton = build_automaton(
        sorted(vocabulary.initial), sorted(vocabulary.continuing)
    )
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        {"automaton": automaton}
    )
    fields = dict.fromkeys(RESULT_COLUMNS, "BIGINT")
    return with_arrow_fields(
        docs,
        partial(count_texts, automaton=broadcast_automaton),
        fields,
        sanitize_text(),
    )
