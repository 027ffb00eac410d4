"""Test the automaton's token counts against greedy longest-match tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from ratinglab.llm import jobs
from ratinglab.llm.kernels import words
from ratinglab.llm.kernels.word_pieces import build_automaton, count_pieces
from ratinglab.llm.tables import resolve_tokenizer_path
from ratinglab.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    create_documents_df,
)

VOCAB_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_tokens_greedy(initial, continuing, word):
    start = count = 0
    while start < len(word):
        vocabulary = continuing if start else initial
        match_lengths = [
            len(piece) for piece in vocabulary if word.startswith(piece, start)
        ]
        if not match_lengths:
            return 0
        start, count = start + max(match_lengths), count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.sampled_from(["", "ab", "abc"]),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_tokenization(initial, continuing, letters, word):
    initial = initial | set(letters)
    continuing = continuing | set(letters)
    automaton = build_automaton(initial, continuing)
    assert count_pieces(automaton, word) == count_tokens_greedy(
        initial, continuing, word
    )


def test_handles_edge_cases_and_unknown_words(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text(
        "a\nabcdx\n##b\n##c\n##cdy\n##dz\nx\n##xxx\n##x\n"
    )
    vocabulary = Vocabulary.from_word_list(tmp_path / "pieces.txt")
    texts = ["abcdz abcz a", *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        count_tokens(create_documents_df(spark, texts), vocabulary)
    )
    assert (rows[0].n_words, rows[0].n_tokens, rows[0].n_unknown) == (3, 6, 1)
    for row, text in zip(rows, texts, strict=True):
        doc_words = WORD_PATTERN.findall(text or "")
        counts = [
            count_tokens_greedy(vocabulary.initial, vocabulary.continuing, word)
            for word in doc_words
        ]
        assert (row.n_tokens, row.n_unknown) == (
            sum(counts) + counts.count(0),
            counts.count(0),
        )


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "MAX_CACHED_BYTES", 30)
    cache = words.WordCache(
        lambda uncached_words: pa.array(map(len, uncached_words), pa.int32())
    )
    for vocabulary in (["a", "bb"], ["ccc", "a", "dddd"], [], ["bb", "dddd"]):
        actual = cache(pa.array(vocabulary, pa.string()))
        assert actual.to_pylist() == list(map(len, vocabulary))


def test_job_matches_wordpiece_tokenizer(spark, small_dir):
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    )
    pieces = [
        "[UNK]",
        *vocabulary.initial,
        *(f" {piece}" for piece in vocabulary.continuing),
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        unk_token="[UNK]",
        continuing_subword_prefix=" ",
        max_input_chars_per_word=10**6,
    )
    docs = collect_sorted_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"))
    expected = [
        sum(len(model.tokenize(word)) for word in WORD_PATTERN.findall(row.text))
        for row in docs
    ]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(jobs.count_document_tokens(spark, small_dir))
    ] == expected
