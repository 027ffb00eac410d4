"""Test that sequence packing preserves all tokens, respects limits and needs little padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratinglab.llm import jobs
from ratinglab.llm.kernels.best_fit import best_fit
from ratinglab.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from ratinglab.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

EDGE_CASE_TEXT = "It's <|endoftext|>. <|ENDOFTEXT|> 'll Ends. ÉTÉ, Éte!?' 4. a.b. x<|endoftext|> J\u030c."


def collect_sequences(packed_df):
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def create_random_lengths_df(spark, n_rows):
    rng = random.Random(0)
    lengths = [(min(int(rng.lognormvariate(6, 1)) + 1, 2048),) for _ in range(n_rows)]
    return spark.createDataFrame(lengths, "length INT")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXT,
        "a " * 63,
        "a " * 64,
        generate_text(1, 30_000, "bb"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts), resolve_tokenizer_path(name), 64
        ),
        SequenceLimits(64),
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for row in sorted(packed_df.drop("ids").collect(), key=lambda row: row.piece):
        assert row.start == 64 * row.piece == len(restored_ids[row.doc_id])
        token_ids = np.frombuffer(ids_by_sequence[row.sequence_id], "<u4")
        restored_ids[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        assert restored_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_best_fit_matches_brute_force():
    lengths = np.sort(np.random.default_rng(0).integers(1, 40, 300))[::-1]
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    capacity = np.array([64, 4, 2048])
    weights = np.array([1, 0.5, 0.25])
    residuals, expected = [], []
    for demand in demands:
        norms = [
            (weights @ ((residual - demand) / capacity) ** 2, bin_id)
            for bin_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        expected.append(min(norms)[1] if norms else len(residuals))
        residuals += [] if norms else [capacity.copy()]
        residuals[expected[-1]] -= demand
    assert best_fit(demands, capacity, weights)[0].tolist() == expected


def test_sharded_packing_has_low_padding_overhead(spark):
    sequences = collect_sequences(
        pack_pieces(create_random_lengths_df(spark, 6000), shard_pieces=2000)
    )
    assert sum(map(len, sequences)) == 6000 and max(map(sum, sequences)) <= 2048
    assert len(sequences) <= 1.005 * sum(map(sum, sequences)) / 2048


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(900).selectExpr(
        "id % 800 AS doc_id", "300 * (doc_id % 5) + 1 AS length"
    )
    shuffled_df = pieces_df.orderBy(F.hash("doc_id")).repartition(3)
    expected, actual = (
        pack_pieces(df, shard_pieces=200).collect() for df in (pieces_df, shuffled_df)
    )
    assert sorted(expected) == sorted(actual) and len(expected) == 900


def test_enforces_document_and_attention_limits(spark):
    limits = SequenceLimits(max_documents=5, attention_share=0.3)
    sequences = collect_sequences(
        pack_pieces(create_random_lengths_df(spark, 1000), limits)
    )
    assert max(map(len, sequences)) == 5
    for lengths in sequences:
        assert len(lengths) == 1 or sum(n * n for n in lengths) <= limits.capacity[2]


def test_duplicate_rows_are_distributed_across_shards(spark):
    duplicates_df = spark.range(400).select(
        F.lit(7).alias("doc_id"), F.lit(1024).alias("length")
    )
    packed_df = pack_pieces(duplicates_df, shard_pieces=100)
    shard_counts = packed_df.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(shard_counts) == 4 and sum(row["count"] for row in shard_counts) == 400


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="needs a length"):
        pack_pieces(spark.createDataFrame([(length,)], "length INT"))


def test_job_has_low_padding_overhead(spark, medium_dir):
    sequences = collect_sequences(jobs.pack_corpus(spark, medium_dir))
    assert len(sequences) <= 1.01 * sum(map(sum, sequences)) / 2048
