"""Pack tokenized documents into training sequences, splitting only those too long to fit in one.

Each sequence has three capacity limits: tokens, documents and attention cost. Pieces are sorted by
length and assigned round-robin to shards of bounded size, so every shard has the same length
distribution and wastes about one extra sequence compared with a single global packing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.llm.columns import passthrough_struct, map_texts
from ratinglab.llm.kernels.best_fit import pack_shard
from ratinglab.llm.kernels.token_pieces import cut_pieces
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.operators.ordering import number_rows
from ratinglab.sources.storage import scratch_table

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
PIECE_ORDER = ("doc_id", "copy", "piece", "ids_crc32")


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits, and the residual capacity weights used to choose a sequence.

    A piece's attention cost is its squared length. `attention_share` caps the total cost as a
    fraction of the cost of one full-length piece; a piece that exceeds the cap by itself gets its
    own sequence. `weights` apply to tokens, documents and attention, in that order. The default
    prioritises tokens, which produces the fewest sequences.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def capacity(self) -> tuple[int, int, int]:
        max_attention_cost = math.ceil(self.attention_share * self.max_tokens**2)
        return self.max_tokens, self.max_documents, max_attention_cost


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `max_tokens` ids.

    Returns `doc_id`, a zero-based `piece` index, the `start` offset in the document, `length` and
    `ids`, encoded as little-endian uint32. A null or empty text yields the single token `end_id`,
    and duplicate rows each produce their own pieces. Other columns are ignored, and empty input
    produces empty output. The `tokenizers` JSON file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    tokenize = partial(
        cut_pieces, tokenizer=tokenizer, max_tokens=max_tokens, end_id=end_id
    )
    return map_texts(docs, tokenize, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `length` must be between 1 and `limits.max_tokens`. Ties in length are broken using whichever
    `PIECE_ORDER` columns are present, so the packing is independent of row order and partitioning.
    Duplicate rows are separate pieces. Other columns are preserved unless they collide with a
    result column. Empty input produces empty output.
    """
    piece_hash = F.xxhash64(
        "length", *(name for name in PIECE_ORDER if name in pieces.columns)
    )
    keyed_pieces = scratch_table(
        pieces.select(
            passthrough_struct(pieces, "sequence_id", "offset"),
            F.col("length").cast("long").alias("length"),
            piece_hash.alias("identity"),
            F.monotonically_increasing_id().alias("twin"),
        )
    )
    has_valid_length = F.col("length").between(1, limits.max_tokens)
    n_pieces, n_valid = keyed_pieces.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece needs a length from 1 to {limits.max_tokens}")
    n_shards = max(math.ceil(n_pieces / shard_pieces), 1)
    capacity = limits.capacity
    weights = limits.weights
    output_schema = (
        StructType([keyed_pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        number_rows(keyed_pieces, ["length", "identity", "twin"], "serial")
        .select(
            "row",
            "length",
            "serial",
            (F.col("serial") % n_shards).cast("long").alias("shard"),
        )
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: pack_shard(shard, capacity, weights), output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_path: str, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Tokenize and pack `docs`, returning sequences in the `assemble_sequences` format.

    Token ids are stored once and excluded from packing, which shuffles only the piece metadata.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_path, limits.max_tokens)
    key_columns = {
        "ids_crc32": F.crc32("ids"),
        "piece_id": F.monotonically_increasing_id(),
    }
    pieces = scratch_table(pieces.withColumns(key_columns))
    assignments = pack_pieces(pieces.drop("ids"), limits).select(
        "piece_id", "sequence_id", "offset"
    )
    packed_pieces = lookup(pieces, dimension(assignments, "piece_id"))
    return assemble_sequences(packed_pieces)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
