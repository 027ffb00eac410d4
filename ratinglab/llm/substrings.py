"""Cross-document substring deduplication using fixed-block anchors.

Any span of 2b - 1 words contains a full block of b words that starts at a multiple of b. So:

1. Index each document's non-overlapping blocks, and probe the index with every rolling window of
   b words.
2. Extend both sides of each hit to the required duplicate length, for every left/right split.
   Extensions are matched by fingerprint rather than pairwise, so the cost is linear rather than
   quadratic in the number of documents that share a passage.
3. Merge consecutive matching extensions into maximal duplicate spans and remove them.

Documents are shuffled once into bounded-size shards, and hashes are grouped by bucket. Each shard
emits each distinct hash once, which avoids hot keys. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.llm.columns import passthrough_struct, sanitize_text
from ratinglab.llm.kernels import block_anchors
from ratinglab.llm.kernels.words import MEBIBYTE
from ratinglab.runtime import shuffle_partitions, task_slots

RESULT_COLUMNS = ("text", "n_words", "n_removed", "repeats")
SHARD_BYTES = 6 * MEBIBYTE
MAX_SHARDS_PER_TASK = 8


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each full `text` every span of `min_words` words also found in a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation, using fingerprints of at
    least 64 bits. Duplicates are detected on the original input, so the first document containing a
    passage keeps it and repetition within a document is allowed. Remaining text keeps its spacing.
    Also adds the input's `n_words`, `n_removed`, and `repeats`: each span's zero-based `start` word,
    `n_words`, and the `source_id` of its first occurrence. Spans from different sources may overlap.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    and rows with a null ID are excluded from matching. Returns one row per input row, so empty
    input produces empty output. Other columns are preserved unless they collide with a result column.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    spark = docs.sparkSession
    input_df = docs.select(
        passthrough_struct(docs, *RESULT_COLUMNS),
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
    )
    n_bytes = input_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_shards = max(math.ceil(n_bytes / SHARD_BYTES), task_slots(spark))
    n_tasks = min(
        n_shards, max(shuffle_partitions(spark), n_shards // MAX_SHARDS_PER_TASK)
    )
    search = block_anchors.AnchorSearch(min_words, n_buckets=n_shards)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_tasks, key).groupBy(key)

    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
    shards = repartition_and_group(input_df.withColumn("shard", shard), "shard")

    def cogroup_with_shards(
        matches: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        cogrouped = shards.cogroup(repartition_and_group(matches, "shard"))
        return cogrouped.applyInArrow(
            lambda shard_docs, shard_matches: kernel(shard_docs, shard_matches), schema
        )

    probes = shards.applyInArrow(
        lambda shard_docs: search.probes(shard_docs), block_anchors.PROBE_SCHEMA
    )
    hits = repartition_and_group(probes, "bucket").applyInArrow(
        block_anchors.hits, block_anchors.HIT_SCHEMA
    )
    extensions = cogroup_with_shards(
        hits, search.extensions, block_anchors.EXTENSION_SCHEMA
    )
    sources = repartition_and_group(extensions, "bucket").applyInArrow(
        block_anchors.first_holders, block_anchors.SOURCE_SCHEMA
    )
    result_schema = StructType(
        [input_df.schema["row"], *StructType.fromDDL(block_anchors.CUT_SCHEMA)]
    )
    return cogroup_with_shards(sources, search.cut, result_schema).select(
        "row.*", *RESULT_COLUMNS
    )
