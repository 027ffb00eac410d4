"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets are deduplicated first, so copies add no further work.
2. Documents that share a band key are candidates. The Hamming distance between their odd sketches,
   128 bytes each, estimates their similarity and prunes clearly dissimilar pairs.
3. The remaining pairs form candidate components. Only their texts are shuffled, and links are
   verified on the full shingle sets: across the whole component, or per bucket for chains.
4. Large groups of similar but unlinked texts are first split by their rarest shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import passthrough_struct, select_id_and_text, map_texts
from ratinglab.llm.components import (
    choose_candidate_groups,
    connected_components,
    link_whole_groups,
    link_within_groups,
)
from ratinglab.llm.kernels import sketches
from ratinglab.llm.kernels.sketches import N_SAMPLES, SKETCH_BITS
from ratinglab.llm.rare_shingles import split_large_groups
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.sources.storage import scratch_table

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")
TEXT_BYTES_PER_WEIGHT = 4096
_SIGNATURE_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, bands ARRAY<BIGINT>, sketch BINARY"


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose word-shingle Jaccard similarity reaches `min_percent`.

    LSH misses a pair exactly at the threshold with probability at most `max_miss`, and more
    similar pairs far less often. The sketch distance may exceed its expected value at the
    threshold by `sketch_margin` standard deviations.
    """

    shingle_words: int = 5
    min_percent: int = 75
    max_miss: float = 3e-6
    sketch_margin: float = 5.0

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (band count, rows per band) that satisfies `max_miss`."""
        for n_rows in range(16, 0, -1):
            miss_prob = 1 - (self.min_percent / 100) ** n_rows
            if miss_prob ** (N_SAMPLES // n_rows) <= self.max_miss:
                return (
                    math.ceil(math.log(self.max_miss, miss_prob)) if miss_prob else 1
                ), n_rows
        raise ValueError(
            f"{N_SAMPLES} samples cannot find pairs of {self.min_percent}% so surely"
        )

    @property
    def max_sketch_distance(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        Matching samples cancel in the XOR, and each mismatch flips two random bits.
        """
        mismatch_prob = 1 - self.min_percent / 100

        def parity_bias(n_bits: int) -> float:
            return (
                1 - mismatch_prob + mismatch_prob * (1 - 2 * n_bits / SKETCH_BITS) ** 2
            ) ** N_SAMPLES

        mean = SKETCH_BITS * (1 - parity_bias(1)) / 2
        variance = (
            SKETCH_BITS
            * (
                1
                + (SKETCH_BITS - 1) * parity_bias(2)
                - SKETCH_BITS * parity_bias(1) ** 2
            )
            / 4
        )
        return math.ceil(mean + self.sketch_margin * math.sqrt(max(variance, 0)))


def near_duplicate_components(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    The full `text` is split into words on ASCII whitespace, with A-Z lower-cased. A text shorter
    than the shingle width forms one shingle. A null text or one with no words has no shingles and
    is never linked. Shingles are compared by 64-bit hash. `component_id` is the smallest id in the
    document's connected component, and the document with that id is marked `kept`.

    Rows with the same id count as one document, with the links of all its texts. A row with a null
    id is never linked, has a null component and is kept. Empty input produces empty output.
    """
    width, (n_bands, band_rows) = settings.shingle_words, settings.banding
    compute_signatures = partial(
        sketches.signatures, width=width, n_bands=n_bands, band_rows=band_rows
    )
    signatures = scratch_table(map_texts(docs, compute_signatures, _SIGNATURE_SCHEMA))

    linkable = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprint_groups = linkable.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("n")
    )
    roots = dimension(fingerprint_groups.where("n > 1").drop("n"), "fingerprint")
    with_roots = (
        lookup(linkable, roots)
        if roots.is_small
        else scratch_table(lookup(linkable, roots))
    )
    representatives = with_roots.where("root IS NULL OR root = doc_id")
    exact_duplicate_links = with_roots.where("root != doc_id").select("doc_id", "root")

    buckets = scratch_table(_find_shared_buckets(representatives))
    candidate_components = connected_components(
        _find_candidate_links(representatives, buckets, settings)
    )
    groups = choose_candidate_groups(candidate_components, buckets)
    links = _verify_links(select_id_and_text(docs), groups, settings).union(
        exact_duplicate_links
    )
    labelled = lookup(
        signatures.select("doc_id", "n_shingles"),
        dimension(connected_components(links), "doc_id"),
    )
    component_id = F.coalesce("component_id", "doc_id")
    return labelled.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per near-duplicate cluster.

    The row with the smallest id is kept. If several rows share that id, only one is kept.
    """
    components = near_duplicate_components(docs, settings).where("doc_id IS NOT NULL")
    duplicate_ids = dimension(
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1"),
        "doc_id",
        n_repeated=F.count_if("kept"),
    )
    keyed_docs = docs.select(
        passthrough_struct(docs), F.col("doc_id").cast("long").alias("doc_id")
    )
    deduplicated = duplicate_ids.not_matching(keyed_docs)
    if duplicate_ids.measures["n_repeated"]:
        repeated_id_groups = (
            duplicate_ids.where("kept").matching(keyed_docs).groupBy("doc_id")
        )
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(repeated_id_groups.agg(canonical_row))
    return deduplicated.select("row.*")


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return `group` and `doc_id` for documents that share a band key with another document."""
    band_keys = representatives.select("doc_id", F.explode("bands").alias("band"))
    # The bucket id is derived from its members, so bands with the same members count only once.
    # Deduplicate first: a repeated id would cancel out in the XOR and merge unrelated buckets.
    buckets = (
        band_keys.distinct()
        .groupBy("band")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("group"))
    )
    shared_buckets = dimension(buckets.where("n > 1").drop("n"), "band")
    return (
        lookup(band_keys, shared_buckets, how="inner")
        .select("group", "doc_id")
        .distinct()
    )


def _find_candidate_links(
    representatives: DataFrame, buckets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Link documents that share a bucket and are within the maximum sketch distance.

    Oversized buckets pass through unfiltered, since they can only be split cheaply using the texts.
    """
    payloads = representatives.selectExpr(
        "doc_id", "sketch AS payload", "1 AS weight"
    ).distinct()
    are_close = partial(
        sketches.close_sketches, max_distance=settings.max_sketch_distance
    )
    return link_within_groups(
        buckets.join(payloads, "doc_id"), are_close, link_whole_groups
    )


def _verify_links(
    texts: DataFrame, groups: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Link documents within each group whose full shingle sets meet the similarity threshold."""
    weight = F.greatest(F.octet_length("text") / TEXT_BYTES_PER_WEIGHT, F.lit(1.0))
    members = lookup(texts, dimension(groups, "doc_id"), how="inner").select(
        "group", "doc_id", F.col("text").alias("payload"), weight.alias("weight")
    )
    width = settings.shingle_words
    min_percent = settings.min_percent
    are_similar = partial(sketches.similar_texts, width=width, min_percent=min_percent)

    def link_large_groups(large_groups: DataFrame) -> DataFrame:
        return link_within_groups(
            split_large_groups(large_groups, width, min_percent), are_similar
        )

    return link_within_groups(members.distinct(), are_similar, link_large_groups)
