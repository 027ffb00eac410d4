"""Prefix filtering to split large groups of similar but unlinked texts, such as templated pages.

Shingles are sorted in a common order, rarest first. The overlap of two texts is bounded by the
number of shingles either has from their first shared shingle onward. That shingle must therefore be
in both prefixes, and its position bounds the other text's size (Xiao, Wang, Lin and Yu, 2008). Only
pairs that pass these filters for some shingle need comparing, with no false negatives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import with_arrow_fields
from ratinglab.llm.components import max_replicated_rows
from ratinglab.llm.kernels.sketches import shingle_lists
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.sources.storage import scratch_table


def split_large_groups(
    large_groups: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Split groups so that every pair that could form a new link still shares a subgroup.

    `large_groups` has `group`, `doc_id`, the text as `payload`, its `weight`, and a `clique` shared
    by members that are already connected. A group is left intact if splitting it would cost more.
    """
    members = scratch_table(
        large_groups.withColumn("member", F.xxhash64("group", "doc_id", "payload"))
    )
    subgroups = scratch_table(
        _build_candidate_groups(
            _select_prefix_shingles(members, shingle_words, min_percent)
        )
    )
    split_cost = (
        subgroups.groupBy("group", "part")
        .agg(max_replicated_rows(F.count("*")).alias("copies"))
        .groupBy("group")
        .agg(F.sum("copies").alias("copies"))
    )
    unsplit_cost = members.groupBy("group").agg(
        max_replicated_rows(F.count("*")).alias("whole")
    )
    unsplit_groups = dimension(
        unsplit_cost.join(split_cost, "group").where("whole < copies"), "group"
    )
    assignments = dimension(
        unsplit_groups.not_matching(subgroups).select("member", "part"), "member"
    )
    columns = ("doc_id", "payload", "weight")
    split_members = lookup(members, assignments, how="inner").select("part", *columns)
    return (
        unsplit_groups.matching(members).select("group", *columns).union(split_members)
    )


def _select_prefix_shingles(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Select shingles that could be a member's first overlap with a match of size up to `room`."""
    kernel = partial(shingle_lists, width=shingle_words)
    shingles = with_arrow_fields(
        members, kernel, {"shingles": "ARRAY<BIGINT>"}, F.col("payload")
    )
    shingles = scratch_table(
        shingles.select("group", "member", "clique", "shingles")
    ).selectExpr(
        "group",
        "member",
        "clique",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS hash",
    )
    shingles = shingles.withColumn("shingle", F.xxhash64("group", "hash")).drop("hash")
    shared_shingles = dimension(
        shingles.groupBy("shingle").count().where("count > 1"), "shingle"
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    return scratch_table(
        lookup(shingles, shared_shingles, how="inner")
        .groupBy("group", "member", "clique", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .selectExpr(
            "group",
            "member",
            "clique",
            "size",
            "posexplode(shingles) AS (after, shingle)",
        )
        .where(f"100L * (after + 1) >= {min_percent} * size")
        .withColumn(
            "room",
            F.expr(f"{100 + min_percent}L * (after + 1) DIV {min_percent} - size"),
        )
    )


def _build_candidate_groups(prefix_shingles: DataFrame) -> DataFrame:
    """Group size-compatible `member`s sharing a shingle into a `part`, unless all are connected."""
    size_bounds = prefix_shingles.groupBy("shingle").agg(
        F.min("size").alias("least"), F.max("room").alias("most")
    )
    candidates = lookup(
        prefix_shingles,
        dimension(size_bounds.where("least <= most"), "shingle"),
        how="inner",
    )
    candidates = candidates.where("least <= room AND size <= most")
    # Derive the subgroup ID from its members to deduplicate shingles with the same member set.
    subgroup_ids = candidates.groupBy("shingle").agg(
        F.bit_xor("member").alias("part"),
        (F.min("clique") < F.max("clique")).alias("is_open"),
    )
    assignments = lookup(
        candidates, dimension(subgroup_ids.where("is_open"), "shingle"), how="inner"
    )
    return assignments.select("group", "part", "member").distinct()
