"""Link documents within groups of any size, then find connected components across the corpus.

Neither step materializes all pairs in a group or collects a whole group into one task. Intermediate
tables are written to shared storage, so losing an executor only loses its running tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ratinglab.llm.kernels.forests import link_tiles
from ratinglab.operators.lookup import Dimension, dimension, lookup
from ratinglab.runtime import shuffle_partitions
from ratinglab.sources.storage import ScratchSeries, scratch_table

N_ANCHORS = 12
MIN_BLOCK_WEIGHT = 96
MAX_BLOCK_WEIGHT = 1024

# A group counts as large (`is_crowd`) if its unresolved members fill more than this many full blocks.
LARGE_GROUP_BLOCKS = 2

PairPredicate = Callable[[pa.Array], np.ndarray]


def link_within_groups(
    members: DataFrame,
    are_linked: PairPredicate,
    link_large_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`doc_id`, `root`) with the same connectivity as comparing all pairs per group.

    `members` has `group`, `doc_id`, `payload` and `weight`, the relative payload size (at least 1).
    `are_linked` maps an array of payloads to their symmetric adjacency matrix.

    A group that exceeds the block weight is hash-partitioned into blocks, with a few sampled
    anchors replicated to every block. Members connected to the best anchor within their block are
    resolved, so a group of near duplicates takes a single pass. Only unresolved members are
    compared with every other block of their group.

    That comparison is quadratic in the number of unresolved members, so groups with many of them
    are delegated to `link_large_groups`, if given. It receives their members with a `clique` label
    that is shared only by members already connected to each other.
    """
    members = scratch_table(members)
    group_sizes = dimension(
        members.groupBy("group").agg(
            F.count("*").alias("n"), F.sum("weight").alias("load")
        ),
        "group",
        total=F.coalesce(F.sum("load"), F.lit(0)),
        heaviest=F.coalesce(F.max("load"), F.lit(0)),
    )
    weight_per_partition = group_sizes.measures["total"] / shuffle_partitions(
        members.sparkSession
    )
    block_weight = min(max(weight_per_partition, MIN_BLOCK_WEIGHT), MAX_BLOCK_WEIGHT)

    n_blocks = _n_blocks(F.col("n"), F.col("load"), block_weight)
    is_sampled = (n_blocks > 1) & (F.pmod(F.xxhash64("doc_id"), F.col("n")) < N_ANCHORS)
    is_anchor = is_sampled & (F.col("weight") * N_ANCHORS <= block_weight)
    block_ids = F.when(is_anchor, _index_range(n_blocks)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    assigned_df = lookup(members, group_sizes).select(
        *members.columns,
        is_anchor.alias("is_anchor"),
        F.explode(block_ids).alias("block"),
    )
    block_edges_df = scratch_table(
        _link_within_tiles(assigned_df, F.xxhash64("group", "block"), are_linked)
    )
    edges_df = block_edges_df.select("doc_id", "root")
    if group_sizes.measures["heaviest"] > block_weight:
        multi_block_df = group_sizes.where(n_blocks > 1).matching(block_edges_df)
        resolved_flags = dimension(_mark_resolved(multi_block_df), "group", "doc_id")
        flagged_df = lookup(members, resolved_flags, how="inner")
        unresolved = _get_unresolved_groups(flagged_df, block_weight)
        if link_large_groups and unresolved.measures["n_crowds"]:
            edges_df = edges_df.union(
                link_large_groups(unresolved.where("is_crowd").matching(flagged_df))
            )
            unresolved = unresolved.where("NOT is_crowd")
        edges_df = edges_df.union(
            _link_across_blocks(lookup(flagged_df, unresolved, how="inner"), are_linked)
        )
    return edges_df.where("doc_id != root")


def link_whole_groups(members: DataFrame) -> DataFrame:
    """Return an edge (`doc_id`, `root`) from each member to the smallest `doc_id` in its `group`."""
    roots = dimension(
        members.groupBy("group").agg(F.min("doc_id").alias("root")), "group"
    )
    return lookup(members.select("group", "doc_id"), roots).select("doc_id", "root")


def max_replicated_rows(n_members: Column) -> Column:
    """Return a group's row count after replication if all pairs of its blocks are compared."""
    return n_members * F.ceil(n_members / MAX_BLOCK_WEIGHT).cast("double")


def choose_candidate_groups(
    components_df: DataFrame, buckets_df: DataFrame
) -> DataFrame:
    """Return groups (`doc_id`, `group`) covering every pair in a component that shares a bucket.

    `components_df` has `doc_id` and `component_id`, and `buckets_df` has `doc_id` and `group`. A
    component usually becomes one group, so each member is shuffled once. However, a long chain has
    far more pairs than all its buckets combined, and no anchor resolves it. If the buckets need
    less worst-case replication, each becomes its own group, so the cost scales with chain length.
    """
    n = F.col("n")
    n_copies = max_replicated_rows(F.col("n"))
    component_cols = "doc_id", F.xxhash64("component_id").alias("group")
    sizes_df = components_df.groupBy("component_id").agg(F.count("*").alias("n"))
    large_components = dimension(sizes_df.where(n > MAX_BLOCK_WEIGHT), "component_id")
    if not large_components.n_rows:
        return components_df.select(*component_cols)

    bucketed_df = lookup(
        buckets_df,
        dimension(large_components.matching(components_df), "doc_id"),
        how="inner",
    )
    costs_df = (
        bucketed_df.groupBy("component_id", "group")
        .agg(F.count("*").alias("n"))
        .groupBy("component_id")
        .agg(F.sum(n_copies).alias("copies"))
    )
    chains = dimension(
        lookup(costs_df, large_components).where(F.col("copies") < n_copies),
        "component_id",
    )
    if not chains.n_rows:
        return components_df.select(*component_cols)
    bucket_cols = "doc_id", F.xxhash64("component_id", "group").alias("group")
    return (
        chains.not_matching(components_df)
        .select(*component_cols)
        .union(chains.matching(bucketed_df).select(*bucket_cols))
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label the nodes of edges (`doc_id`, `root`) with the smallest reachable id as `component_id`.

    Edges point to the smaller id. In each iteration a node selects its smallest parent, shortcuts
    to that parent's parent and reassigns its other edges to the selected parent, until only stars
    remain (Liu and Tarjan, 2019). The edge count never grows, chains halve in every iteration, and
    only the latest iteration's table is retained.
    """
    edge_cols = (F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    endpoints_df = links_df.select("doc_id", "root").toDF("a", "b")
    scratch = ScratchSeries()
    edges_df = scratch.store(endpoints_df.where("a != b").select(*edge_cols).distinct())
    while True:
        min_parents = dimension(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "node"
        )
        grandparents = min_parents.renamed(node="parent", least="above")
        is_min_parent = F.col("parent") == F.col("least")
        updated_df = lookup(edges_df, min_parents, grandparents).select(
            F.when(is_min_parent, F.col("node")).otherwise(F.col("least")).alias("a"),
            F.coalesce("above", "parent").alias("b"),
            (~is_min_parent | F.col("above").isNotNull()).alias("moved"),
        )
        # A checkpoint would retain Spark's size estimate, and these joins triple its number of
        # digits in every iteration.
        stored_df = scratch.store(updated_df)
        edges_df = stored_df.where("a != b").select(*edge_cols)
        if stored_df.where("moved").isEmpty():
            endpoint_ids = F.explode(F.array("node", "parent")).alias("doc_id")
            return edges_df.select(
                endpoint_ids, F.col("parent").alias("component_id")
            ).distinct()


def _n_blocks(n_members: Column, total_weight: Column, block_weight: float) -> Column:
    """Return the block count, capped at one per two members as any pair must fit in a block."""
    return F.ceil(F.least(total_weight / block_weight, n_members / 2))


def _index_range(n: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n - 1)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), n_blocks)


def _link_within_tiles(
    df: DataFrame, tile_key: Column, are_linked: PairPredicate
) -> DataFrame:
    tiled_df = df.withColumn("tile", tile_key)
    schema = StructType(list(tiled_df.drop("payload").schema))
    schema = schema.add("root", LongType()).add("anchors", ArrayType(LongType()))
    return (
        tiled_df.repartition(shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(partial(link_tiles, are_linked=are_linked), schema)
    )


def _mark_resolved(block_edges_df: DataFrame) -> DataFrame:
    """Flag each member as resolved if it is connected to its group's most connected anchor."""
    best_anchors_df = (
        block_edges_df.select("group", F.explode("anchors").alias("anchor"))
        .groupBy("group", "anchor")
        .count()
        .groupBy("group")
        .agg(F.max_by("anchor", "count").alias("best"))
    )
    is_resolved = F.coalesce(F.array_contains("anchors", F.col("best")), F.lit(False))
    clique = F.coalesce(
        F.when(is_resolved, F.col("best")), F.array_min("anchors"), "root"
    )
    return (
        lookup(block_edges_df, dimension(best_anchors_df, "group"))
        .groupBy("group", "doc_id")
        .agg(F.bool_or(is_resolved).alias("is_settled"), F.min(clique).alias("clique"))
    )


def _get_unresolved_groups(members: DataFrame, block_weight: float) -> Dimension:
    """Return groups that have unresolved members, with their unresolved and resolved block counts."""
    is_resolved = F.col("is_settled")

    def count_blocks(condition: Column) -> Column:
        return _n_blocks(
            F.count_if(condition),
            F.sum(F.when(condition, F.col("weight"))),
            block_weight,
        )

    block_counts_df = members.groupBy("group").agg(
        count_blocks(~is_resolved).alias("n_open"),
        count_blocks(is_resolved).alias("n_settled"),
    )
    is_large_group = (
        F.col("n_open") * block_weight > LARGE_GROUP_BLOCKS * MAX_BLOCK_WEIGHT
    )
    unresolved_df = block_counts_df.where("n_open > 0").withColumn(
        "is_crowd", is_large_group
    )
    return dimension(unresolved_df, "group", n_crowds=F.count_if("is_crowd"))


def _link_across_blocks(members: DataFrame, are_linked: PairPredicate) -> DataFrame:
    """Compare each block of unresolved members with itself and every other block in its group."""
    is_resolved = F.col("is_settled")
    n_unresolved = F.col("n_open")
    n_resolved = F.col("n_settled")
    paired_df = members.select(
        "group",
        "doc_id",
        "payload",
        F.lit(False).alias("is_anchor"),
        F.when(is_resolved, n_unresolved + _assign_block(n_resolved))
        .otherwise(_assign_block(n_unresolved))
        .alias("own"),
        F.explode(
            _index_range(
                F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved)
            )
        ).alias("other"),
    )
    tile_key = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return _link_within_tiles(paired_df, tile_key, are_linked).select("doc_id", "root")
