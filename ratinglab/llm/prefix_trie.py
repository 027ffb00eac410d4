"""Conversation prefix trie, built by van Emde Boas recursion on depth.

Each turn is encoded as a fixed-width step. A fragment is a sequence of steps below a known node.

1. Split every fragment at half the height. The node ID at the split point is the hash of its
   stem: the ancestor's node ID followed by the steps between the two nodes.
2. The upper halves form the upper trie, and the lower halves form forests below the new nodes.
   Both are fragments again, so merge duplicates and recurse on all of them until each is one edge.
3. Propagate the totals of each lower forest to the nodes along the stem above it.

D turns therefore need log2(D) merges instead of the D joins of a level-by-level traversal. All
merges and totals use map-side aggregation, so a hot prefix shuffles only one row per partition.

Row size is bounded regardless of conversation length. Long conversations are first split into
segments of `SEGMENT_TURNS` turns, which recurse in parallel. Only one digest and two totals per
segment are carried along the conversation, to derive boundary node IDs and propagate totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.columns import sanitize_text
from ratinglab.llm.kernels.digests import chained_names, joined_digests
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.operators.ordering import number_within_groups
from ratinglab.sources.storage import scratch_table

NODE_ID_BYTES = 16
SIZE_BYTES = 4
STEP_BYTES = NODE_ID_BYTES + SIZE_BYTES
ID_RUN_BITS = 16
SEGMENT_TURNS = 1 << 10

# Grouping keys for merging fragments: the ancestor split nodes (nearest last), the depth of the
# nearest one, the steps, and the end node's stem, which is empty until a split identifies that node.
_FRAGMENT_KEYS = ("tops", "depth", "steps", "stem")
_TOTAL_COLUMNS = ("n_leaves", "saved_bytes")


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node_id`.

    Each node has `node_id`, `parent_id`, `depth` and `n_children`. `n_convs` conversations share
    its prefix, `n_ends` of them end there, and `conv_id` is the smallest ID sharing the prefix.
    `n_bytes` is the text size of its last turn. Over its subtree, including itself, `n_leaves`
    counts leaf nodes and `saved_bytes` the text that prefix sharing avoids reprocessing.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_parents(self) -> DataFrame:
        """Return the nodes with their parent's `conv_id` as `parent_conv_id` (null for the root)."""
        parents = self.nodes.where("n_children > 0").select("node_id", "conv_id")
        parent_lookup = parents.toDF("parent_id", "parent_conv_id")
        return lookup(self.nodes, dimension(parent_lookup, "parent_id"))

    def end_digests(self) -> DataFrame:
        """Return `ends_sha256` per `node_id`: the hash of the sorted, comma-joined IDs ending there.

        IDs are sorted and concatenated in bounded chunks across the cluster. Only hashing a node's
        chunks is sequential, as SHA-256 requires, and it holds one batch in memory at a time.
        """
        ids = F.sort_array(F.collect_list("conv_id")).cast("ARRAY<STRING>")
        return (
            self.ends.groupBy(
                "node_id", F.shiftright("conv_id", ID_RUN_BITS).alias("run")
            )
            .agg(F.array_join(ids, ",").alias("part"))
            .repartition("node_id")
            .sortWithinPartitions("node_id", "run")
            .select("node_id", "part")
            .mapInArrow(joined_digests, "node_id BINARY, ends_sha256 STRING")
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix from `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn` (nulls first), then by role and a hash of the full text. A null role
    or text is treated as empty, duplicate rows count as separate turns, and rows with a null
    `conv_id` are dropped. Other columns are ignored. Turns and prefixes are compared using SHA-256
    truncated to 128 bits.

    `conv_ids` may include conversations with no turns, which belong only to the root.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    segments = scratch_table(_split_into_segments(turns, conv_ids))
    max_turns, max_depth = (
        segments.agg(F.max("n_turns"), F.max("depth")).fillna(0).first()
    )
    split_sizes = [1 << level for level in reversed(range(max_turns.bit_length()))]
    sequences = _segments_to_fragments(segments, chained=max_depth > 0)

    root = sequences.where("depth = 0").withColumns(
        {
            "tops": F.array().cast("ARRAY<BINARY>"),
            "steps": F.lit(b""),
            "n_ends": (F.col("n_turns") == 0).cast("long"),
        }
    )
    edges = _build_edges(sequences, sequences.limit(0).drop("n_turns"), split_sizes)
    nodes = scratch_table(_edges_to_nodes(edges.unionByName(_merge_fragments(root))))

    ends = reduce(
        lambda acc, half: _split_fragments(acc, half).where("n_ends > 0"),
        split_sizes,
        sequences,
    )
    later_totals = _sum_later_segments(sequences, nodes) if max_depth else None
    return PrefixTrie(
        scratch_table(_with_descendant_totals(nodes, split_sizes, later_totals)),
        ends.select("conv_id", _node_id(F.col("stem")).alias("node_id")),
    )


def _split_into_segments(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Split conversations into segments of `steps` starting at `depth`. Shuffles hashes, not text."""
    role = sanitize_text("role")
    text = sanitize_text()
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"))
    step = F.concat(_digest(F.concat_ws(":", F.octet_length(role), role, text)), size)
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    encoded = turns.select(conv_id, "turn", role.alias("role"), step.alias("step"))
    encoded = scratch_table(encoded.where("conv_id IS NOT NULL"))
    numbered = number_within_groups(
        encoded, "conv_id", encoded.columns[1:], "place", SEGMENT_TURNS
    )
    if conv_ids is not None:
        numbered = numbered.unionByName(
            conv_ids.select(conv_id).distinct(), allowMissingColumns=True
        )

    start_depth = F.expr(
        f"(coalesce(place, 1) - 1) DIV {SEGMENT_TURNS} * {SEGMENT_TURNS} AS depth"
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("place", F.hex("step").alias("step")))
    )
    steps = F.unhex(F.array_join(sorted_steps["step"], "")).alias("steps")
    return numbered.groupBy("conv_id", start_depth).agg(
        steps, F.count("step").alias("n_turns")
    )


def _segments_to_fragments(segments: DataFrame, chained: bool) -> DataFrame:
    """Link each conversation's first segment to the root and each later one to its predecessor."""
    root_id = _digest(F.lit(b""))
    one = F.lit(1).cast("long")
    default_cols = {
        "tops": F.array(root_id),
        "stem": F.lit(b""),
        "n_convs": one,
        "n_ends": one,
    }
    if not chained:
        return segments.withColumns(default_cols)
    links = (
        segments.where(_may_have_multiple_segments())
        .select("conv_id", "depth", _digest(F.col("steps")).alias("digest"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "depth")
        .mapInArrow(
            partial(chained_names, name_bytes=NODE_ID_BYTES),
            "conv_id BIGINT, depth BIGINT, top BINARY, is_last BOOLEAN",
        )
    )
    link_cols = {"tops": F.array("top"), "n_ends": F.col("is_last").cast("long")}
    long_convs = segments.join(links, ["conv_id", "depth"]).withColumns(
        default_cols | link_cols
    )
    short_convs = segments.where(~_may_have_multiple_segments()).withColumns(
        default_cols
    )
    return scratch_table(short_convs.unionByName(long_convs.drop("top", "is_last")))


def _may_have_multiple_segments() -> Column:
    """Return whether a segment's conversation may span multiple segments."""
    return (F.col("depth") > 0) | (F.col("n_turns") == SEGMENT_TURNS)


def _build_edges(
    sequences: DataFrame, fragments: DataFrame, split_sizes: list[int]
) -> DataFrame:
    """Split and merge down to single edges, adding each sequence at the largest split it reaches."""
    if not split_sizes:
        return fragments
    half, *remaining_sizes = split_sizes
    new_fragments = sequences.where(F.col("n_turns").between(half, 2 * half - 1)).drop(
        "n_turns"
    )
    return _build_edges(
        sequences,
        _merge_fragments(_split_fragments(fragments.unionByName(new_fragments), half)),
        remaining_sizes,
    )


def _split_fragments(fragments: DataFrame, half: int) -> DataFrame:
    """Split each fragment after `half` steps, attaching any remainder to the split node."""
    head_bytes = half * STEP_BYTES
    size = F.octet_length("steps")
    head = F.substring("steps", 1, head_bytes)
    tail = F.substring("steps", F.lit(head_bytes + 1), size)
    stem = F.concat(F.element_at("tops", -1), head)
    is_lower = F.col("is_lower")
    is_lower_flags = F.when(size > head_bytes, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    split_cols = {
        "tops": F.when(is_lower, F.array_append("tops", _node_id(stem))).otherwise(
            F.col("tops")
        ),
        "depth": F.col("depth") + F.when(is_lower, half).otherwise(0),
        "steps": F.when(is_lower, tail).otherwise(head),
        "stem": F.when(~is_lower & (size >= head_bytes), stem).otherwise(F.col("stem")),
        "n_ends": F.when(is_lower | (size <= head_bytes), F.col("n_ends")).otherwise(0),
    }
    return (
        fragments.withColumn("is_lower", F.explode(is_lower_flags))
        .withColumns(split_cols)
        .drop("is_lower")
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("n_convs", "n_ends"))
    return fragments.groupBy(*_FRAGMENT_KEYS).agg(
        F.min("conv_id").alias("conv_id"), *counts
    )


def _edges_to_nodes(edges: DataFrame) -> DataFrame:
    """Convert fragments of at most one step to end nodes with their own contribution to totals."""
    has_step = F.octet_length("steps") > 0
    size = F.conv(
        F.hex(F.substring("steps", NODE_ID_BYTES + 1, SIZE_BYTES)), 16, 10
    ).cast("long")
    n_bytes = F.when(has_step, size).otherwise(0)
    node_cols = {
        "node_id": _node_id(F.col("stem")),
        "depth": F.col("depth") + has_step.cast("long"),
        "n_bytes": n_bytes,
        "n_leaves": (F.col("n_convs") == F.col("n_ends")).cast("long"),
        "saved_bytes": (F.col("n_convs") - 1) * n_bytes,
    }
    return edges.withColumns(node_cols).drop("steps")


def _sum_later_segments(sequences: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each segment's parent node, sum the node totals of all subsequent segments.

    Each node is attributed to its smallest `conv_id`, which also passes through all its ancestors.
    """
    start_depth = F.expr(f"(depth - 1) DIV {SEGMENT_TURNS} * {SEGMENT_TURNS} AS depth")
    deep_nodes = nodes.where(F.col("depth") > SEGMENT_TURNS)
    segment_totals = deep_nodes.groupBy("conv_id", start_depth).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    depth_desc_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    later_window = depth_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sequences.where(_may_have_multiple_segments())
        .select("conv_id", "depth", F.col("tops")[0].alias("node_id"))
        .join(segment_totals, ["conv_id", "depth"], "left")
        .select(
            "node_id",
            *(F.sum(name).over(later_window).alias(name) for name in _TOTAL_COLUMNS),
        )
    )


def _with_descendant_totals(
    nodes: DataFrame, split_sizes: list[int], later_totals: DataFrame | None
) -> DataFrame:
    """Add each lower forest's totals to the nodes along its stem, for all levels in one shuffle.

    Exactly one split separates a node from each descendant, so nothing is double-counted.
    """
    parent_id = F.try_element_at("tops", F.lit(-1)).alias("parent_id")
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    contributions = nodes.select(
        F.explode("tops").alias("node_id"), parent_id, *_TOTAL_COLUMNS
    )
    if later_totals is not None:
        contributions = contributions.unionByName(
            later_totals, allowMissingColumns=True
        )
    n_children = F.count_if(F.col("node_id") == F.col("parent_id")).alias("n_children")
    forest_totals = contributions.groupBy("node_id").agg(n_children, *sums)
    fragment_cols = {
        "tops": F.array(F.substring("stem", 1, NODE_ID_BYTES)),
        "depth": F.lit(0),
        "steps": F.substring("stem", F.lit(NODE_ID_BYTES + 1), F.octet_length("stem")),
        "n_ends": F.lit(1),
    }
    stems = (
        nodes.select("node_id", "stem")
        .join(forest_totals, "node_id")
        .withColumns(fragment_cols)
    )
    descendant_totals = (
        reduce(_split_fragments, split_sizes[1:], stems)
        .groupBy(_node_id(F.col("stem")).alias("node_id"))
        .agg(
            F.expr("sum(n_children * n_ends) AS n_children"),
            F.struct(*sums).alias("below"),
        )
    )
    return nodes.join(descendant_totals, "node_id", "left").select(
        "node_id",
        parent_id,
        *("depth", "conv_id", "n_convs", "n_ends", "n_bytes"),
        F.zeroifnull("n_children").alias("n_children"),
        *(
            (F.col(name) + F.zeroifnull(f"below.{name}")).alias(name)
            for name in _TOTAL_COLUMNS
        ),
    )


def _node_id(stem: Column) -> Column:
    """Compute the ID of a stem's end node. A full segment's steps are replaced by their digest."""
    segment_bytes = SEGMENT_TURNS * STEP_BYTES
    ancestor_id = F.substring(stem, 1, NODE_ID_BYTES)
    steps = F.substring(stem, NODE_ID_BYTES + 1, segment_bytes)
    is_full_segment = F.octet_length(stem) == NODE_ID_BYTES + segment_bytes
    return _digest(
        F.when(is_full_segment, F.concat(ancestor_id, _digest(steps))).otherwise(stem)
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * NODE_ID_BYTES))
