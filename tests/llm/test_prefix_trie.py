"""Test the prefix trie against a brute-force implementation. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from ratinglab.llm import jobs, prefix_trie
from ratinglab.llm.prefix_trie import build_prefix_trie
from tests.comparison import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force_report(conversations):
    """Build the expected trie report from a mapping of conversation IDs to (role, text) lists."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[prefix], children[prefix]
        node_saved_bytes = (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals = sum(child[0] for child in child_totals) or 1, node_saved_bytes + sum(
            child[1] for child in child_totals
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (ids[0], len(prefix), parent, len(ids), len(child_totals), *totals, digest)
        )
        children[prefix[:-1]].append(totals)
    return rows


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURN_SCHEMA)


def test_handles_branches_at_every_depth_and_skewed_prefixes(
    spark, monkeypatch, both_paths
):
    monkeypatch.setattr(prefix_trie, "ID_RUN_BITS", 4)
    rng, conversations = random.Random(0), {
        0: [("user", "a")] * 32,
        1: [("user", "a")] * 37,
    }
    for conv_id in range(2, 200):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(38)]
        suffix = [
            (rng.choice("uv"), rng.choice(["a", "é", ""]))
            for _ in range(rng.randrange(5))
        ]
        conversations[conv_id] = prefix + suffix
    conversations |= dict.fromkeys(
        [*range(-100, 0), -(2**63), 2**63 - 1], conversations[50]
    )
    conversations[500] = []
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    trie = build_prefix_trie(create_turns_df(spark, conversations), ids_df)
    assert_same_rows(jobs.build_trie_report(trie), brute_force_report(conversations))
    depths_df = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id").drop(
        "node_id"
    )
    assert_same_rows(
        depths_df, [(conv_id, len(turns)) for conv_id, turns in conversations.items()]
    )


def test_segmented_long_conversations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 4)
    rng = random.Random(1)
    conversations = {50: [("user", rng.choice(["a", "bb"])) for _ in range(600)]}
    for conv_id in [*range(40), *range(60, 90)]:
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(26)]
        conversations[conv_id] = prefix + [("bot", "ccc")] * rng.randrange(
            not prefix, 10
        )
    turns_df = create_turns_df(spark, conversations)
    assert_same_rows(
        jobs.build_trie_report(build_prefix_trie(turns_df)),
        brute_force_report(conversations),
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (1, None, None, None),
        (1, 5, "u", "x"),
        (1, 5, "u", "x"),
        (None, 0, "u", "lost"),
    ]
    rows += [(2, -7, "", ""), (2, 9, "v", "x"), (2, 9, "u", "x")]
    rows += [(3, 0, "a", "b"), (4, 0, "ab", "")]
    rows += [
        (10 + copy, n, "u", text)
        for copy in (0, 1)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected = {
        1: [("", ""), ("u", "x"), ("u", "x")],
        2: [("", ""), ("u", "x"), ("v", "x")],
        3: [("a", "b")],
        4: [("ab", "")],
        **dict.fromkeys([10, 11], [("u", text or "") for text in EDGE_CASE_TEXTS]),
    }
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "depth", "steps", "entry"], F.lit("mine")
    )
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    assert_same_rows(
        jobs.build_trie_report(build_prefix_trie(turns_df)),
        brute_force_report(expected),
    )


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    empty_df = spark.createDataFrame([], TURN_SCHEMA)
    assert jobs.build_trie_report(build_prefix_trie(empty_df)).collect() == []
    ids_df = spark.range(2).toDF("conv_id")
    assert_same_rows(
        jobs.build_trie_report(build_prefix_trie(empty_df, ids_df)),
        brute_force_report({0: [], 1: []}),
    )


def test_job_matches_brute_force(spark, medium_dir):
    conversations = defaultdict(list)
    for row in sorted(
        spark.read.parquet(f"{medium_dir}/conversations.parquet").collect()
    ):
        conversations[row.conv_id].append((row.role, row.text))
    assert_same_rows(
        jobs.find_shared_prefixes(spark, medium_dir), brute_force_report(conversations)
    )
