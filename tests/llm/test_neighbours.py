"""Test that the quantised nearest-neighbour search has full recall."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ratinglab.llm import jobs
from ratinglab.llm.kernels.int8_tiles import (
    plan_visits,
    screen_tile,
    find_candidates,
    add_quantised_columns,
)
from ratinglab.llm.neighbours import nearest_neighbours
from ratinglab.llm.sql import read_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_duckdb_query

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [math.nan] * 8,
    [1.0] * 7 + [-math.inf],
]


def brute_force_neighbours(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1].item(), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def quantize_vectors(vectors, block_id=0):
    ids = np.arange(len(vectors)) + block_id * len(vectors)
    key_columns = {
        "id": ids,
        "serial": ids,
        "item_block": np.full(len(ids), block_id, np.int32),
    }
    return add_quantised_columns(pa.table(key_columns | {"vector": list(vectors)}))


def compute_score_bounds(queries, items):
    """Return score bounds for all pairs, setting k to the item count so that none are pruned."""
    bounds = np.full((2, len(queries), len(items)), np.nan)
    (pairs,) = find_candidates(
        quantize_vectors(queries), quantize_vectors(items), len(items), skip_own=False
    )
    bounds[:, pairs.rows, pairs.columns] = pairs.lower, pairs.upper
    return bounds


@pytest.mark.parametrize("block_values", [8 * 16, 1 << 21])
def test_neighbours_match_brute_force_across_block_sizes(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8)) * 10.0 ** rng.integers(-3, 3, (300, 1))
    vectors[::3], vectors[1], vectors[2] = 90.0, 1e-38, -3e38
    rows = [
        *enumerate(vectors.astype(np.float32).tolist()),
        (1000, [1.0]),
        (1001, [-2.0]),
    ]
    rows.append(rows[10])
    invalid_rows = [
        *((2000 + 5 * n, vector) for n, vector in enumerate(INVALID_VECTORS)),
        (None, [1e9] * 8),
    ]
    embeddings_df = spark.createDataFrame(rows + invalid_rows, EMBEDDING_SCHEMA)
    actual_df = nearest_neighbours(
        embeddings_df.where("vec_id % 5 = 0"), embeddings_df, 7, True, block_values
    )
    queries = [row for row in rows[:-1] if row[0] % 5 == 0]
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_neighbours(queries, rows, 7)
    )


def test_bounds_contain_exact_scores_and_prune_most_pairs():
    queries, items = np.split(np.random.default_rng(0).normal(size=(5050, 64)), [50])
    lower, upper = compute_score_bounds(queries, items)
    assert (lower <= queries @ items.T).all() and (queries @ items.T <= upper).all()
    assert (upper >= np.sort(lower)[:, -20, None]).mean() < 0.01


def test_multiple_tiles_yield_same_candidates_as_single_tile():
    queries, items = np.split(np.random.default_rng(0).normal(size=(20_030, 64)), [30])
    blocks = (
        quantize_vectors(vectors, block_id)
        for block_id, vectors in enumerate(np.split(items, 100))
    )
    candidates = pa.concat_tables(
        screen_tile(quantize_vectors(queries), block, 5, False) for block in blocks
    )
    sorted_candidates = candidates.sort_by(
        [("id", "ascending"), ("promise", "descending")]
    )
    visits = pa.Table.from_batches(
        plan_visits(sorted_candidates.to_batches(), 5)
    ).to_pylist()
    pairs = {
        (v["id"], 200 * v["item_block"] + column)
        for v in visits
        for column in v["columns"]
    }
    top_k = np.argsort(-queries @ items.T)[:, :5]
    assert pairs >= {
        (query_id, item_id)
        for query_id, neighbour_ids in enumerate(top_k)
        for item_id in neighbour_ids
    }
    lower, upper = compute_score_bounds(queries, items)
    assert pairs == set(map(tuple, np.argwhere(upper >= np.sort(lower)[:, -5, None])))
    assert len(visits) <= len(pairs) < upper.size / 1000


def test_dense_cluster_search_is_exact_without_listing_candidate_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8))
    vectors[::3] = 3 + rng.normal(size=(300, 8)) / 10_000
    candidates = screen_tile(
        quantize_vectors(vectors[:30:3]), quantize_vectors(vectors), 3, False
    )
    assert candidates["columns"].to_pylist() == [[]] * 10
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    actual_df = nearest_neighbours(
        embeddings_df.where("vec_id % 4 = 0"), embeddings_df, 3, True, 8 * 40
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_neighbours(rows[::4], rows, 3)
    )


def test_quantised_dot_products_are_exact_in_high_dimensions():
    vectors = np.random.default_rng(0).integers(120, 128, (20, 5000)).astype(float)
    lower, upper = compute_score_bounds(vectors, vectors)
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower).max() < 1


def test_handles_single_vector_and_empty_inputs(spark):
    df = spark.createDataFrame(
        [(0, [2.0], "x", "y")], f"{EMBEDDING_SCHEMA}, score STRING, id STRING"
    )
    assert nearest_neighbours(df, df).count() == 0
    assert_same_rows(nearest_neighbours(df, df, skip_own=False), [(0, 1, 0, 4.0)])
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, "embeddings", read_sql("nearest_embeddings"))
    assert_same_rows(jobs.nearest_embeddings(spark, small_dir), expected)


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_bounds_hold_when_squares_underflow_or_overflow(scale):
    queries, items = np.random.default_rng(0).normal(size=(2, 50, 8))
    lower, upper = compute_score_bounds(queries, items * scale)
    exact_scores = queries @ (items * scale).T
    assert (
        np.isfinite([lower, upper]).all()
        and ((lower <= exact_scores) & (exact_scores <= upper)).all()
    )
    candidates = screen_tile(
        quantize_vectors(queries), quantize_vectors(items * scale), 3, False
    )
    visits = pa.Table.from_batches(plan_visits(candidates.to_batches(), 3))
    for ranked_ids, columns in zip(
        np.argsort(-exact_scores), visits["columns"].to_pylist(), strict=True
    ):
        assert set(ranked_ids[:3]) <= set(columns)
