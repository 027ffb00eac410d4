"""Test co-rating sums and top-k vector search against brute-force NumPy results."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.kernels.top_scores import TileSearch
from ratinglab.operators import co_ratings, vector_search
from ratinglab.runtime import literal_table
from ratinglab.sources.storage import checkpoint
from tests.comparison import assert_same_rows, query_reference_sql
from tests.samples import EDGE_CASE_IDS, generate_latent_factor_ratings

RANK = 4


@pytest.mark.parametrize(
    "limits", [{}, {"BULK_HISTORY": 12}, {"STRIPE_ENTRIES": 600, "SEGMENT_RATINGS": 5}]
)
def test_co_rating_sums_count_every_user(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(co_ratings, name, value)
    movies = [*EDGE_CASE_IDS, *range(100, 130)]
    ratings = {
        row[:2]: row[2]
        for row in generate_latent_factor_ratings(range(60), movies, 0.2)
    }
    ratings |= {
        (user, movie): 1.0 + user % 4 for user in range(400) for movie in (100, 101)
    }
    ratings |= {
        (user, movie): 1.0 + movie % 3 for user in (1, 2, 3, 4) for movie in movies
    }

    histories = defaultdict(list)
    pair_sums = defaultdict(float)
    for (user, movie), value in ratings.items():
        histories[user].append((movie, value))
    for history in histories.values():
        for (movie_a, x), (movie_b, y) in permutations(history, 2):
            pair_sums[movie_a, movie_b] += np.array([1, x, y, x * x, y * y, x * y])
    expected = {pair: sums.tolist() for pair, sums in pair_sums.items() if sums[0] >= 7}

    rows = [(*pair, value) for pair, value in ratings.items()]
    ratings_df = literal_table(
        spark, rows, "user_id BIGINT, movie_id BIGINT, value DOUBLE"
    )
    actual = co_ratings.compute_co_rating_sums(ratings_df, min_common=7).collect()
    assert (
        len({frozenset(row[:2]) for row in actual}) == len(actual) == len(expected) / 2
    )
    assert all(list(row[2:]) == expected[row[:2]] for row in actual)


def test_batched_stripes_emit_each_pair_once(spark, monkeypatch):
    rows = [
        row[:3]
        for row in generate_latent_factor_ratings(range(30), range(100, 160), 0.6)
    ]
    rows += [
        (user, movie, 1.0 + user % 4) for user in range(50, 900) for movie in (100, 101)
    ]
    ratings_df = literal_table(
        spark, rows, "user_id BIGINT, movie_id BIGINT, value DOUBLE"
    )

    def collect_sums():
        pair_sums = co_ratings.compute_co_rating_sums(
            ratings_df, min_common=7
        ).collect()
        return sorted(
            (*sorted(row[:2]), row.n_common, row.x + row.y, row.xy) for row in pair_sums
        )

    def checkpoint_spy(df):
        batches.append(checkpoint(df))
        return batches[-1]

    unbatched_sums, batches = collect_sums(), []
    monkeypatch.setattr(co_ratings, "STRIPE_ENTRIES", 3000)
    monkeypatch.setattr(co_ratings, "task_slots", lambda _: 1)
    monkeypatch.setattr(co_ratings, "checkpoint", checkpoint_spy)
    assert collect_sums() == unbatched_sums
    assert len(batches) > 1 and all(
        0 < batch_df.count() < len(unbatched_sums) for batch_df in batches
    )


def count_entries_by_task(spark, histories):
    rows = [
        (user, movie, 1.0, len(history))
        for user, history in enumerate(histories)
        for movie in history
    ]
    ratings_df = literal_table(
        spark, rows, "user_id BIGINT, movie_id BIGINT, value DOUBLE, length INT"
    )
    routed_ratings_df, partial_sums_df, *_ = co_ratings.route_to_stripes(ratings_df)
    entry_counts_df = routed_ratings_df.selectExpr("task", "size(value) AS n").union(
        partial_sums_df.selectExpr("task", "length(n_common) DIV 8")
    )
    return [n for _, n in entry_counts_df.groupBy("task").agg(F.sum("n")).collect()]


@pytest.mark.parametrize("stripe_entries", [4000, 400, 40])
def test_shuffled_entries_stay_below_pair_count_for_any_stripe_size(
    spark, monkeypatch, stripe_entries
):
    monkeypatch.setattr(co_ratings, "STRIPE_ENTRIES", stripe_entries)
    rng = random.Random(0)
    n_users = 300
    history_length = 12
    entry_counts = count_entries_by_task(
        spark, [rng.sample(range(3000), history_length) for _ in range(n_users)]
    )
    assert sum(entry_counts) < n_users * history_length * (history_length - 1) / 2
    assert max(entry_counts) <= 3 * stripe_entries


def test_shuffled_entries_per_pair_decrease_as_more_users_share_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    entries_per_pair = []
    popularity = [1 / rank for rank in range(1, 301)]
    for n_users in (500, 4000):
        monkeypatch.setattr(co_ratings, "STRIPE_ENTRIES", n_users)
        histories = [
            set(rng.choices(range(300), popularity, k=12)) for _ in range(n_users)
        ]
        n_pairs = sum(len(history) * (len(history) - 1) / 2 for history in histories)
        entries_per_pair.append(sum(count_entries_by_task(spark, histories)) / n_pairs)
    assert 0.6 > entries_per_pair[0] > 1.5 * entries_per_pair[1]


@pytest.mark.parametrize("shard_items", [10_000, 60])
def test_exact_search_returns_top_k_with_ties_and_exclusions(
    spark, monkeypatch, shard_items
):
    monkeypatch.setattr(vector_search, "SHARD_ITEMS", shard_items)
    monkeypatch.setattr(vector_search, "REGION_ITEMS", shard_items)
    rng = random.Random(0)

    def add_noise(centroid):
        return [value + rng.randrange(-16, 17) / 64 for value in centroid]

    centroids = [[rng.choice([-2.0, 0.0, 2.0]) for _ in range(RANK)] for _ in range(6)]
    items = {
        key: add_noise(rng.choice(centroids))
        for key in [*EDGE_CASE_IDS, *range(100, 300)]
    }
    items |= dict.fromkeys(range(300, 400), items[100])
    queries = {key: add_noise(rng.choice(centroids)) for key in range(3, 30)}
    queries |= {0: [0.0] * RANK, 1: items[100], 2: items[101]}
    excluded = {(rng.randrange(30), rng.randrange(100, 420)) for _ in range(2000)}
    excluded |= {(2, item) for item in list(items)[3:]}

    expected = []
    for query, vector in queries.items():
        candidates = (item for item in items if (query, item) not in excluded)
        top_k = sorted(
            (-float(np.dot(vector, items[item])), item) for item in candidates
        )[:5]
        expected += [
            (query, position, item, -neg_score)
            for position, (neg_score, item) in enumerate(top_k, 1)
        ]

    matches_df = vector_search.find_top_k_matches(
        literal_table(spark, queries.items(), "query_id BIGINT, vector ARRAY<FLOAT>"),
        literal_table(spark, items.items(), "item_id BIGINT, vector ARRAY<FLOAT>"),
        literal_table(spark, [*excluded, *excluded], "query_id BIGINT, item_id BIGINT"),
        k=5,
        rank=RANK,
    )
    assert_same_rows(matches_df, expected)


def assert_approximate_top_k(rows, query_ids, item_ids, scores):
    """Assert ten distinct, correctly scored and ordered matches per query, with overall recall@10 >= 0.9."""
    query_index, item_index = (
        {key: i for i, key in enumerate(keys)} for keys in (query_ids, item_ids)
    )
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (key, n) for key in sorted(query_ids) for n in range(1, 11)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    actual_scores = np.array([row[3] for row in rows])
    assert actual_scores == pytest.approx(
        [scores[query_index[row[0]], item_index[row[2]]] for row in rows]
    )
    assert (np.diff(actual_scores.reshape(-1, 10)) <= 0).all()
    tenth_best = np.sort(scores, axis=1)[[query_index[row[0]] for row in rows], -10]
    assert np.mean(actual_scores >= tenth_best - 1e-9) >= 0.9


def load_vectors(data_dir, side):
    query = f"SELECT id, vector FROM result WHERE side = '{side}'"
    ids, vectors = zip(
        *query_reference_sql(data_dir, "usable_vectors", query), strict=True
    )
    return np.array(ids), np.array(vectors)


def create_vectors_df(spark, id_col, vectors):
    return spark.createDataFrame(
        pa.table({id_col: range(len(vectors)), "vector": list(vectors)})
    )


@pytest.mark.parametrize("target", [0.93, 1.0])
def test_probe_count_increases_until_target_recall_is_met(spark, monkeypatch, target):
    monkeypatch.setattr(vector_search, "SHARD_ITEMS", 1500)
    monkeypatch.setattr(vector_search, "PAGE_LISTS", 400)
    # On unclustered 20-dimensional data, an inverted list's centroid poorly predicts its top score.
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(40, 20))
    vectors = rng.normal(size=(6000, 20))
    rankings = np.argsort(-queries @ vectors.T).tolist()
    n_excluded = [5997, *range(39)]
    excluded = [
        (query, item)
        for query, n in enumerate(n_excluded)
        for item in rankings[query][:n]
    ]
    matches_df = vector_search.find_top_k_matches(
        create_vectors_df(spark, "query_id", queries),
        create_vectors_df(spark, "item_id", vectors),
        literal_table(spark, excluded, "query_id BIGINT, item_id BIGINT"),
        k=10,
        recall=vector_search.Recall(target),
    )
    pairs = [(row.query_id, row.item_id) for row in matches_df.collect()]
    expected = {
        (query, item)
        for query, n in enumerate(n_excluded)
        for item in rankings[query][n : n + 10]
    }
    assert len(set(pairs)) == len(pairs) == len(expected) and not set(pairs) & set(
        excluded
    )
    assert len(expected.intersection(pairs)) >= target * len(expected)


def test_queries_are_routed_only_to_candidate_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ITEMS", 300)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 20))
    queries = rng.normal(size=(600, 20))
    vectors = centroids[rng.integers(30, size=6000)] + rng.normal(0, 0.2, (6000, 20))
    no_exclusions_df = literal_table(spark, [], "query_id BIGINT, item_id BIGINT")
    items_df = create_vectors_df(spark, "item_id", vectors)
    queries_df = create_vectors_df(spark, "query_id", queries)
    index = vector_search.VectorIndex(
        items_df, no_exclusions_df, TileSearch(10, 20, None)
    )
    full_fanout = len(queries) * index.n_shards
    assert (
        index.n_shards >= 20
        and index.exact_visits(queries_df).count() < 0.3 * full_fanout
    )
    top_k = np.argsort(-queries @ vectors.T)[:, :10].tolist()
    expected = [
        (q, position, item)
        for q, items in enumerate(top_k)
        for position, item in enumerate(items, 1)
    ]
    assert_same_rows(index.exact(queries_df).drop("score"), expected)

    n_probes = index.calibrate(queries_df, vector_search.Recall(sample_queries=100))
    assert index.probe_visits(queries_df, n_probes).count() < 0.15 * full_fanout
    rows = index.probed(queries_df, n_probes).collect()
    assert_approximate_top_k(rows, range(600), range(6000), queries @ vectors.T)


@pytest.mark.parametrize(("n_queries", "n_items"), [(0, 5), (5, 0)])
def test_search_without_queries_or_items_returns_empty_result(
    spark, n_queries, n_items
):
    queries_df, items_df = (
        spark.range(n).selectExpr(f"id AS {id_col}", "array(1D, double(id)) AS vector")
        for id_col, n in (("query_id", n_queries), ("item_id", n_items))
    )
    no_exclusions_df = literal_table(spark, [], "query_id BIGINT, item_id BIGINT")
    matches_df = vector_search.find_top_k_matches(
        queries_df, items_df, no_exclusions_df, 3, 2, vector_search.Recall()
    )
    assert matches_df.isEmpty()


def test_fraction_of_scored_pairs_decreases_as_catalogue_grows(spark):
    rng = np.random.default_rng(0)
    scored_fractions = []
    queries = rng.normal(size=(100, 8))
    queries_df = create_vectors_df(spark, "query_id", queries)
    no_exclusions_df = literal_table(spark, [], "query_id BIGINT, item_id BIGINT")
    for n_items in (500, 5000, 50_000):
        vectors = rng.normal(size=(n_items, 8))
        n_scored = spark.sparkContext.accumulator(0)
        items_df = create_vectors_df(spark, "item_id", vectors)
        recall = vector_search.Recall()
        rows = vector_search.find_top_k_matches(
            queries_df, items_df, no_exclusions_df, 10, 8, recall, n_scored
        ).collect()
        assert_approximate_top_k(rows, range(100), range(n_items), queries @ vectors.T)
        scored_fractions.append(n_scored.value / (100 * n_items))
    assert scored_fractions[0] > 2 * scored_fractions[1] > 4 * scored_fractions[2]
