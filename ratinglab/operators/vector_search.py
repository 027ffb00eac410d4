"""Top-k maximum inner product search over an inverted file (IVF) index, without a cross join.

All items are indexed the same way regardless of data size. They are recursively bisected into
regions that each fit in a task, each region is clustered into small inverted lists, and nearby
lists are grouped into shards. Queries are routed only to the shards they need, using list summaries:

- Exact search first computes a score threshold from a query's top few lists. It then searches the
  shards where some list's upper bound reaches that threshold, and scores only those lists: first in
  single precision, then in double precision for lists that may contain a top-k item.
- Approximate search probes only a query's highest-ranked lists. The probe count is calibrated
  beforehand against an exact search on a bounded sample of the queries.

Each task cogroups one bounded salt bucket of queries with one bounded shard of lists or page of
summaries. Salting and sharding only partition the work and never change the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratinglab.functions.vectors import DEFAULT_RANK
from ratinglab.kernels.routing import (
    QUERY_DEMAND_SCHEMA,
    LIST_SUMMARY_COLUMNS,
    CANDIDATE_SHARDS_SCHEMA,
    PROBE_SCHEMA,
    gather_shards,
    probes_needed,
    to_promising_lists,
    to_shards_in_reach,
)
from ratinglab.kernels.top_scores import (
    LIST_SCHEMA,
    MATCH_SCHEMA,
    TileSearch,
    build_inverted_lists,
)
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.operators.ordering import top_per_group
from ratinglab.runtime import literal_array, task_slots
from ratinglab.sources.storage import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

# Index layout. These settings affect how much can be pruned, but not exact search results.
REGION_ITEMS = 32_768
LISTS_PER_SQRT_ITEMS = 5
LIST_SIZE_RANGE = range(8, 1025)
PAGE_LISTS = 50_000
FLOOR_PROBES_PER_MATCH = 2

# Task sizing.
SHARD_ITEMS = 100_000
QUERIES_PER_SALT = 50_000
MIN_QUERIES_PER_SALT = 500

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Recall:
    """Required recall@k for an approximate search, averaged over all queries.

    Recall is estimated on at most `sample_queries` queries, and the estimate must exceed `target`
    by `standard_errors` times its standard error.
    """

    target: float = 0.93
    sample_queries: int = 400
    standard_errors: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.target <= 1 or self.sample_queries < 1:
            raise ValueError(
                f"Recall needs a target above 0 and up to 1, and a sample: {self}"
            )

    def fewest_probes(self, query_ids: np.ndarray, required_probes: np.ndarray) -> int:
        """Return the minimum probe count that meets the target, given the probes per true match."""
        _, query_idx, n_matches = np.unique(
            query_ids, return_inverse=True, return_counts=True
        )
        for n_probes in np.unique(required_probes):
            recalls = np.bincount(query_idx, required_probes <= n_probes) / n_matches
            margin = self.standard_errors * recalls.std() / math.sqrt(len(recalls))
            if recalls.mean() - margin >= self.target:
                logger.info(
                    "%d probes find %.3f of the sample's best", n_probes, recalls.mean()
                )
                return int(n_probes)
        return 1


DEFAULT_RECALL = Recall()


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    rank: int = DEFAULT_RANK,
    recall: Recall | None = None,
    n_scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top `k` items per query as `query_id`, `position`, `item_id` and `score`.

    `queries` has `query_id` and `vector`, `items` has `item_id` and `vector`, and `excluded` lists
    the id pairs to omit. Scores are always exact dot products, ranked descending with ties broken
    by item id. Each query gets `k` rows unless fewer items are eligible. The search is exact unless
    `recall` is given. `n_scored` accumulates the number of pairs scored.
    """
    index = VectorIndex(
        items, excluded, TileSearch(k, rank, n_scored), reused=recall is not None
    )
    if recall is None:
        return index.exact(queries)
    return index.probed(queries, index.calibrate(queries, recall))


class VectorIndex:
    """Checkpointed inverted `lists` of all items, each assigned a `shard` and a summary `page`.

    Unless the index is `reused` across searches, only data that one search reads twice is
    checkpointed.
    """

    def __init__(
        self,
        items: DataFrame,
        excluded: DataFrame,
        search: TileSearch,
        reused: bool = True,
    ) -> None:
        items, item_metrics = checkpoint_with_metrics(items, n=F.count("*"))
        list_size = min(
            max(
                math.isqrt(item_metrics["n"]) // LISTS_PER_SQRT_ITEMS,
                LIST_SIZE_RANGE[0],
            ),
            LIST_SIZE_RANGE[-1],
        )
        regions = _assign_regions(items, item_metrics["n"]).groupBy("region")
        rank = search.rank
        lists, list_metrics = checkpoint_with_metrics(
            regions.applyInArrow(
                lambda region: build_inverted_lists(region, rank, list_size),
                LIST_SCHEMA,
            ),
            n=F.count("*"),
        )
        self.search = search
        self.n_pages = max(math.ceil(list_metrics["n"] / PAGE_LISTS), 1)
        paged_lists = lists.withColumn(
            "page", F.pmod(F.hash("list_id"), F.lit(self.n_pages))
        )
        self.lists, self.n_shards = _assign_shards(paged_lists, item_metrics["n"], rank)
        item_shards = self.lists.select(F.explode("item_ids").alias("item_id"), "shard")
        self.exclusions = (
            lookup(excluded, dimension(item_shards, "item_id"), how="inner")
            .groupBy("query_id", "shard")
            .agg(F.collect_set("item_id").alias("excluded"))
        )
        if reused or self.n_shards > 1:
            self.exclusions = checkpoint(self.exclusions)

    def exact(self, queries: DataFrame) -> DataFrame:
        """Return the exact top-k items for each query."""
        return self._best(self.exact_visits(queries)).drop("list_id")

    def probed(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return the top-k items from each query's `n_probes` highest-ranked lists per page.

        Falls back to exact search for queries whose probed lists have too few eligible items.
        """
        is_kth = F.col("position") == self.search.k
        top_k = self._best(self.probe_visits(queries, n_probes)).drop("list_id")
        matches, metrics = checkpoint_with_metrics(top_k, filled=F.count_if(is_kth))
        if metrics["filled"] == queries.count():
            return matches
        incomplete = dimension(
            queries.join(matches.where(is_kth), "query_id", "left_anti"), "query_id"
        )
        return incomplete.not_matching(matches).union(self.exact(incomplete.frame))

    def calibrate(self, queries: DataFrame, recall: Recall) -> int:
        """Estimate the number of probes needed to reach `recall`.

        Zero vectors are excluded from the sample because all items tie for them.
        """
        nonzero_queries = queries.where(F.exists("vector", lambda x: x != 0))
        sample = checkpoint(
            nonzero_queries.orderBy(F.xxhash64("query_id")).limit(recall.sample_queries)
        )
        per_query = self._best(self.exact_visits(sample)).groupBy("query_id")
        ground_truth = sample.join(
            per_query.agg(F.collect_list("list_id").alias("lists")), "query_id"
        )
        probe_counts = self._on_pages(
            ground_truth, recall.sample_queries, probes_needed, QUERY_DEMAND_SCHEMA
        ).toArrow()
        return recall.fewest_probes(
            probe_counts["query_id"].to_numpy(), probe_counts["need"].to_numpy()
        )

    def probe_visits(
        self, queries: DataFrame, n_probes: int, rough: bool = False
    ) -> DataFrame:
        """Return one row per query and `shard` that contains any of its highest-ranked `lists`."""
        route = partial(to_promising_lists, n_probes=n_probes, rough=rough)
        return checkpoint(self._on_pages(queries, queries.count(), route, PROBE_SCHEMA))

    def exact_visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and `shard` that may contain one of its top-k items."""
        if self.n_shards == 1:
            return queries.withColumn("shard", F.lit(0))
        k = self.search.k
        n_probes = math.ceil(FLOOR_PROBES_PER_MATCH * k / self.n_pages)
        initial_probes = self.probe_visits(queries, n_probes, rough=True)
        kth_matches = self._best(initial_probes).where(F.col("position") == k)
        thresholds = kth_matches.selectExpr("query_id", "score AS floor")
        with_thresholds = queries.join(thresholds, "query_id", "left")
        # Checkpoint before exploding the shard array to avoid storing a copy of the query per shard.
        candidate_shards = self._on_pages(
            with_thresholds,
            queries.count(),
            to_shards_in_reach,
            CANDIDATE_SHARDS_SCHEMA,
        )
        return (
            checkpoint(candidate_shards)
            .withColumn("shard", F.explode("shards"))
            .drop("shards")
        )

    def _best(self, routed_queries: DataFrame) -> DataFrame:
        with_exclusions = routed_queries.join(
            self.exclusions, ["query_id", "shard"], "left"
        )
        counts = routed_queries.groupBy("shard").count().toArrow()
        query_counts = np.bincount(
            counts["shard"].to_numpy(), counts["count"].to_numpy()
        )
        lists = self.lists.drop("spread")
        search = self.search
        matches = _apply_tile_kernel(
            with_exclusions, lists, "shard", query_counts, search.matches, MATCH_SCHEMA
        )
        top_k = top_per_group(
            matches, ["query_id"], [F.desc("score"), "item_id"], search.k
        )
        return top_k.select("query_id", "position", "item_id", "score", "list_id")

    def _on_pages(
        self,
        queries: DataFrame,
        n_queries: int,
        kernel: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        all_pages = F.explode(F.sequence(F.lit(0), F.lit(self.n_pages - 1)))
        replicated_queries = queries.withColumn("page", all_pages)
        summaries = self.lists.select("page", *LIST_SUMMARY_COLUMNS)
        query_counts = np.full(self.n_pages, n_queries)
        bound_kernel = partial(kernel, rank=self.search.rank)
        return _apply_tile_kernel(
            replicated_queries, summaries, "page", query_counts, bound_kernel, schema
        )


def _assign_regions(items: DataFrame, n_items: int) -> DataFrame:
    """Add `region` by bisecting each oversized region at the mean of its highest-variance axis."""
    assigned = items.withColumn("region", F.lit(0).cast("long"))
    while n_items > REGION_ITEMS:
        # Round to single precision so that summation order does not affect the split.
        axis_stats = F.struct(
            F.var_pop("x").cast("float").alias("variance"),
            F.col("axis"),
            F.avg("x").cast("float").alias("mean"),
            F.min("x").alias("least"),
            F.max("x").alias("greatest"),
        )
        oversized_regions = (
            assigned.select("region", F.posexplode("vector").alias("axis", "x"))
            .groupBy("region", "axis")
            .agg(F.count("*").alias("n"), axis_stats.alias("shape"))
            .where(F.col("n") > REGION_ITEMS)
            .groupBy("region")
            .agg(F.max("shape").alias("shape"))
        )
        split_points = dimension(
            oversized_regions.select("region", "shape.*"), "region"
        )
        if not split_points.n_rows:
            break
        split_side = F.expr(
            "if(least <= mean AND mean < greatest, vector[axis] > mean,"
            " xxhash64(region, item_id) > 0)"
        )
        region = F.when(F.isnull("axis"), F.col("region")).otherwise(
            F.xxhash64("region", split_side)
        )
        assigned = checkpoint(
            lookup(assigned, split_points).select(
                *items.columns, region.alias("region")
            )
        )
    return assigned


def _assign_shards(lists: DataFrame, n_items: int, rank: int) -> tuple[DataFrame, int]:
    """Assign nearby lists within a page to the same `shard`. Return the lists and shard count."""
    if n_items <= SHARD_ITEMS:
        return lists.withColumn("shard", F.lit(0)), 1
    summaries = lists.select(
        "page", "list_id", "centre", "radius", F.size("item_ids").alias("n")
    )
    pages = summaries.groupBy("page")
    build_shards = partial(gather_shards, rank=rank, shard_items=SHARD_ITEMS)
    assignments = dimension(
        pages.applyInArrow(
            lambda page: build_shards(page), "list_id BIGINT, page INT, place INT"
        ),
        "list_id",
        n_pages=F.max("page") + 1,
        n_places=F.max("place") + 1,
    )
    shard = (F.col("place") * assignments.measures["n_pages"] + F.col("page")).alias(
        "shard"
    )
    return checkpoint(lookup(lists, assignments.select(shard))), math.prod(
        assignments.measures.values()
    )


def _apply_tile_kernel(
    queries: DataFrame,
    lists: DataFrame,
    key_col: str,
    query_counts: np.ndarray,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Cogroup `queries` and `lists` on `key_col` and apply `kernel`. Hot keys get more salts."""
    queries_per_slot = math.ceil(query_counts.sum() / task_slots(queries.sparkSession))
    salt_counts = np.ceil(
        query_counts
        / min(max(queries_per_slot, MIN_QUERIES_PER_SALT), QUERIES_PER_SALT)
    ).astype(int)
    n_salts, first_task = (
        F.get(literal_array(values.tolist(), "INT"), F.col(key_col))
        for values in (salt_counts, np.cumsum(salt_counts) - salt_counts)
    )

    def group_by_task(df: DataFrame, task_id: Column) -> GroupedData:
        assigned = df.withColumn("task", task_id)
        return assigned.repartitionById(max(int(salt_counts.sum()), 1), "task").groupBy(
            "task"
        )

    queried_lists = lists.where(n_salts > 0)
    tiles = group_by_task(
        queries, first_task + F.pmod(F.hash("query_id"), n_salts)
    ).cogroup(
        group_by_task(
            queried_lists, F.explode(F.sequence(first_task, first_task + n_salts - 1))
        )
    )
    return tiles.applyInArrow(
        lambda query_batch, list_batch: kernel(query_batch, list_batch), schema
    )
