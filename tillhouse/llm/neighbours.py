"""Approximate nearest neighbour search by inner product, using random projection forests.

A top-level tree partitions the table into regions, and each query is routed to the most promising
ones. Regions skewed by heavily duplicated vectors are split into shards of bounded size. Each
shard's forest is searched with a single priority queue, the candidates in the visited leaves are
scored exactly, and the top results are merged across shards.

The number of regions and leaves to probe is calibrated automatically: a sample of queries is
answered by brute force, and all queries use the budget that reaches the target recall on it.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.llm.regions import REGION, SAMPLE_COMPONENTS, Regions, to_matrix
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Workspace

NUM_TREES = 32
LEAF_SIZE = 48
# Target recall within a shard, and the number of queries per block used to calibrate it.
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 48
# Fraction of neighbours the probed regions must contain, and the number of calibration queries.
ROUTING_RECALL = 0.99
ROUTING_QUERIES = 256
# Approximate limits on the rows and total components in a vector shard or query block.
SHARD_ROWS = 8192
SHARD_COMPONENTS = 2**22

_NEIGHBOUR_SCHEMA = (
    "query_id bigint, dimensions int, turn int, vec_id bigint, score double"
)

# Shard-local indices of a query's top vectors, and their scores.
_SearchResult = tuple[np.ndarray, np.ndarray]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    target_recall: float = TARGET_RECALL,
    shard_rows: int = SHARD_ROWS,
    routing_recall: float = ROUTING_RECALL,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Return the top ``count`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the inner product in double
    precision. Ranks start at 1, ties go to the smaller ID, and a query never matches its own ID.
    Recall is about ``routing_recall`` times ``target_recall``. Regions are fitted on a deterministic
    sample of about ``sample_components`` components, but every vector is indexed.

    Rows are dropped if the ID is null or the vector is null, empty, all zeros or contains a null or
    non-finite component. Queries are compared only with vectors of the same dimension. Rows are
    deduplicated by ID, keeping the greatest vector. Other columns are ignored, and the result is
    empty if either input is.
    """

    def max_region_rows(dimensions: int) -> int:
        return min(shard_rows, math.ceil(SHARD_COMPONENTS / dimensions))

    with Workspace(vectors.sparkSession) as work:
        regions = Regions(
            work.store(_filter_valid_vectors(vectors)),
            max_region_rows,
            sample_components,
            work,
        )
        queries = work.store(_filter_valid_vectors(queries))

        def find_top_k(
            query_df: DataFrame, budgets: dict[int, int], search: Callable
        ) -> DataFrame:
            visits = work.store(regions.visits(query_df, budgets, count + 1))
            candidates = _search_shards(
                regions, visits, partial(search, count=count), shard_rows, work
            )
            return top_per_key(
                candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
            )

        routed_queries = queries.filter(regions.has_tree)
        hash_order = [F.xxhash64("vec_id"), "vec_id"]
        sample_queries = top_per_key(
            routed_queries, ["dimensions"], hash_order, ROUTING_QUERIES, "draw"
        )
        regions_needed = F.ceil(F.percentile("turn", routing_recall)) + 1
        budgets = (
            find_top_k(sample_queries, {}, _Shard.scan)
            .groupBy("dimensions")
            .agg(regions_needed)
            .collect()
        )
        neighbours = find_top_k(
            queries, dict(budgets), partial(_Shard.search, recall=target_recall)
        )
        return work.keep(neighbours.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))
        .filter(F.exists("embedding", lambda value: value != 0))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", F.array_size("embedding"))
    )


def _search_shards(
    regions: Regions,
    visits: DataFrame,
    search: Callable[..., Iterable[_SearchResult]],
    shard_rows: int,
    work: Workspace,
) -> DataFrame:
    """Run ``search`` on every pair of vector shard and query block within each region."""
    arrow_schema = arrays.ddl_to_arrow_schema(_NEIGHBOUR_SCHEMA)

    def search_cell(vectors: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(vectors) and len(query_block)):
            return arrow_schema.empty_table()
        shard = _Shard(vectors)
        query_block = query_block.sort_by("vec_id")
        queries = list(
            zip(query_block["vec_id"].to_numpy(), to_matrix(query_block["embedding"]))
        )
        match_indices, scores = zip(*search(shard, queries))
        query_indices = np.arange(len(query_block)).repeat(
            list(map(len, match_indices))
        )
        query_columns = (
            query_block.select(["vec_id", "dimensions", "turn"])
            .take(query_indices)
            .columns
        )
        match_columns = shard.ids[np.concatenate(match_indices)], np.concatenate(scores)
        return pa.table([*query_columns, *match_columns], schema=arrow_schema)

    max_rows = F.least(
        F.lit(shard_rows), F.ceil(SHARD_COMPONENTS / F.col("dimensions"))
    )
    shard_counts, block_counts = (
        sizes.select(*REGION, F.ceil(F.col("count") / max_rows).alias(name))
        for sizes, name in (
            (regions.sizes, "shards"),
            (visits.groupBy(*REGION).count(), "blocks"),
        )
    )
    grid = work.store(shard_counts.join(block_counts, REGION))
    cell_keys = [*REGION, "shard", "block"]
    vector_groups = _replicate_across_grid(
        regions.vectors, grid, "shard", "block"
    ).groupBy(*cell_keys)
    query_groups = _replicate_across_grid(visits, grid, "block", "shard").groupBy(
        *cell_keys
    )
    return vector_groups.cogroup(query_groups).applyInArrow(
        search_cell, _NEIGHBOUR_SCHEMA
    )


def _replicate_across_grid(
    df: DataFrame, grid: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition rows along the grid's ``hash_axis`` and replicate them along ``replica_axis``."""
    return lookup(df, grid, REGION, "vec_id").select(
        *df.columns,
        F.pmod(F.xxhash64("vec_id"), f"{hash_axis}s").alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
            replica_axis
        ),
    )


class _Shard:
    """The vectors searched by one task, sorted by ID. Queries are ``(id, vector)`` tuples."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id")
        self.ids = vectors["vec_id"].to_numpy()
        self._vectors = to_matrix(vectors["embedding"])

    def scan(self, queries: list[tuple], count: int) -> Iterable[_SearchResult]:
        """Return each query's exact nearest neighbours by brute force."""
        return (
            self._rerank(*query, np.arange(len(self.ids)), count) for query in queries
        )

    def search(
        self, queries: list[tuple], count: int, recall: float
    ) -> Iterable[_SearchResult]:
        """Yield approximate neighbours, probing enough forest leaves to reach the target ``recall``."""
        forest = RandomProjectionForest(self._vectors, NUM_TREES, LEAF_SIZE, seed=0)
        sample_indices = np.random.default_rng(0).permutation(len(queries))[
            :CALIBRATION_QUERIES
        ]
        sample_queries = [queries[index] for index in sample_indices]
        required_budgets = [
            required
            for (_, query), (nearest, _) in zip(
                sample_queries, self.scan(sample_queries, count)
            )
            for required in forest.budgets_to_reach(query, nearest)
        ]
        budget = max(
            int(np.quantile(required_budgets or [0], recall, method="higher")),
            NUM_TREES,
        )
        for query_id, query in queries:
            num_leaves = budget
            min_candidates = min(count + 1, len(self.ids))
            while (
                len(candidates := forest.candidates(query, num_leaves)) < min_candidates
            ):
                num_leaves *= 2
            yield self._rerank(query_id, query, candidates, count)

    def _rerank(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, count: int
    ) -> _SearchResult:
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike a BLAS product, einsum scores identical vectors identically regardless of position.
        scores = np.einsum("ij,j->i", self._vectors.take(candidates, axis=0), query)
        threshold = (
            np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
        )
        top_indices = np.flatnonzero(scores >= threshold)
        top_indices = top_indices[
            np.argsort(-scores[top_indices], kind="stable")[:count]
        ]
        return candidates[top_indices], scores[top_indices]
