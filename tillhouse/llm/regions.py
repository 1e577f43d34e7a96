"""Top level of a vector index: a random-projection tree that partitions the table into regions.

The tree is fitted on a sample of bounded size, which also limits the data sent to tasks. Each
vector is then assigned to a leaf region, and queries probe only the highest-ranked regions.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.sources.scratch import Workspace

# Approximate total number of vector components in the sample (32 MiB).
SAMPLE_COMPONENTS = 2**22
# Regions with at most this many sampled vectors are not split further.
LEAF_SAMPLE = 16

REGION = ["dimensions", "region"]


def to_matrix(embeddings: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        arrays.flatten_lists(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


class Regions:
    """Materialized ``vectors`` with their assigned ``region``, and the region ``sizes``.

    Each vector dimension has its own tree, with at most roughly ``max_region_rows(dim)`` vectors
    per leaf. A dimension too rare to appear in the sample gets a single region.
    """

    def __init__(
        self,
        vectors: DataFrame,
        max_region_rows: Callable[[int], int],
        sample_components: int,
        work: Workspace,
    ):
        total_components = vectors.agg(F.sum("dimensions")).first()[0] or 1
        sample_fraction = min(sample_components / total_components, 1)
        is_sampled = (
            F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), total_components)
            < sample_components
        )
        sample = (
            vectors.filter(is_sampled)
            .toArrow()
            .sort_by("vec_id")["embedding"]
            .combine_chunks()
        )
        self._trees = trees = {
            dim: RandomProjectionForest(
                matrix,
                1,
                max(int(sample_fraction * max_region_rows(dim)), LEAF_SAMPLE),
                seed=1,
            )
            for dim, _, matrix in _group_by_dimension(sample)
        }

        @F.arrow_udf("int")
        def assign_regions(embeddings: pa.Array) -> pa.Array:
            regions = np.zeros(len(embeddings), np.int32)
            for dim, rows, matrix in _group_by_dimension(embeddings):
                if dim in trees:
                    regions[rows] = trees[dim].place(matrix, tree=0)
            return pa.array(regions)

        self.vectors = work.store(
            vectors.withColumn("region", assign_regions("embedding"))
        )
        self.sizes = work.store(self.vectors.groupBy(*REGION).count())
        self.has_tree = F.col("dimensions").isin(list(trees))
        self._held = {
            (dim, region): n
            for dim, region, n in self.sizes.filter(self.has_tree).collect()
        }

    def visits(
        self, queries: DataFrame, probe_budgets: Mapping[int, int], min_rows: int
    ) -> DataFrame:
        """Return one row per query and probed ``region``, ranked by ``turn`` (0 is best).

        ``probe_budgets`` maps each dimension to the number of regions to probe; dimensions without
        an entry probe all regions. Probing continues past the budget until the selected regions
        contain at least ``min_rows`` vectors.
        """
        trees, region_sizes = self._trees, self._held

        def select_regions(query: np.ndarray) -> list[int]:
            dim, regions, num_rows = len(query), [], 0
            if dim not in trees:
                return [0]
            for _, region in trees[dim].leaves(query):
                if (dim, region) in region_sizes:
                    regions.append(region)
                    num_rows += region_sizes[dim, region]
                if (
                    len(regions) >= probe_budgets.get(dim, math.inf)
                    and num_rows >= min_rows
                ):
                    break
            return regions

        @F.arrow_udf("array<int>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            query_regions = [
                select_regions(query.values.to_numpy().astype(np.float64))
                for query in embeddings
            ]
            return pa.array(query_regions, pa.list_(pa.int32()))

        return queries.select(
            "*", F.posexplode(route_queries("embedding")).alias("turn", "region")
        )


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, matrix)`` for each distinct vector dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, to_matrix(embeddings.take(rows))
