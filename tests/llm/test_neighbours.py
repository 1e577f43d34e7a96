"""Test nearest-neighbour recall against brute-force search on synthetic vectors."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.helpers import collect_by_key, create_df
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from tillhouse.llm import neighbours, queries
from tillhouse.llm.corpus import read
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.llm.regions import Regions

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df: DataFrame, vectors: dict) -> float:
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id])
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert set(hits_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert all(
        len(hits) == 20 and hits == sorted(hits) for hits in hits_by_query.values()
    )
    expected = {
        query_id: brute_force.find_nearest_neighbours(vectors, query_id, 20)
        for query_id in hits_by_query
    }
    return np.mean(
        [
            vec_id in expected[query]
            for query in hits_by_query
            for _, vec_id in hits_by_query[query]
        ]
    )


def test_forest_has_high_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.1, (6000, 32)
    )
    forest = RandomProjectionForest(vectors, trees=16, leaf_size=24, seed=0)
    candidates = [forest.candidates(query, 24) for query in vectors[::100]]
    expected = [np.argsort(vectors @ -query)[:10] for query in vectors[::100]]
    assert np.mean(list(map(np.isin, expected, candidates))) > 0.9
    assert max(map(len, candidates)) < len(vectors) / 10


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, shard_rows=1000
    )
    assert compute_recall(result_df, vectors) >= 0.9


def test_queries_on_clustered_vectors_probe_few_regions_of_sampled_tree(
    spark, monkeypatch
):
    original_visits = Regions.visits
    regions_per_query = []

    def record_visits(regions, queries_df, *args):
        routed_df = original_visits(regions, queries_df, *args)
        regions_per_query.append(routed_df.count() / queries_df.count())
        return routed_df

    monkeypatch.setattr(Regions, "visits", record_visits)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(150, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (6000, 16)
    )
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        20,
        shard_rows=120,
        sample_components=2000 * 16,
    )
    assert compute_recall(result_df, vectors) >= 0.9
    brute_force_probes, routed_probes = regions_per_query
    assert brute_force_probes == 64 and routed_probes <= 8


def test_search_expands_beyond_small_regions_and_handles_unsampled_dimensions(spark):
    angles = np.linspace(0, 6, 200)
    circle_rows = enumerate(np.column_stack((np.cos(angles), np.sin(angles))).tolist())
    vectors_df = create_df(
        spark, [*circle_rows, (1000, [1.0]), (1001, [2.0])], VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    for sample_components in (0, 1000):
        result_df = neighbours.nearest_neighbours(
            vectors_df,
            queries_df,
            50,
            shard_rows=16,
            routing_recall=0,
            sample_components=sample_components,
        )
        counts = collect_by_key(
            result_df.groupBy("query_id").count(), "query_id", "count"
        )
        assert counts == {0: 50, 100: 50, 1000: 1}


def test_recall_on_embeddings_table(spark, small_dir):
    vectors = collect_by_key(
        read(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    assert compute_recall(queries.nearest_embeddings(spark, small_dir), vectors) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0, -1.0])] * 2,
        (1, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = neighbours.nearest_neighbours(vectors_df, queries_df, 20, shard_rows=1)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
