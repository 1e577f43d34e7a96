"""Test mix targets against a reference allocation, and rounding guarantees, on synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_by_key, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.samples import create_documents_df
from tillhouse.llm import mixing


def test_pivotal_sampling_preserves_total_and_expected_values():
    probabilities = [0.2, 0.9, 0.0, 0.5, 0.5, 1.0, 0.35]
    sizes = [10, 1, 4, 300, 7, 2, 25]
    outcomes = np.array(
        [mixing.pivot(probabilities, sizes, random.Random(n)) for n in range(5000)]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.025)


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(5)
    counts = {"A": 2, "B": 50, "a": 300, "Ａ": 25, "\U0001f600": 40, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w\xa0w\n" * rng.randint(1, 60), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[9],
        (None, "w " * 70, None, "a"),
        (-1, None, None, "B"),
        (-2, "", None, "B"),
    ]
    documents = create_documents_df(spark, rows)
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    plan = mixing.plan_mix(documents, weights)
    assert_same_rows(plan, mixing.plan_mix(documents.repartition(3), weights))

    sizes = Counter()
    sampled_sizes = Counter()
    plan_rows = collect_rows(plan)
    for _, text, _, source in rows:
        sizes[source] += brute_force.count_words(text)
    targets = brute_force.allocate_budget(
        sizes, dict(zip(counts, (5, 2, 1) * 2)), sizes.total()
    )
    assert len(plan_rows) == len(rows) and targets["A"] == 3 * sizes["A"]
    for row in plan_rows:
        source = row["source"]
        sampled_sizes[source] += row["size"] * row["copies"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(row["copies"] - targets[source] / sizes[source] * bool(row["size"])) < 1
        )
    assert all(abs(sampled_sizes[source] - targets[source]) <= 60 for source in counts)


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    rows = [
        *[(1, "w " * 50_000, None, "wanted")] * 2,
        (2, "w " * 100_000, None, "unlisted"),
    ]
    documents = create_documents_df(spark, [*rows, (3, "", None, "negative")])
    weight_rows = [
        ("wanted", 1.0),
        ("wanted", None),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    mixed_df = mixing.mix_sources(
        documents, create_df(spark, weight_rows, "source string, weight double")
    )
    assert mixed_df.columns == documents.columns
    assert collect_by_key(
        mixed_df.groupBy("copy", "doc_id").count(), "copy", "doc_id", "count"
    ) == {
        1: (1, 2),
        2: (1, 2),
    }
