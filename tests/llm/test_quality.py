"""Tests for the factorisation machine's formula and its accuracy on held-out labels."""

import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, create_df, collect_rows
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import quality, queries
from tillhouse.llm.corpus import read
from tillhouse.llm.factorisation import FactorisationMachine, SparseRows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.4, (4, 9)))
    row = {1: 0.5, 4: -1.0, 5: 0.25, 8: 1.0}
    logit = 0.3 + sum(model.weights[feature] * value for feature, value in row.items())
    for i, j in combinations(row, 2):
        logit += model.factors[:, i] @ model.factors[:, j] * row[i] * row[j]
    rows = SparseRows(
        np.array([2, *row]), np.array([1.0, *row.values()]), np.array([0, 1, 5])
    )
    assert model.probabilities(rows)[1] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.ravel(list(product((0, 1), (2, 3)))), np.ones(8), np.arange(0, 10, 2)
    )
    xor_labels = np.array([0.0, 1.0, 1.0, 0.0])
    assert FactorisationMachine.fit(rows, xor_labels, 4).probabilities(
        rows
    ) == pytest.approx(xor_labels, abs=0.1)


def test_predicts_held_out_labels(spark, medium_dir):
    labels = collect_by_key(read(spark, medium_dir, "labels"), "doc_id", "quality")
    scored = collect_rows(queries.quality_scores(spark, medium_dir))
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    # The texts are synthetic, and every second one is deliberately corrupted.
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 2 else "### "))
        for n in range(60)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, generate_text("a", 60)),
        (102, generate_text("b", 100_000)),
        rows[1],
    ]
    documents = create_documents_df(spark, rows + edge_cases)
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    labels = with_conflicting_columns(create_df(spark, label_rows, LABELS_SCHEMA))
    model = quality.train_quality_model(
        documents, labels, [F.col("source")], max_training_rows=30
    )

    scores = quality.score_documents(documents, model).collect()
    assert len(scores) == 65 and 0 <= dict(scores)[100] == dict(scores)[101] <= 1
    filtered_df = quality.drop_low_quality(documents, model)
    assert filtered_df.columns == documents.columns
    assert {row["doc_id"] for row in collect_rows(filtered_df)} - {100, 101} == {
        *range(1, 60, 2),
        None,
        102,
    }


def test_scores_default_to_one_half_without_labels(spark):
    documents = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = quality.train_quality_model(documents, create_df(spark, [], LABELS_SCHEMA))
    assert collect_by_key(
        quality.score_documents(documents, model), "doc_id", "score"
    ) == {1: 0.5, 2: 0.5}
