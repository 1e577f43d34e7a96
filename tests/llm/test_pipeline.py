"""End-to-end pipeline tests on a synthetic corpus with one defect per stage, and on empty input."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from tests.helpers import create_df, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.corpus import read
from tillhouse.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
} | {"pipeline": corpus_pipeline.run}


def write_corpus(spark, folder: Path, **tables: list) -> str:
    for table, schema in TABLE_SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, tables.get(table, []), schema))
        df.write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    passage = generate_text("passage", 55)
    benchmark_text = generate_text("item", 20)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
        for doc_id in range(100, 120)
    }
    injected = {
        200: texts[0].upper().capitalize(),
        201: f"{texts[1]} again",
        300: f"{generate_text(300, 90)} ({passage})",
        301: f"{generate_text(301, 90)} [{passage}]",
        400: f"{generate_text(400, 90)} {benchmark_text}",
        500: generate_text("long", 30_000),
        501: None,
        502: "",
        None: generate_text("no id", 150),
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3])
        for doc_id, text in (texts | low_quality | injected).items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality))
        for doc_id in [*range(0, 120, 2), 500, 501, 502]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[5]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = source_df = read(spark, data_dir, "documents")
    snapshots = [Counter((row["doc_id"], row["text"]) for row in collect_rows(docs))]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == source_df.columns
        snapshots.append(
            Counter((row["doc_id"], row["text"]) for row in collect_rows(docs))
        )

    affected_ids = [
        {doc_id for doc_id, _ in before - after}
        for before, after in zip(snapshots, snapshots[1:5])
    ]
    assert affected_ids == [set(low_quality), {5, 200, 201}, {300, 301}, {400}]
    assert set(snapshots[3] - snapshots[2]) == {
        (300, f"{generate_text(300, 90)} ()"),
        (301, f"{generate_text(301, 90)} []"),
    }
    assert set(snapshots[5]) < set(snapshots[4]) and max(snapshots[5].values()) == 3


def test_removes_repeated_fifty_word_passages_regardless_of_word_length(spark):
    def make_passage(seed: int, n_words: int, n_bytes: int) -> str:
        words = list(str(7 ** (100 + seed))[:n_words])
        for i in range(n_bytes - 2 * n_words + 1):
            words[i % n_words] += "x"
        return " \n\t"[seed % 3].join(words)

    passages = [
        make_passage(n_bytes, 50, n_bytes)
        for n_bytes in (99, 100, 170, 238, 239, 240, 241)
    ]
    cases = [(passage, "") for passage in passages] + [(make_passage(0, 49, 200),) * 2]
    templates = [("(", ")"), ("{} [", "] {}"), ("{}<", ">")]
    texts, expected = [], []
    for passage, remainder in cases:
        for prefix, suffix in templates:
            context = [generate_text((len(texts), side), 70) for side in range(2)]
            texts.append((prefix + passage + suffix).format(*context))
            expected.append((prefix + remainder + suffix).format(*context))
    docs = create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    actual = sorted(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert [row.text for row in actual] == expected


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"))

    def run_query(query):
        return query(spark, data_dir).collect()

    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
