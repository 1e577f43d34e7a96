"""Tests for resuming and rerunning a pipeline of stub stages, and for the CLI."""

import shutil

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, get_file_mtimes
from tests.llm.samples import create_documents_df
from tillhouse.llm import cli
from tillhouse.llm.stages import run_stages, stage_report


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("doc_id") < 3).isNull())


STAGES = [
    ("some", make_filter_stage("doc_id > 1")),
    ("null", make_filter_stage("text IS NULL")),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    documents = create_documents_df(spark, [(1, "License: MIT"), (2, "é"), (3, None)])
    documents.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_failed_run_resumes_without_recomputing_or_deleting_output(
    spark, data_dir, tmp_path
):
    with pytest.raises(SparkRuntimeException):
        run_stages(spark, [STAGES[0], ("null", failing)], data_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(str(tmp_path))

    stages = [
        ("some", failing),
        STAGES[1],
        ("none", make_filter_stage("false")),
        ("all", make_filter_stage("true")),
    ]
    report = stage_report(spark, run_stages(spark, stages, data_dir, str(tmp_path)))
    assert (
        mtimes_before and mtimes_before.items() < get_file_mtimes(str(tmp_path)).items()
    )
    assert report.select("stage", "n_rows", "n_bytes").collect() == [
        ("documents", 3, 14),
        ("some", 2, 2),
        ("null", 1, 0),
        ("none", 0, 0),
        ("all", 0, 0),
    ]


def test_rerunning_a_stage_recomputes_downstream_stages(spark, data_dir, tmp_path):
    first_paths = run_stages(spark, STAGES, data_dir, str(tmp_path))
    assert run_stages(spark, STAGES, data_dir, str(tmp_path)) == first_paths
    shutil.rmtree(tmp_path / "some")
    second_paths = run_stages(
        spark,
        [("some", make_filter_stage("false")), STAGES[1]],
        data_dir,
        str(tmp_path),
    )
    assert [
        spark.read.parquet(paths["null"]).count()
        for paths in (first_paths, second_paths)
    ] == [1, 0]


def test_cli_writes_output_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    command = ["licenses", "--data", data_dir, "--output", str(tmp_path / "found")]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    actual = collect_by_key(spark.read.parquet(command[-1]), "doc_id", "licenses")
    assert actual == {1: ["MIT"], 2: [], 3: []}
