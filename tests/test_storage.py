import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, get_file_mtimes, create_df
from tests.samples import payment
from tillhouse.operators.sizes import BROADCAST_SETTING, input_bytes, is_small
from tillhouse.plans.versions import PaymentVersions
from tillhouse.session import settings
from tillhouse.sources import scratch
from tillhouse.sources.filesystem import Files
from tillhouse.sources.warehouse import MissingTableError, Warehouse

TABLE = "gold.things"


@pytest.fixture(scope="module")
def things(spark):
    return create_df(spark, [(1, "a"), (2, "b"), (3, "c")], "id int, part string")


def test_failed_replace_preserves_table_and_tags(warehouse, things):
    warehouse.replace(TABLE, things)
    warehouse.tag(TABLE, "checked")
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(TABLE, things.filter(F.assert_true(F.col("id") < 3).isNull()))
    assert (get_file_mtimes(warehouse.root), warehouse.tags(TABLE)) == (
        mtimes_before,
        ["checked"],
    )
    assert warehouse.read(TABLE).count() == 3


def test_workspace_deletes_intermediate_data_and_keeps_result(spark, things):
    with scratch.Workspace(spark) as workspace:
        result_df = workspace.keep(workspace.store(things))
        assert Files(spark).exists(workspace.folder)
    assert not Files(spark).exists(workspace.folder)
    assert result_df.count() == 3


def test_table_is_treated_as_missing_after_failed_overwrite(warehouse, things):
    warehouse.replace(TABLE, things)
    warehouse.tag(TABLE, "checked")
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(
            TABLE, things.filter(F.assert_true(F.col("id") < 3).isNull())
        )
    assert (warehouse.tables(), warehouse.tags(TABLE)) == ([], [])
    with pytest.raises(MissingTableError):
        warehouse.read(TABLE)


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    warehouse, things
):
    warehouse.replace(TABLE, things, "part")
    mtimes_before = get_file_mtimes(f"{warehouse.path(TABLE)}/part=c")
    updated_df = warehouse.read_partitions(TABLE, ["a", "b"]).withColumn(
        "part", F.lit("b")
    )
    warehouse.replace_partitions(TABLE, updated_df, ["a", "b"])
    assert collect_by_key(warehouse.read(TABLE), "id", "part") == {
        1: "b",
        2: "b",
        3: "c",
    }
    assert get_file_mtimes(f"{warehouse.path(TABLE)}/part=c") == mtimes_before


def test_append_does_not_commit_stale_output_from_crashed_job(warehouse, things):
    warehouse.replace(TABLE, things)
    # Task output is left in this directory if the application crashes before the job commits.
    stale_task_dir = (
        Path(warehouse.path(TABLE)) / "_temporary/0/task_202401010000_0001_m_000000"
    )
    files = get_file_mtimes(warehouse.path(TABLE))
    stale_task_dir.mkdir(parents=True)
    for i, file in enumerate(files):
        shutil.copy(file, stale_task_dir / f"part-{i}.parquet")
    warehouse.append(TABLE, things)
    assert warehouse.read(TABLE).count() == 6


def test_read_partitions_lists_only_requested_partitions(warehouse, things):
    warehouse.replace(TABLE, things, "part")
    (file,) = warehouse.read_partitions(TABLE, ["b", "absent"]).inputFiles()
    assert "/part=b/" in file


def test_retried_step_reuses_staged_rows_until_table_is_replaced(warehouse, things):
    warehouse.replace(TABLE, things)
    assert warehouse.stage(TABLE, "one", lambda: things).count() == 3
    assert warehouse.stage(TABLE, "one", lambda: things.limit(1)).count() == 3
    warehouse.replace(TABLE, things)
    assert warehouse.stage(TABLE, "one", lambda: things.limit(1)).count() == 1


def test_rewrite_recovers_table_after_incomplete_write(warehouse, things):
    warehouse.replace(TABLE, things)
    warehouse.rewrite(TABLE, lambda df: df.filter("id > 1"))
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(
            TABLE, things.filter(F.assert_true(F.col("id") < 0).isNull())
        )
    recovered_df = warehouse.rewrite(TABLE, lambda df: df.filter("id < 3"))
    assert collect_by_key(recovered_df, "id", "part") == {2: "b"}


@pytest.mark.parametrize("name", ["things", "gold...", "../gold.things", "gold.a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, things, name):
    with pytest.raises(ValueError, match="namespace.table"):
        warehouse.replace(name, things)


def test_unmanaged_directory_is_not_overwritten(warehouse, things):
    unmanaged_file = Path(warehouse.path(TABLE)) / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        warehouse.replace(TABLE, things)
    assert unmanaged_file.exists()


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = make_fake_session(
        "yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert scratch.get_scratch_root(cluster_session) == "hdfs:///shared"


def test_scratch_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_scratch_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(make_fake_session("yarn", {}))


def test_all_write_modes_use_zstd_and_avoid_plain_encoding(spark, warehouse, things):
    warehouse.replace(TABLE, things, "part")
    warehouse.append(TABLE, things)
    warehouse.replace_partitions(TABLE, things.filter("part = 'a'"), ["a"])
    versions = PaymentVersions(warehouse, "silver.versions")
    versions.start_over()
    # The payment is synthetic test data.
    versions.add("export", create_df(spark, [payment("P1")], "raw_payments"))
    columns = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in get_file_mtimes(warehouse.root)
    ]
    assert {column.compression for column in columns} == {"ZSTD"}
    assert not [column for column in columns if "PLAIN" in column.encodings]


def test_compressed_file_size_counts_double_against_broadcast_threshold(
    spark, warehouse, things
):
    stored_df = warehouse.replace(TABLE, things)
    sequential_df = warehouse.replace("gold.numbers", spark.range(100_000))
    cases = [
        (things, 1, True),
        (stored_df, 1, False),
        (stored_df, 2, True),
        (sequential_df, 2, False),
    ]
    for df, factor, expected in cases:
        with settings(spark, {BROADCAST_SETTING: str(factor * input_bytes(df))}):
            assert is_small(df) == expected


@pytest.mark.parametrize("given, used", [(None, "16"), ("0", "0")])
def test_partitions_use_concurrent_writers_unless_overridden_by_session(
    spark, tmp_path, given, used
):
    session = spark.newSession()
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if given:
        session.conf.set(key, given)
    warehouse = Warehouse(session, str(tmp_path))
    assert session.conf.get(key) == used
    df = session.range(0, 80, 1, 1).select(
        "id", (F.col("id") % 40).cast("string").alias("part")
    )
    stored_df = warehouse.overwrite(TABLE, df, "part")
    assert collect_by_key(stored_df, "id", "part") == {
        i: str(i % 40) for i in range(80)
    }
    assert session.conf.get(key) == used


@pytest.mark.parametrize("stop_at", ["part=a", "part=b", "_table.json"])
def test_rewrite_interrupted_during_file_move_resumes_without_data_loss(
    warehouse, things, stop_at
):
    expected = collect_by_key(
        warehouse.overwrite(TABLE, things, "part", ["kept"]), "id", "part"
    )
    original_move = warehouse._files.move

    def failing_move(source: str, target: str) -> None:
        if source.endswith(stop_at):
            raise ConnectionError
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse._files, "move", failing_move)
        warehouse.rewrite(TABLE, lambda df: df, keep_copy=False)
    assert not warehouse.has(TABLE)
    recovered_df = warehouse.rewrite(TABLE, lambda df: df, keep_copy=False)
    assert collect_by_key(recovered_df, "id", "part") == expected
    assert (warehouse.tables(), warehouse.tags(TABLE)) == ([TABLE], ["kept"])


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "id % 50 AS user_key", "'success' AS status"
    )
    warehouse.overwrite(TABLE, df)
    (row_group,) = (
        pq.read_metadata(file).row_group(0) for file in get_file_mtimes(warehouse.root)
    )
    assert ["RLE_DICTIONARY" in row_group.column(i).encodings for i in (0, 1)] == [
        False,
        True,
    ]
