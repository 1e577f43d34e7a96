"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written as Parquet, so they survive executor loss and downstream reads
benefit from column pruning.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import settings
from tillhouse.sources import parquet
from tillhouse.sources.filesystem import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted on application exit."""
    scratch_dir = _new_scratch_path(spark)
    Files(spark).create_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    ``compact`` uses the stored-table encoding, which is worthwhile at the scale of the payments table.
    """
    return _write(rows, f"{create_scratch_dir(rows.sparkSession)}/rows", compact)


class Workspace:
    """A scratch directory for a job's intermediate results, deleted when the ``with`` block exits.

    Each step's shuffle files are cleaned up as soon as its output is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = _new_scratch_path(spark)

    def __enter__(self) -> Self:
        self._remove = Files(self._spark).create_temporary_folder(self.folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result that is valid only inside the ``with`` block."""
        with settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _write(rows, f"{self.folder}/{uuid.uuid4().hex}")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the job's result so it remains available after the ``with`` block exits."""
        with settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(rows)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def _write(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    (parquet.writer(rows) if compact else rows.write).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
