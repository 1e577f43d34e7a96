"""Run pipeline stages with checkpoints so that an interrupted run can resume.

Each stage attempt writes to a new directory, then adds a lineage marker containing its input path.
A later run reuses the attempts whose markers trace back to the same documents table. Existing
output is never overwritten or deleted.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.filesystem import Files
from tillhouse.sources.schemas import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_MARKER = "_made_from"
_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run any incomplete stages and return the paths of ``documents`` and each stage's output.

    Checkpoints are matched by path only, so use a new ``output_dir`` if tables or settings change.
    """
    files = Files(spark)
    input_path = files.qualified(table_path(data_dir, "documents"))
    paths = {"documents": input_path}
    for name, stage in stages:
        stage_dir = files.qualified(f"{output_dir}/{name}")
        if not (path := _find_completed_attempt(files, stage_dir, input_path)):
            path = f"{stage_dir}/{uuid.uuid4().hex}"
            _log.info("Writing %s to %s", name, path)
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(path)
            files.create_text(f"{path}/{_LINEAGE_MARKER}", input_path)
        paths[name] = input_path = path
    return paths


def stage_report(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the row count, text size in bytes and path of each stage's output, in stage order."""

    def compute_metrics(step: int, name: str) -> DataFrame:
        return spark.read.parquet(paths[name]).agg(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("n_rows"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
            F.lit(paths[name]).alias("path"),
        )

    return reduce(
        DataFrame.union, map(compute_metrics, range(len(paths)), paths)
    ).orderBy("step")


def _find_completed_attempt(
    files: Files, stage_dir: str, input_path: str
) -> str | None:
    for attempt in files.names(stage_dir):
        marker_path = f"{stage_dir}/{attempt}/{_LINEAGE_MARKER}"
        if files.exists(marker_path) and files.read_text(marker_path) == input_path:
            return f"{stage_dir}/{attempt}"
    return None
