"""Table storage as plain Parquet directories, ``<root>/<namespace>/<table>``, for any job."""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import parquet, scratch
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.filesystem import Files

_NAMESPACE_MARKER = "_namespace"
_MARKER = "_table.json"
_TAGS = "_tags"
_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task writes to up to this many partitions concurrently before it falls back to sorting rows.
MAX_OPEN_FILES = 16


class MissingTableError(LookupError):
    """The table does not exist, or its last write did not complete."""


class Warehouse:
    """Reads and writes tables named ``namespace.table`` under one root folder.

    A marker file with the schema is written after a table's rows. A table without it is
    unfinished and is never read. Tags are empty files that record what has been done to a table;
    they go when the table is replaced. A table has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        if set(root) & set("*?[{"):
            raise ValueError(f"Spark would read {root!r} as a pattern, not as a folder")
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)
        self._claiming = threading.Lock()
        # Never reset this: a write planned without a sort fails if the setting is unset mid-write.
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch space that lasts until the application exits."""
        return cls(spark, scratch.create_scratch_dir(spark))

    def path(self, table: str) -> str:
        """Return the table's directory, validating the name to prevent path traversal."""
        namespace, _, name = table.partition(".")
        if not (namespace.isidentifier() and name.isidentifier()):
            raise ValueError(f"{table!r} is not of the form namespace.table")
        return f"{self.root}/{namespace}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table exists and is committed."""
        try:
            self._describe(table)
        except MissingTableError:
            return False
        return True

    def tables(self) -> list[str]:
        """List the names of all committed tables."""
        return [
            f"{namespace}.{name}"
            for namespace in filter(str.isidentifier, self._files.names(self.root))
            for name in filter(
                str.isidentifier, self._files.names(f"{self.root}/{namespace}")
            )
            if self.has(f"{namespace}.{name}")
        ]

    def schema(self, table: str) -> StructType:
        """Return the declared schema, which is available even if the table has no data files."""
        return StructType.fromJson(self._describe(table)["schema"])

    def version(self, table: str) -> str:
        """Return the version ID, which changes whenever the whole table is replaced."""
        return self._describe(table)["version"]

    def partitions(self, table: str) -> list[str]:
        """List the table's partition values as sorted strings."""
        prefix = f"{self._describe(table)['partition_by']}="
        names = self._files.names(self.path(table))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, table: str) -> DataFrame:
        """Read all rows of a committed table."""
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def read_partitions(self, table: str, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        partition_dirs = self._partition_folders(table, values)
        if not partition_dirs:
            return constant_rows(self.spark, [], self.schema(table))
        reader = self.spark.read.schema(self.schema(table)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*partition_dirs)

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if self.has(table):
            return
        if self._files.any_name(self.path(table)):
            raise MissingTableError(f"{table} is unfinished and must be replaced")
        self._claim_namespace(table)
        self._finish(table, schema, partition_by)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table with ``df``, leaving it unchanged if computing ``df`` fails."""
        if not self.has(table):
            return self.overwrite(table, df, partition_by)
        with scratch.Workspace(self.spark) as staging:
            return self.overwrite(table, staging.store(df), partition_by)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        tags: Iterable[str] = (),
    ) -> DataFrame:
        """Overwrite a recomputable table in a single write; a failure leaves it uncommitted."""
        self._claim_namespace(table)
        self._write(table, df, partition_by, tags)
        self._finish(table, df.schema, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def truncate(
        self, table: str, schema: StructType, tags: Iterable[str] = ()
    ) -> None:
        """Replace a table with an empty, unpartitioned one."""
        self._claim_namespace(table)
        # Use a partitioned write: an unpartitioned one leaves an empty file with no bucket ID.
        self._write(
            table, constant_rows(self.spark, [], schema), schema.names[-1], tags
        )
        self._finish(table, schema, None)

    def rewrite(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        transform_tags: Callable[[list[str]], Iterable[str]] = list,
        keep_copy: bool = True,
    ) -> DataFrame:
        """Rewrite a table by applying ``transform`` to its rows and ``transform_tags`` to its tags.

        The new rows are staged first. If a crash left the table uncommitted, it is restored from
        the staged copy, so data that cannot be recomputed, such as its keys, is never lost. If
        ``keep_copy`` is false, the staged files are moved into the table to avoid a second write.
        """
        staging_table = _staging_table(table)
        if not self.has(table) and self.has(staging_table):
            self._publish(staging_table, table)
        partition_by = self._describe(table)["partition_by"]
        tags = transform_tags(self.tags(table))
        staged_df = self.overwrite(
            staging_table, transform(self.read(table)), partition_by, tags
        )
        if keep_copy:
            return self.overwrite(
                table, staged_df, partition_by, self.tags(staging_table)
            )
        self._publish(staging_table, table)
        return self.read(table)

    def can_rewrite(self, table: str) -> bool:
        """Return whether the table is committed or can be restored from its last rewrite."""
        return self.has(table) or self.has(_staging_table(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        partition_by = self._describe(table)["partition_by"]
        writer = parquet.writer(df.to(self.schema(table)))
        # With the default attempt ID, this job would also commit a crashed job's task output.
        writer = writer.option(_ATTEMPT_NUMBER, uuid.uuid4().int % 2**31)
        writer.parquet(self.path(table), mode="append", partitionBy=partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, values: Iterable[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others untouched.

        ``df`` may read from the same partitions, because Spark only replaces them at commit time.
        """
        schema = self.schema(table)
        partition_by = self._describe(table)["partition_by"]
        partition_dirs = self._partition_folders(table, values)
        old_files = {
            path: self._files.any_name(path, "*.parquet") for path in partition_dirs
        }
        writer = parquet.writer(df.to(schema)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_by)
        # Dynamic overwrite skips partitions with no new rows, so clear them explicitly. File names
        # are unique per write, so a partition that still has an old file was skipped.
        for path, old_file in old_files.items():
            if old_file and self._files.exists(f"{path}/{old_file}"):
                empty_df = constant_rows(self.spark, [], schema).drop(partition_by)
                empty_df.write.parquet(path, mode="overwrite")

    @contextmanager
    def bucketed(self, table: str, column: str, num_buckets: int) -> Iterator[str]:
        """Temporarily register the table's files as a bucketed catalog table and yield its name."""
        name = f"tillhouse_{uuid.uuid4().hex}"
        schema_ddl = self.schema(table).toDDL()
        location = (
            self._files.qualified(self.path(table))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in parquet.OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet OPTIONS ({options}) "
            f"CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            # The table is external, so this removes the catalog entry and keeps the files.
            self.spark.sql(f"DROP TABLE {name}")

    def stage(
        self, table: str, step: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Stage and return the rows that ``step`` is about to write to the table.

        A step retried after a crash reuses the rows from its first attempt instead of
        recomputing them from a table that it may have partially updated.
        """
        staging_table = _step_table(table)
        if not self.has_staged(table, step):
            self.overwrite(staging_table, compute())
            self.tag(staging_table, f"{self.version(table)}-{step}")
        return self.read(staging_table)

    def has_staged(self, table: str, step: str) -> bool:
        """Return whether a previous attempt of the step already staged its rows."""
        return f"{self.version(table)}-{step}" in self.tags(_step_table(table))

    def tags(self, table: str) -> list[str]:
        """List the tags added since the table was last replaced, in sorted order."""
        return self._files.names(f"{self.path(table)}/{_TAGS}")

    def tag(self, table: str, tag: str) -> None:
        """Add a tag recording an operation applied to the table."""
        if tag not in self.tags(table):
            self._files.create_text(f"{self.path(table)}/{_TAGS}/{tag}")

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, tags: Iterable[str]
    ) -> None:
        writer = parquet.writer(df).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_by)
        for tag in tags:
            self.tag(table, tag)

    def _publish(self, staging_table: str, table: str) -> None:
        """Move staged files into the table, commit marker last, to allow resuming after a crash."""
        source = self.path(staging_table)
        target = self.path(table)
        truncate_marker = f"{target}/_emptied-for-{self.version(staging_table)}"
        if not self._files.exists(truncate_marker):
            empty_df = constant_rows(self.spark, [], "value int, part int")
            self._write(table, empty_df, "part", self.tags(staging_table))
            self._files.create_text(truncate_marker)
        entries = [
            name
            for name in self._files.names(source)
            if not name.startswith(("_", "."))
        ]
        for name in (*entries, _MARKER):
            self._files.move(f"{source}/{name}", f"{target}/{name}")

    def _claim_namespace(self, table: str) -> None:
        """Create the table's namespace if missing. Reject a non-empty directory with no marker."""
        path = self.path(table).rpartition("/")[0]
        with self._claiming:
            if self._files.exists(f"{path}/{_NAMESPACE_MARKER}"):
                return
            if self._files.any_name(path):
                raise FileExistsError(
                    f"{path} holds files but is no namespace of a warehouse"
                )
            self._files.create_text(f"{path}/{_NAMESPACE_MARKER}")

    def _partition_folders(self, table: str, values: Iterable[str]) -> list[str]:
        prefix = f"{self.path(table)}/{self._describe(table)['partition_by']}="
        requested_values = set(values)
        return [
            prefix + value
            for value in self.partitions(table)
            if value in requested_values
        ]

    def _finish(self, table: str, schema: StructType, partition_by: str | None) -> None:
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "version": uuid.uuid4().hex,
        }
        self._files.create_text(f"{self.path(table)}/{_MARKER}", json.dumps(metadata))

    def _describe(self, table: str) -> dict:
        marker_path = f"{self.path(table)}/{_MARKER}"
        if not self._files.exists(marker_path):
            raise MissingTableError(f"{table} is not in {self.root}")
        try:
            return json.loads(self._files.read_text(marker_path))
        except json.JSONDecodeError as error:
            raise MissingTableError(f"{table} is unfinished") from error


def _staging_table(table: str) -> str:
    return f"staging.{table.replace('.', '_')}"


def _step_table(table: str) -> str:
    return f"{_staging_table(table)}_step"


def partition_values(df: DataFrame, column: str) -> list[str]:
    """Return a partition column's sorted distinct days or months, a set small enough to collect."""
    rows = df.select(F.col(column).cast("string")).distinct().collect()
    return sorted(value for (value,) in rows)
