"""Helpers for comparing DataFrames with each other and with reference SQL results."""

import contextlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.sizes import BROADCAST_SETTING
from tillhouse.sources.schemas import SCHEMAS, table_path
from tillhouse.sources.scratch import materialize
from tillhouse.sql_specs import resolve_cte_dependencies

# Disable broadcasting so that small test inputs exercise the code path for large tables.
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_BROADCAST_NO_COALESCE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    """Return the rows of a query, resolving references to the library's named queries as CTEs."""
    return run_sql(data_dir, resolve_cte_dependencies(query)).to_pylist()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a materialized DataFrame; ``schema`` is a DDL string or the name of a raw table."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return materialize(spark.createDataFrame(table, spark_schema))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping a unique key to one column's value, or to a tuple of several."""
    rows = collect_rows(df)
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        yield plans


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra, missing = (
        sorted(rows, key=str)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"
