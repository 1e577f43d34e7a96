"""Test CSV sources, file drops and the bronze load with synthetic, deliberately malformed text."""

import csv
import io
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_by_key, create_df, collect_rows
from tillhouse.layers import bronze, queries
from tillhouse.quality.profiling import column_profile
from tillhouse.session import settings
from tillhouse.sources import csv_export
from tillhouse.sources.schemas import PAYMENT_COLUMNS, read_table
from tillhouse.sources.warehouse import Warehouse

RATES_HEADER = "currency_code,rate_date,to_usd_rate\n"


def write_rates(source_dir: Path, lines: str, header: str = RATES_HEADER) -> str:
    source_dir.mkdir(exist_ok=True)
    (source_dir / "currency_rates.csv").write_text(
        header + lines, encoding="utf-8", newline=""
    )
    return str(source_dir)


@pytest.fixture(
    params=[(), ("raw_currency_rates",)], ids=["any text", "declared single-line"]
)
def load(request, spark, warehouse, tmp_path):
    """Provide a function that loads a rates CSV with tiny input splits and returns the bronze rows."""

    def load_rates(lines: str, header: str = RATES_HEADER) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        source_dir = write_rates(tmp_path / "source", lines, header)
        bronze.load_export(
            Warehouse(session, warehouse.root), source_dir, request.param
        )
        return warehouse.read("bronze.raw_currency_rates").collect()

    return load_rates


def test_arbitrary_text_round_trips_and_empty_strings_become_null(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "null",
        "商",
        "\U0001f600",
    ]
    values = [None] + [
        "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(400)
    ]
    rows = [rng.choices(values, k=3) for _ in range(1000)] + [
        ["x" * 70_000, "", None],
        [None] * 3,
    ]
    table = "raw_currency_rates"
    csv_export.write_source(
        create_df(spark, rows, table).coalesce(2), str(tmp_path), table
    )
    expected = [[value or None for value in row] for row in rows]
    actual = csv_export.read_source(spark, str(tmp_path), table)
    assert_same_rows(actual, create_df(spark, expected, table))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_with_either_line_ending(
    spark, tmp_path, line_end
):
    header = "\ufeff" + RATES_HEADER.replace("\n", line_end)
    source_dir = write_rates(
        tmp_path, f'"a\r\nb","c\nd","e\rf"{line_end * 2}g,,1{line_end}', header
    )
    df = csv_export.read_source(spark, source_dir, "raw_currency_rates")
    assert df.collect() == [("a\r\nb", "c\nd", "e\rf"), ("g", None, "1")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blank_line_before_header_is_skipped(load, line_end):
    header = line_end + RATES_HEADER.replace("\n", line_end)
    assert (
        load(f'stray"quote,"b,c", {line_end}' * 500, header)
        == [('stray"quote', "b,c", " ")] * 500
    )


def test_source_is_split_only_when_declared_single_line(spark, tmp_path):
    source_dir = write_rates(tmp_path, "a,2024-01-01,1\n" * 500)

    def count_partitions(single_line: bool) -> int:
        df = csv_export.read_source(
            spark, source_dir, "raw_currency_rates", single_line
        )
        return df.select(F.spark_partition_id(), "*").distinct().count()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (count_partitions(False), count_partitions(True)) == (1, 3)


@pytest.mark.parametrize(
    ("header", "line"),
    [
        ("rate_date,currency_code,to_usd_rate\n", "a,b,c\n"),
        (RATES_HEADER, "a,b,c\na,b\n"),
        (RATES_HEADER, "a,b,c\n  \na,b,c\n"),
    ],
    ids=["wrong header", "short record", "line of spaces"],
)
def test_malformed_source_raises_and_preserves_existing_table(
    load, warehouse, header, line
):
    original_rows = load("x,y,z\n")
    with pytest.raises(
        (Py4JJavaError, ValueError), match="header|MALFORMED_RECORD|of spaces"
    ):
        load(line, header)
    assert (
        warehouse.read("bronze.raw_currency_rates").collect()
        == original_rows
        == [("x", "y", "z")]
    )


def test_load_replaces_tables_and_skips_missing_sources(warehouse, tmp_path):
    table = "raw_currency_rates"
    first_load = bronze.load_export(
        warehouse, write_rates(tmp_path / "first", "a,b,c\n" * 3)
    )
    second_load = bronze.load_export(
        warehouse, write_rates(tmp_path / "second", "a,b,c\n")
    )
    third_load = bronze.load_export(warehouse, str(tmp_path / "nothing"))
    assert first_load[0] == ("raw_payments", "skipped", None, None)
    assert [first_load[-1], second_load[-1], third_load[-1]] == [
        (table, "replaced", None, 3),
        (table, "replaced", 3, 1),
        (table, "skipped", 1, 1),
    ]


def test_column_profile_returns_exact_counts_and_includes_empty_tables(spark):
    tables = {
        "filled": create_df(
            spark, zip(["a", "a", "A ", "\U0001f600", None]), "text string"
        ),
        "empty": create_df(spark, [], "text string"),
    }
    metrics = ("row_count", "null_count", "distinct_count", "total_chars")
    profile = collect_by_key(column_profile(tables), "table_name", *metrics)
    assert profile == {"filled": (5, 1, 3, 5), "empty": (0, 0, 0, 0)}


def parse_with_reference(file_id: int, text: str) -> list[dict]:
    def parse_line(line):
        try:
            return next(csv.reader(io.StringIO(line), strict=True), [""])
        except csv.Error:
            return None

    header_line, *lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    header, parsed_rows = parse_line(header_line), []
    for line_no, line in enumerate(lines, 2):
        values = parse_line(line)
        accepted = bool(header and values) and len(values) == len(header)
        values_by_column = dict(reversed(list(zip(header, values)))) if accepted else {}
        row = {name: values_by_column.get(name) or None for name in PAYMENT_COLUMNS}
        if line:
            parsed_rows.append(
                {"file_id": file_id, "line_no": line_no, "accepted": accepted, **row}
            )
    return parsed_rows


def test_payment_file_parsing_matches_stdlib_csv_reader(spark, medium_dir):
    files = collect_by_key(
        read_table(spark, medium_dir, "payment_files"), "file_id", "csv_text"
    )
    parsed_df = queries.bronze_parse_payment_files(spark, medium_dir).orderBy(
        "file_id", "line_no"
    )
    expected = [
        row for file in sorted(files.items()) for row in parse_with_reference(*file)
    ]
    assert collect_rows(parsed_df) == expected


def test_edge_case_file_lines_are_accepted_or_quarantined_exactly_once(
    spark, warehouse
):
    csv_texts = [
        '\ufeff"amount",payment_id,note,amount\r\n" 1,5",P1,"x ""y""",2\r\n\r\n"",P2,,\r\n',
        'payment_id,status\nP3\nP4,a,b\n"P5,open\nP6,in"side\n,\n \nP7,""""',
        "payment_id\n",
        "",
        '"payment_id\nP8',
        "\nP9",
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    for batch in (files[:2], files[1:]):
        lines_df = bronze.land_payment_files(
            warehouse, create_df(spark, batch, "payment_files")
        )
    expected = [
        row for file in enumerate(csv_texts) for row in parse_with_reference(*file)
    ]
    assert (
        collect_rows(lines_df.drop("rejected_text").orderBy("file_id", "line_no"))
        == expected
    )
    assert bronze.read_accepted_lines(warehouse).count() == sum(
        row["accepted"] for row in expected
    )
    rejected = {
        row["rejected_text"]
        for row in collect_rows(bronze.read_quarantined_lines(warehouse))
    }
    assert rejected == {"P3", "P4,a,b", '"P5,open', " ", "P8"}
