"""Tests for gzip-compressed CSV sources, using synthetic rows."""

import gzip

import pytest

from tests.helpers import assert_same_rows, create_df
from tests.samples import payment
from tillhouse.sources import csv_export
from tillhouse.sources.schemas import SCHEMAS


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_ending_is_detected_from_decompressed_text(spark, tmp_path, line_end):
    columns = SCHEMAS["raw_currencies"].names
    text = (",".join(columns) + line_end) * 3
    (tmp_path / "currencies.csv").mkdir()
    (tmp_path / "currencies.csv/part.csv.gz").write_bytes(
        gzip.compress(text.encode(), mtime=0)
    )
    df = csv_export.read_source(spark, str(tmp_path), "raw_currencies")
    assert df.collect() == [tuple(columns)] * 2


def test_compressed_export_round_trips(spark, tmp_path):
    df = create_df(
        spark, [payment("P1", order_id='a,"b"\r\nc'), payment(" P2")], "raw_payments"
    )
    csv_export.write_source(df, str(tmp_path), "raw_payments", packed=True)
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
    assert_same_rows(csv_export.read_source(spark, str(tmp_path), "raw_payments"), df)
