"""Tests for how the cube partitions its distinct user counts."""

import re

from tests.helpers import assert_same_rows, get_query_plan, run_sql
from tillhouse.analytics import cube
from tillhouse.sql_specs import get_spec_sql


def test_partition_count_grows_when_payers_exceed_rows_per_task(
    spark, built, odd_dir, monkeypatch
):
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 8)
    result_df = cube.gmv_cube(
        *built.get("priced_payments", "silver_users", "silver_merchants")
    )
    (num_partitions,) = re.findall(
        r"\(user_id#\d+, (\d+)\), REPARTITION_BY_NUM", get_query_plan(result_df)
    )
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(result_df, run_sql(odd_dir, get_spec_sql("star_gmv_cube")))
