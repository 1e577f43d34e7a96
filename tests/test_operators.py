"""Compare each operator with a reference implementation on data with nulls, ties and a hot key."""

import datetime
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.helpers import (
    NO_BROADCAST_CONF,
    NO_BROADCAST_NO_COALESCE_CONF,
    assert_same_rows,
    collect_by_key,
    create_df,
    get_query_plan,
)
from tillhouse.operators import assertions, dedup, joins, running
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.sizes import is_small
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame where about 50% of rows share one key and 10% have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 50 + [None] * 10 + [f"k{i}" for i in range(38)] + ['q"\\', "é"]
    rows = [(i, rng.choice(keys), rng.choice([None, -5, 1, 7])) for i in range(6000)]
    return create_df(spark, rows, "id int, key string, value int")


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_running_aggregates_match_window_functions_without_skew(
    spark, skewed, monkeypatch, partition_by
):
    monkeypatch.setattr(running, "MAX_ROWS_PER_RANGE", 400)
    value = F.col("value")
    window = Window.partitionBy(*partition_by).orderBy("value", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "total": F.zeroifnull(F.sum(value).over(preceding_window)),
            "highest": F.max("id").over(preceding_window),
            "next": F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    aggregates = {
        "total": running.sum_before(value),
        "highest": running.max_before(F.col("id")),
        "next": running.min_after(value),
    }
    with settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        actual = running.with_running(skewed, aggregates, ["value", "id"], partition_by)
        assert_same_rows(actual, expected)
        assert get_max_partition_share(actual) < 0.15


def test_dense_keys_follow_byte_order_regardless_of_sample(spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_ROWS_PER_RANGE", 20)
    ids = [f"P{i}" for i in range(300)] + ["", "p", "PＡ", "P\U0001f600", "P\0", 'P"\n']
    df = create_df(spark, zip(ids), "id string")
    expected = {id_: key for key, id_ in enumerate(sorted(ids, key=str.encode), 11)}
    for sample_df in (df, df.filter("id > 'P5'"), df.filter("id = 'none'")):
        keyed_df = running.with_dense_key(
            df, "key", "id", after=10, sample_from=sample_df
        )
        assert collect_by_key(keyed_df, "id", "key") == expected


def test_plan_does_not_repeat_range_boundaries_per_search_step(spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_ROWS_PER_RANGE", 2)
    df = create_df(spark, [(f"id-{i}",) for i in range(512)], "id string")
    boundary_counts = Counter(
        re.findall(r"id-\d+", get_query_plan(running.with_dense_key(df, "key", "id")))
    )
    # Each boundary appears twice: once to count rows per range and once to number the rows.
    assert (len(boundary_counts), set(boundary_counts.values())) == (255, {2})


def test_dense_key_range_size_stays_bounded_for_large_table(spark):
    df = spark.range(20_000_000).select(F.concat(F.lit("id-"), "id").alias("id"))
    boundaries = set(
        re.findall(r"id-\d+", get_query_plan(running.with_dense_key(df, "key", "id")))
    )
    assert 20_000_000 / (len(boundaries) + 1) <= 500_000


def test_as_of_join_finds_latest_state(spark):
    rng = random.Random(5)
    timestamps = [None] + [
        datetime.datetime(2024, 1, day, 0, 0, 0, day) for day in range(1, 15)
    ]

    def generate_rows(count):
        keys = ["hot"] * 5 + ["a", "b", "c", None]
        return [(i, rng.choice(keys), rng.choice(timestamps)) for i in range(count)]

    def get_latest_state_no(key, event_ts):
        if key is None or event_ts is None:
            return None
        candidates = [
            (ts or datetime.datetime.min, -state_no)
            for state_no, k, ts in states
            if k == key
        ]
        eligible = [candidate for candidate in candidates if candidate[0] <= event_ts]
        return -max(eligible)[1] if eligible else None

    events = generate_rows(400)
    states = generate_rows(40)
    input_dfs = (
        create_df(spark, events, "id int, key string, at timestamp_ntz"),
        create_df(spark, states, "state_no int, key string, at timestamp_ntz"),
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = as_of_join(*input_dfs, ["key"], "at", "id", "found").select(
            "id", "found.state_no"
        )
        assert collect_by_key(joined_df, "id", "state_no") == {
            id_: get_latest_state_no(*rest) for id_, *rest in events
        }


def test_lookup_broadcasts_only_when_measured_size_is_small(spark, skewed):
    lookup_df = create_df(spark, [("hot", "busy")], "key string, name string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in get_query_plan(
            joins.lookup(skewed, lookup_df, ["key"], "id")
        )
    with settings(spark, NO_BROADCAST_CONF):
        assert "SortMergeJoin" in get_query_plan(
            joins.lookup(skewed, lookup_df, ["key"], "id")
        )


def test_source_of_unknown_size_is_not_small(spark):
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int"))


def test_lookup_salts_hot_and_null_keys_and_preserves_rows(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 60)
    lookup_rows = [("hot", "busy"), ("k1", "one"), (None, "none")]
    lookup_df = create_df(spark, lookup_rows, "key string, name string")
    with settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        unsalted_df = skewed.join(lookup_df, "key", "left").select(
            *skewed.columns, "name"
        )
        salted_df = joins.lookup(skewed, lookup_df, ["key"], "id")
        assert_same_rows(salted_df, unsalted_df)
        assert (
            get_max_partition_share(salted_df)
            < 0.3
            < get_max_partition_share(unsalted_df)
        )


def test_first_per_key_keeps_one_row_for_hot_null_and_unique_keys(skewed):
    df = materialize(
        skewed.withColumn("key", F.expr("if(id % 2 = 0, key, string(id))"))
    )
    deduped_df = dedup.first_per_key(df, ["key"], [F.desc("id")])
    assert_same_rows(
        deduped_df.select("key", "id"), df.groupBy("key").agg(F.max("id").alias("id"))
    )


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_query_plan(dedup.top_per_key(skewed, ["key"], ["id"], 3, "rank"))
    assert "row_number(), 3, Partial" in plan


def test_column_checks_count_violations_and_report_nulls_separately(spark):
    df = create_df(
        spark, enumerate(["a", "a", "A", "", None, None]), "id int, code string"
    )

    def collect_counts(violations_df):
        return collect_by_key(violations_df, "column_value", "occurrences")

    parent_df = create_df(spark, [("A",), (None,)], "known string")
    assert collect_counts(assertions.duplicate_values(df, "code")) == {"a": 2}
    assert collect_counts(assertions.unexpected_values(df, "code", ["a"])) == {
        "A": 1,
        "": 1,
    }
    assert collect_counts(assertions.orphan_values(df, "code", parent_df, "known")) == {
        "a": 2,
        "": 1,
    }
    nulls_df = assertions.null_cells(df, ["id", "code"], "id")
    assert collect_by_key(nulls_df, "id", "column_name") == {4: "code", 5: "code"}


@pytest.mark.parametrize("is_left_hot", [True, False])
def test_skew_join_is_correct_and_balanced_with_skew_on_either_side(
    spark, skewed, monkeypatch, is_left_hot
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    other_rows = [
        (i, key) for i, key in enumerate(["hot"] * 60 + ["k1", "absent", None])
    ]
    dfs_by_id_column = {
        "id": skewed,
        "other_id": create_df(spark, other_rows, "other_id int, key string"),
    }
    id_columns = sorted(dfs_by_id_column, reverse=not is_left_hot)
    left_df, right_df = (dfs_by_id_column[name] for name in id_columns)
    expected = left_df.join(right_df, "key").toArrow()
    assert_same_rows(joins.skew_join(left_df, right_df, ["key"], *id_columns), expected)
    with settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        joined_df = joins.skew_join(left_df, right_df, ["key"], *id_columns)
        assert_same_rows(joined_df, expected)
        assert get_max_partition_share(joined_df) < 0.3


def test_repartition_by_key_bounds_partition_size_and_skips_skewed_input(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    with settings(spark, NO_BROADCAST_CONF):
        repartitioned_df = dedup.repartition_by_key(skewed, ["id"])
        assert_same_rows(repartitioned_df, skewed)
        assert get_max_partition_share(repartitioned_df) * skewed.count() < 250
        for df in (skewed, skewed.filter("key IS NULL")):
            assert dedup.repartition_by_key(df, ["key"]) is df
