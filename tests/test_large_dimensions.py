"""No task holds all keys of a large dimension, however small its files are."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    create_df,
    get_query_plan,
    run_sql,
    written_plans,
)
from tillhouse.analytics import queries as analytics
from tillhouse.layers import marts
from tillhouse.operators import assertions, joins, key_sets, running, sizes
from tillhouse.plans import queries as plans
from tillhouse.plans.catalog import DIMENSIONS, STAR
from tillhouse.plans.models import Models
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize
from tillhouse.sql_specs import get_spec_sql

# Treat every table as large, while Spark still considers its files small enough to auto-broadcast.
AUTO_BROADCAST_ONLY_CONF = {sizes.BROADCAST_SETTING: "0"}


@pytest.fixture(scope="module")
def users(spark) -> DataFrame:
    columns = "concat('U', id) AS user_id", "id AS user_key"
    return materialize(spark.range(1, 4001, 1, 1).selectExpr(*columns), compact=True)


def verify_and_get_plans(spark, data_dir: str, query) -> str:
    """Check a query's result against its SQL spec and return the plans of all its writes."""
    with settings(spark, AUTO_BROADCAST_ONLY_CONF), written_plans() as captured_plans:
        result_df = materialize(query(spark, data_dir))
    assert_same_rows(result_df, run_sql(data_dir, get_spec_sql(query.__name__)))
    return "\n".join(captured_plans)


def get_shuffle_join_keys(plan: str) -> set[str]:
    """Return the leading join key of each shuffled hash join in the plan."""
    return set(re.findall(r"ShuffledHashJoin \[(\w+)#", plan))


def test_compact_dimension_lookup_bounds_partition_size(spark, users, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    payer_ids = ["U1"] * 1000 + [None] * 1000 + [f"U{i}" for i in range(4100)]
    fact_df = create_df(spark, enumerate(payer_ids), "id int, user_id string").coalesce(
        1
    )
    with settings(spark, AUTO_BROADCAST_ONLY_CONF):
        result_df = joins.lookup(fact_df, users, ["user_id"], "id")
        assert_same_rows(
            result_df, fact_df.join(users, "user_id", "left").select(result_df.columns)
        )
        partition_sizes = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 600


def test_distinct_counts_are_exact(spark):
    keys = [None, -(2**63), 2**63 - 1, 2**32, *range(-130, 130), *range(60, 70)]
    rows = [(group, key, key and key % 7) for group in ("a", None) for key in keys]
    df = create_df(
        spark, [*rows, ("none", None, None)], "group string, wide long, few int"
    )
    columns = {"wides": "wide", "fews": "few"}
    expected_df = df.groupBy("group").agg(
        *(F.count_distinct(columns[name]).alias(name) for name in columns)
    )
    assert_same_rows(key_sets.distinct_counts(df, ["group"], columns), expected_df)


def test_monthly_aggregation_avoids_count_distinct_and_expand(spark, odd_dir):
    plan = verify_and_get_plans(spark, odd_dir, plans.fct_monthly_partitions)
    assert {"user_id", "merchant_id"} <= get_shuffle_join_keys(plan)
    assert "count(distinct" not in plan and "Expand" not in plan


def test_layer_counts_report_builds_fact_with_shuffle_joins(spark, odd_dir):
    plan = verify_and_get_plans(spark, odd_dir, analytics.report_layer_counts)
    assert {"user_id", "merchant_id"} <= get_shuffle_join_keys(plan)


@pytest.mark.parametrize(
    ("known", "is_joined"), [([1, 2, 2, 3, None], False), ([1, 1, 3], True), ([], True)]
)
def test_orphan_keys_skips_join_only_for_contiguous_parent_keys(
    spark, known, is_joined
):
    foreign_keys = [0, 1, 2, 2, 3, 4, 4, None]
    child_df, parent_df = (
        create_df(spark, zip(keys), "user_key long") for keys in (foreign_keys, known)
    )
    expected = {
        str(key): foreign_keys.count(key) for key in set(foreign_keys) - {None, *known}
    }
    with settings(spark, AUTO_BROADCAST_ONLY_CONF):
        orphans_df = assertions.orphan_keys(child_df, {"user_key": parent_df})
        assert ("Join" in get_query_plan(orphans_df)) == is_joined
        assert collect_by_key(orphans_df, "column_value", "occurrences") == expected


def test_month_restatement_builds_fact_with_shuffle_joins(spark, odd_dir):
    plan = verify_and_get_plans(spark, odd_dir, plans.fct_month_restatement)
    assert {"user_id", "merchant_id"} <= get_shuffle_join_keys(plan)


@pytest.mark.parametrize(
    ("mart", "dimension"),
    [
        (marts.vip_gmv_summary, "dim_user"),
        (marts.refund_rate_by_merchant_category, "dim_merchant"),
    ],
)
def test_marts_do_not_broadcast_large_dimensions(spark, built, mart, dimension):
    with settings(spark, AUTO_BROADCAST_ONLY_CONF):
        mart_df = mart(*built.get("fct_payments", dimension))
        assert_same_rows(mart_df, built[mart.__name__])
        assert "Broadcast" not in get_query_plan(mart_df)


def test_resumed_build_uses_shuffle_joins_for_existing_dimensions(
    spark, odd_dir, built
):
    partial_build = Models.over(spark, odd_dir).build(
        ["silver_payments", *DIMENSIONS], run_id="first"
    )
    with settings(spark, AUTO_BROADCAST_ONLY_CONF), written_plans() as captured_plans:
        resumed_build = Models.over(spark, odd_dir, partial_build.warehouse.root).build(
            STAR, run_id="first"
        )
    assert {"user_id", "merchant_id"} <= get_shuffle_join_keys(
        "\n".join(captured_plans)
    )
    assert_same_rows(resumed_build["fct_payments"], built["fct_payments"])


def test_orphan_values_does_not_broadcast_compact_parent(spark, users):
    child_df = create_df(spark, zip(["U1", "U0", "U0", "", None]), "payer string")
    with settings(spark, AUTO_BROADCAST_ONLY_CONF):
        orphans_df = assertions.orphan_values(child_df, "payer", users, "user_id")
        assert collect_by_key(orphans_df, "column_value", "occurrences") == {
            "U0": 2,
            "": 1,
        }
        assert "Broadcast" not in get_query_plan(orphans_df)


@pytest.mark.parametrize(
    "limits", [{}, AUTO_BROADCAST_ONLY_CONF], ids=["broadcast", "shuffled"]
)
def test_users_and_merchants_are_joined_before_surrogate_key_stage(
    spark, built, limits
):
    with settings(spark, limits), written_plans() as captured_plans:
        fact_df = materialize(built.derive("fct_payments"))
    key_stage_plan, upstream_plan = captured_plans[-1].split(
        "Exchange shufflepartitionidpassthrough", 1
    )
    join_pattern = r"Join .*\[_dimension_(user_id|merchant_id)#"
    assert not re.findall(join_pattern, key_stage_plan)
    assert sorted(re.findall(join_pattern, upstream_plan)) == ["merchant_id", "user_id"]
    assert_same_rows(fact_df, built["fct_payments"])


def test_dense_key_is_unique_per_input_row_and_shared_by_its_join_matches(spark):
    df = create_df(spark, zip([None, None, "a", "b", "b", "c", "d"]), "id string")
    notes_df = create_df(
        spark, [("b", 1), ("b", 2), ("c", 3), ("c", 3)], "id string, note int"
    )

    def join_notes(left_df: DataFrame) -> DataFrame:
        return left_df.join(notes_df, "id", "left").select(*left_df.columns, "note")

    assert_same_rows(
        running.join_with_dense_key(df, "number", "id", join_notes),
        join_notes(running.with_dense_key(df, "number", "id")),
    )


@pytest.mark.parametrize("ids_per_map", [1, 16, 1000])
def test_packed_key_lookup_matches_left_join(spark, monkeypatch, ids_per_map):
    monkeypatch.setattr(joins, "MAX_UNPACKED_IDS", 0)
    monkeypatch.setattr(joins, "IDS_PER_MAP", ids_per_map)
    edge_cases = [
        ("U1", 1),
        ("U1", -1),
        ("", -2),
        (None, -3),
        ("keyless", None),
        ("u2 ", -4),
    ]
    key_rows = [*((f"U{i}", i) for i in range(200)), *edge_cases]
    keys_df = create_df(spark, key_rows, "user_id string, user_key long")
    payer_ids = [*(user_id for user_id, _ in key_rows), "U200", "u2"]
    fact_df = create_df(spark, enumerate(payer_ids), "id int, user_id string")
    result_df = joins.lookup_key(fact_df, keys_df, "id", fact_df)
    assert "map_from_entries" in get_query_plan(result_df)
    assert_same_rows(
        result_df, fact_df.join(keys_df, "user_id", "left").select(result_df.columns)
    )


def test_high_cardinality_keys_are_not_broadcast_despite_small_files(spark):
    range_df = spark.range(0, 500_000, 1, 1).selectExpr(
        "id AS user_id", "id AS user_key"
    )
    keys_df = materialize(range_df, compact=True)
    fact_df = create_df(spark, [(1, 7), (2, -1)], "id int, user_id long")
    with settings(
        spark, {sizes.BROADCAST_SETTING: str(128 * sizes.input_bytes(keys_df))}
    ):
        result_df = joins.lookup_key(fact_df, keys_df, "id", fact_df)
    assert "ShuffledHashJoin" in get_query_plan(result_df)
    assert collect_by_key(result_df, "id", "user_key") == {1: 7, 2: None}


def test_month_restatement_builds_fact_with_packed_keys(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_UNPACKED_IDS", 0)
    with written_plans() as captured_plans:
        result_df = plans.fct_month_restatement(spark, odd_dir)
    (fact_plan,) = (plan for plan in captured_plans if "AS payment_key" in plan)
    packed_columns = re.findall(r"collect_list\(struct\((\w+),", fact_plan)
    assert set(packed_columns) == {"user_id", "merchant_id"}
    assert_same_rows(result_df, run_sql(odd_dir, get_spec_sql("fct_month_restatement")))
