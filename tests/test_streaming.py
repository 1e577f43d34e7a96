"""Streaming results are independent of order, batching, restarts and replays. Data is synthetic."""

import datetime
import json
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    run_sql,
)
from tests.samples import make_message, payment
from tillhouse.jobs import STREAMING_JOBS
from tillhouse.operators import joins
from tillhouse.plans.models import Models
from tillhouse.session import settings
from tillhouse.sql_specs import get_spec_sql
from tillhouse.streaming import bursts, dashboards, landing, raw_files, retries
from tillhouse.streaming.messages import parse_messages


def delete_last_commits(root) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash after writing a batch."""
    for commits_dir in root.glob("_streams/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    """Ingest the shuffled feed in four batches over three days, crashing all jobs between days."""
    feed_dir = tmp_path_factory.mktemp("feed")
    root = tmp_path_factory.mktemp("live")
    models = Models.over(spark, odd_dir, str(root))
    messages = samples.generate_dirty_tables()["payment_messages"]
    for day, batches in {
        "2024-04-02": [0],
        "2024-04-03": [1, 2],
        "2024-04-04": [3],
    }.items():
        delete_last_commits(root)
        for batch in batches:
            samples.write_parquet_file(
                feed_dir / f"{batch}.parquet", "payment_messages", messages[batch::4]
            )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(F, "current_timestamp", partial(F.to_timestamp, F.lit(day)))
            landing.start_landing(
                models.warehouse, str(feed_dir), files_per_batch=1
            ).awaitTermination()
        for query in [start(models) for start, _ in STREAMING_JOBS.values()]:
            query.awaitTermination()
    return models.warehouse


def test_every_message_is_landed_exactly_once(streamed, odd_dir):
    expected = run_sql(odd_dir, get_spec_sql("stream_feed_landing"))
    assert_same_rows(landing.read_landed_messages(streamed), expected)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_result_matches_batch_query(streamed, odd_dir, name):
    _, read = STREAMING_JOBS[name]
    assert_same_rows(read(streamed), run_sql(odd_dir, get_spec_sql(f"stream_{name}")))


def test_running_stream_survives_dimension_rebuild(models, odd_dir, tmp_path):
    feed_dir = tmp_path / "feed"
    messages = samples.generate_dirty_tables()["payment_messages"]
    feed_dir.mkdir()
    queries = [landing.start_landing(models.warehouse, str(feed_dir), "1 second")]
    queries.append(dashboards.start_category_gmv(models, "1 second"))
    queries.append(dashboards.start_minute_kpi(models, "1 second"))
    try:
        for batch in range(2):
            models.build(["silver_users", "dim_currency"])
            samples.write_parquet_file(
                tmp_path / "next", "payment_messages", messages[batch::2]
            )
            (tmp_path / "next").rename(feed_dir / f"{batch}.parquet")
            for query in queries:
                query.processAllAvailable()
        # Only the stream that joins the dimension tables needs all the session's shuffle partitions.
        state_operators = [
            query.lastProgress["stateOperators"][0] for query in queries[1:]
        ]
        assert [operator["numShufflePartitions"] for operator in state_operators] == [
            8,
            4,
        ]
        assert models.spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for query in queries:
            query.stop()
    expected = run_sql(odd_dir, get_spec_sql("stream_category_gmv"))
    assert_same_rows(dashboards.CATEGORY_GMV.read(models.warehouse), expected)


def test_rejected_messages_keep_their_payload(streamed):
    sent = {
        row["message_id"]: row["payload"]
        for row in samples.generate_dirty_tables()["payment_messages"]
    }
    rejected = collect_by_key(
        landing.rejected_messages(streamed), "message_id", "payload"
    )
    assert (
        len(rejected)
        == landing.read_landed_messages(streamed).filter("NOT accepted").count()
        > 0
    )
    assert rejected.items() <= sent.items()


def test_accepts_only_single_json_object_with_payment_id(spark):
    payloads = {
        ' {"note": {"payment_id": "X", "list": [1]}, "payment_id": "P\\u0031"}\n': "P1",
        '{"payment_id": " ", "damage": "none", "items": 3}': " ",
        '{"payment_id": "P1"} trailing': None,
        '{"payment_id": "P1"},{"payment_id": "P2"}': None,
        '{"payment_id": "P1"}]}': None,
        '[{"payment_id": "P1"}]': None,
        '{"payment_id": "P1",}': None,
        '{"payment_id": "P1"': None,
        "{'payment_id': 'P1'}": None,
        '{"Payment_Id": "P1"}': None,
        '{"payment_id": ""}': None,
        json.dumps('{"payment_id": "P1"}'): None,
        "null": None,
        "": None,
    }
    messages = [
        make_message(message_id, "2024-04-01", payload)
        for message_id, payload in enumerate(payloads)
    ]
    parsed = parse_messages(create_df(spark, messages, "payment_messages"))
    expected = {
        payload: (payment_id is not None, payment_id)
        for payload, payment_id in payloads.items()
    }
    assert collect_by_key(parsed, "payload", "accepted", "payment_id") == expected


def test_late_event_merges_sessions_and_matches_failed_payment(warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    models = Models(warehouse)
    feed_dir.mkdir()

    def process_batch(file_name, *events):
        rows = [
            make_message(
                message_id,
                ts,
                payment(f"P{message_id}", order_id="O1", created_at=ts, status=status),
            )
            for message_id, ts, status in events
        ]
        samples.write_parquet_file(feed_dir / file_name, "payment_messages", rows)
        landing.start_landing(warehouse, str(feed_dir)).awaitTermination()
        for query in (
            bursts.start_user_runs(models),
            retries.start_retry_matching(models),
        ):
            query.awaitTermination()
        session_sizes = sorted(
            row["payments"] for row in collect_rows(bursts.read_bursts(warehouse, 1))
        )
        matches = retries.read_matches(warehouse)
        return session_sizes, collect_by_key(
            matches, "failed_message_id", "success_message_id"
        )

    early_events = [
        (1, "2024-04-01 23:29:59", "failed"),
        (2, "2024-04-01 23:30:00", "failed"),
        (3, "2024-04-01 23:55:00", "pending"),
        (4, "2024-04-02 00:05:00", "pending"),
        (5, "2024-04-02 00:10:01", "failed"),
    ]
    assert process_batch("early", *early_events) == (
        [1, 1, 1, 2],
        {1: None, 2: None, 5: None},
    )
    late_event = (6, "2024-04-02 00:00:00", "success")
    assert process_batch("late", late_event) == ([1, 2, 3], {1: None, 2: 6, 5: None})


def test_retry_matching_finds_all_matches_for_skewed_order(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    start = datetime.datetime(2024, 4, 1)
    step = datetime.timedelta(seconds=10)
    rows = [
        (n, "O1", "success" if n % 3 else "failed", start + n // 2 * step)
        for n in range(500)
    ]
    events = create_df(
        spark,
        rows,
        "message_id bigint, order_id string, status string, created_at timestamp_ntz",
    )
    with settings(spark, NO_BROADCAST_CONF):
        matches = collect_rows(retries.match_retries(events, events))
    assert sorted(
        (row["failed_message_id"], row["success_message_id"]) for row in matches
    ) == [
        (failed_id, success_id)
        for failed_id in range(0, 500, 3)
        for success_id in range(500)
        if success_id % 3 and 0 <= success_id // 2 - failed_id // 2 <= 180
    ]


def test_streamed_raw_files_match_batch_silver_table(warehouse, odd_dir, tmp_path):
    rows = samples.generate_dirty_tables()["raw_payments"]
    random.Random(8).shuffle(rows)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batches in ([0], [1, 2], []):
        delete_last_commits(tmp_path / "warehouse")
        for batch in batches:
            samples.write_parquet_file(
                input_dir / f"{batch}.parquet", "raw_payments", rows[batch::3]
            )
        raw_files.start_silver_payments(
            warehouse, str(input_dir), files_per_batch=1
        ).awaitTermination()
    assert_same_rows(
        raw_files.read_payments(warehouse),
        run_sql(odd_dir, get_spec_sql("silver_payments")),
    )
