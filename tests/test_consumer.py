"""Tests for partitioned topics: cross-partition ordering, lag, redelivered offsets and consumer groups."""

import json
from datetime import timedelta

import pytest

from guestlist.session import ROWS_PER_TASK, overridden
from guestlist.sources.topic import from_kafka_records, kafka_options
from guestlist.storage.tables import DeliveryTable
from guestlist.streaming.consumer import Consumer
from guestlist.streaming.drills import FailingOutput
from guestlist.streaming.headcount import EventHeadcounts
from guestlist.streaming.ingest import FanOutJob
from guestlist.streaming.outputs import KeyedRsvps, Quarantine
from tests.builders import START
from tests.comparing import assert_same_rows


def make_kafka_records_df(spark, *records):
    """Build a DataFrame from (partition, offset, arrival second, payload) tuples, as if read from Kafka."""
    rows = [
        (
            json.dumps(payload, ensure_ascii=False).encode(),
            partition,
            offset,
            START + timedelta(seconds=second),
        )
        for partition, offset, second, payload in records
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    return from_kafka_records(spark.createDataFrame(rows, schema))


def consumer(workspace, group="first", *extra_outputs):
    return Consumer(
        FanOutJob(
            workspace, [KeyedRsvps(workspace), Quarantine(workspace), *extra_outputs]
        ),
        group,
    )


def test_keeps_latest_response_regardless_of_offsets_and_replays(spark, workspace):
    rsvp = {"rsvp_id": "é", "event": {"event_id": "e"}}
    records_df = make_kafka_records_df(
        spark,
        (0, 900, 0, rsvp | {"response": "yes"}),
        (1, 5, 60, rsvp | {"response": "no"}),
    )
    for group in ("first", "second"):
        consumer(workspace, group).load(records_df.union(records_df))
        assert_same_rows(
            workspace.read("rsvps").select("id", "response", "messages"),
            [("é", "no", 2)],
        )
    assert_same_rows(
        Consumer(EventHeadcounts(workspace)).load(records_df).result(), [("e", 0, 0, 0)]
    )


@pytest.mark.usefixtures("small_limits")
def test_lagging_partition_overwrites_only_older_values(spark, workspace):
    polls = [
        [
            (
                0,
                1,
                0,
                {
                    "rsvp_id": 1,
                    "venue": {"venue_name": "first"},
                    "member": {"member_name": "first"},
                },
            )
        ],
        [(0, 2, 50, "no object")],
        # This record's timestamp is earlier than the lagging record's, but its partition's max timestamp is later.
        [
            (
                0,
                3,
                10,
                {"rsvp_id": 1, "response": "no", "member": {"member_name": "last"}},
            )
        ],
        [
            (
                1,
                7,
                30,
                {
                    "rsvp_id": 1,
                    "venue": {"venue_name": "lagging"},
                    "member": {"member_name": "lagging"},
                },
            )
        ],
    ]
    for records in polls:
        topic_consumer = consumer(workspace).load(
            make_kafka_records_df(spark, *records)
        )
    columns = "venue_name", "mem_name", "response", "topic_partition", "topic_offset"
    assert_same_rows(
        KeyedRsvps(workspace).read_with_origin().select(*columns),
        [("lagging", "last", "no", 0, 3)],
    )
    rejected_df = workspace.read("rsvp_quarantine").select(
        "topic_partition", "topic_offset", "reject_reason"
    )
    assert_same_rows(rejected_df, [(0, 2, "malformed_json")])
    assert_same_rows(
        topic_consumer.progress().drop("clock"),
        [("first", 0, 3, 3), ("first", 1, 7, 1)],
    )


def test_small_lagging_poll_skips_sampling_and_commit_log_scan(
    spark, workspace, monkeypatch
):
    topic_consumer = consumer(workspace).load(
        make_kafka_records_df(
            spark, (0, 1, 0, {"rsvp_id": 1}), (0, 2, 60, {"rsvp_id": 2})
        )
    )
    lagging_df = make_kafka_records_df(spark, (1, 1, 30, {"rsvp_id": 1}))
    original_read = DeliveryTable.read_deliveries
    tables_read = []
    monkeypatch.setattr(
        DeliveryTable,
        "read_deliveries",
        lambda table, deliveries: tables_read.append(table)
        or original_read(table, deliveries),
    )
    monkeypatch.setattr(
        type(lagging_df), "sample", lambda *_, **__: pytest.fail("the poll was sampled")
    )
    topic_consumer.load(lagging_df)
    assert [table.name for table in tables_read] == [
        workspace.full_name("ingest_progress")
    ]
    assert_same_rows(
        workspace.read("rsvps").select("id", "messages"), [("1", 2), ("2", 1)]
    )


@pytest.mark.parametrize("rows_per_task", ["4", "1000"], ids=["sliced", "in one task"])
def test_sequence_numbering_handles_duplicates_null_payloads_and_empty_polls(
    spark, workspace, rows_per_task
):
    # These synthetic records have null payloads, so the quarantine table exposes each sequence number.
    first_poll = [
        (0, offset, 90 if offset == 2 else offset, None) for offset in range(10)
    ] + [(1, 0, 50, None)]
    second_poll = [(0, 9, 9, None), (0, 10, 0, None), (1, 1, 60, None)]
    with overridden(spark, {ROWS_PER_TASK: rows_per_task}):
        for records in (first_poll * 2, [], second_poll):
            poll_df = make_kafka_records_df(spark, *records).selectExpr(
                "* EXCEPT (payload)", "nullif(payload, 'null') AS payload"
            )
            topic_consumer = consumer(workspace).load(poll_df)
    expected_order = [
        (0, 0),
        (0, 1),
        (1, 0),
        *((0, offset) for offset in range(2, 10)),
        (1, 1),
        (0, 10),
    ]
    numbered_df = workspace.read("rsvp_quarantine").select(
        "seq", "topic_partition", "topic_offset"
    )
    assert_same_rows(
        numbered_df, [(seq, *record) for seq, record in enumerate(expected_order)]
    )
    start_micros = int(START.timestamp() * 1_000_000)
    expected_progress = [
        ("first", 0, 10, start_micros + 90_000_000, 11),
        ("first", 1, 1, start_micros + 60_000_000, 2),
    ]
    assert_same_rows(topic_consumer.progress(), expected_progress)


def test_offsets_are_not_committed_until_outputs_are_written(spark, workspace):
    records = [(0, offset, 0, {"rsvp_id": offset}) for offset in range(3)]
    with pytest.raises(ConnectionError):
        consumer(workspace, "first", FailingOutput()).load(
            make_kafka_records_df(spark, *records)
        )
    consumer(workspace).load(make_kafka_records_df(spark, *records[:2]))
    assert_same_rows(
        workspace.read("rsvps").select("id", "messages"), [("0", 1), ("1", 1)]
    )


def test_kafka_options_include_group_and_client_settings():
    assert kafka_options(
        "broker:9092", "rsvps", 500, "maps", {"security.protocol": "SSL"}
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "maps",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "500",
        "startingOffsets": "earliest",
        "subscribe": "rsvps",
    }
