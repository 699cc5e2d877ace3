"""Compare each stateful streaming job with its reference SQL across multiple micro-batches and restarts."""

from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from guestlist.jobs.directory import GroupDirectory
from guestlist.plans.expected_sql import load_expected_sql
from guestlist.plans.live import queries
from guestlist.plans.people.queries import group_directory
from guestlist.sources import datasets
from guestlist.sources.topic import stream_file_messages
from guestlist.streaming.cancellations import QuickCancellations
from guestlist.streaming.headcount import EventHeadcounts
from guestlist.streaming.health import LagMonitor
from guestlist.streaming.hot_topic import LiveHotTopic
from guestlist.streaming.live_map import LocationSurges, SlidingSpread
from guestlist.streaming.newcomers import GroupNewcomers
from guestlist.streaming.redelivery import RedeliveryFilter
from guestlist.streaming.sessions import MemberSessions
from tests import awkward_data
from tests.builders import (
    FIRST_BATCH,
    make_df,
    group,
    message,
    publish_messages,
    write_tables,
)
from tests.comparing import assert_same_rows, duckdb_rows

MINUTE_MS = 60_000

JOBS = [
    (LiveHotTopic, [], queries.stream_hot_topic),
    (RedeliveryFilter, [], queries.stream_redelivery_dedup),
    (SlidingSpread, [], queries.stream_sliding_spread),
    (LocationSurges, [], queries.stream_location_surges),
    (EventHeadcounts, [datasets.store], queries.stream_event_headcount),
    (QuickCancellations, [], queries.stream_quick_cancellations),
    (MemberSessions, [], queries.stream_member_sessions),
    (GroupNewcomers, [datasets.archive], queries.stream_group_newcomers),
    (LagMonitor, [], queries.stream_lag_monitor),
    (GroupDirectory, [datasets.archive], group_directory),
]


@pytest.fixture(scope="module")
def disordered_dir(tmp_path_factory):
    """Return a data directory with arrival times shuffled across the entire multi-hour stream."""
    tables = awkward_data.generate_tables(seed=2)
    arrival_times = [row["arrived_at"] for row in tables["rsvp_messages"]]
    Random(9).shuffle(arrival_times)
    for row, arrived_at in zip(tables["rsvp_messages"], arrival_times, strict=True):
        row["arrived_at"] = arrived_at
    return write_tables(tmp_path_factory.mktemp("disordered"), **tables)


def inject_failure_after_write(job):
    """Patch a job to fail after writing a micro-batch to its tables but before committing it."""
    original_write = job.write

    def write_then_fail(delivery):
        original_write(delivery)
        raise ConnectionError("stopped by the test")

    job.write = write_then_fail
    return job


@pytest.mark.parametrize("folder", ["awkward_dir", "disordered_dir"])
@pytest.mark.parametrize(
    ("job_type", "inputs", "query"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
@pytest.mark.usefixtures("small_limits")
def test_batching_and_restarts_preserve_results(
    spark, workspace, tmp_path, request, folder, job_type, inputs, query
):
    data_dir = request.getfixturevalue(folder)

    def create_job():
        return job_type(workspace, *(read(spark, data_dir) for read in inputs))

    rows = pq.read_table(f"{data_dir}/rsvp_messages.parquet").to_pylist()
    for start, end in pairwise([0, 170, 175, 330, 400, len(rows)]):
        publish_messages(tmp_path / "topic", rows[start:end])
        stream = stream_file_messages(spark, str(tmp_path / "topic"))
        if start == 175:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                inject_failure_after_write(create_job()).catch_up(stream)
        else:
            create_job().catch_up(stream)
    assert_same_rows(
        create_job().result(), duckdb_rows(data_dir, load_expected_sql(query))
    )


@pytest.mark.parametrize(
    "query", [job[2] for job in JOBS], ids=[job[0].__name__ for job in JOBS]
)
def test_handles_out_of_order_arrival_times_within_micro_batch(
    spark, disordered_dir, query
):
    assert_same_rows(
        query(spark, disordered_dir),
        duckdb_rows(disordered_dir, load_expected_sql(query)),
    )


def load_messages_individually(spark, job, messages):
    for row in messages:
        job.load(make_df(spark, "rsvp_messages", [row]))
    return job.result()


def test_each_duplicate_extends_deduplication_window(spark, workspace):
    arrival_offsets_ms = [0, 10 * MINUTE_MS, 20 * MINUTE_MS, 30 * MINUTE_MS + 1]
    messages = [
        message(seq, {"rsvp_id": 1}, offset_ms)
        for seq, offset_ms in enumerate(arrival_offsets_ms)
    ]
    assert_same_rows(
        load_messages_individually(spark, RedeliveryFilter(workspace), messages).select(
            "seq"
        ),
        [(0,), (3,)],
    )


def test_cancellation_ignores_acceptance_with_later_arrival_time(spark, workspace):
    responses = [("yes", 0), ("yes", 10 * MINUTE_MS + 5), ("no", 10 * MINUTE_MS)]
    messages = [
        message(seq, {"rsvp_id": 1, "response": text}, ms)
        for seq, (text, ms) in enumerate(responses)
    ]
    matches = load_messages_individually(spark, QuickCancellations(workspace), messages)
    assert_same_rows(matches, [(2, 0, "1", None, 10 * MINUTE_MS)])


def test_late_message_merges_two_sessions(spark, workspace):
    payload = {"rsvp_id": 1, "member": {"member_id": 1}, "event": {"event_id": "e"}}
    messages = [
        message(seq, payload, ms)
        for seq, ms in enumerate([0, 5 * MINUTE_MS + 1, 5 * MINUTE_MS])
    ]
    sessions = load_messages_individually(spark, MemberSessions(workspace), messages)
    assert_same_rows(sessions.select("messages", "event_count"), [(3, 1)])


def test_intermediate_hot_topic_within_batch_is_not_logged(spark, workspace):
    topics = [("Chess", 0), ("Go Go", 1), ("Chess Chess", 2 * MINUTE_MS)]
    messages = [
        message(seq, {"rsvp_id": 1, "group": group(text)}, ms)
        for seq, (text, ms) in enumerate(topics)
    ]
    assert_same_rows(
        load_messages_individually(spark, LiveHotTopic(workspace), messages),
        [
            (None, FIRST_BATCH, "Go", 2, None),
            (None, FIRST_BATCH + 12, "Chess", 3, "Go"),
        ],
    )


def test_surge_alert_is_written_after_window_closes(spark, workspace):
    payload = {"rsvp_id": 1, "venue": {"lon": 1, "lat": 2}, "group": group()}
    job = LocationSurges(workspace).load(
        make_df(spark, "rsvp_messages", [message(seq, payload) for seq in range(3)])
    )
    assert [row.events_num for row in job.result().collect()] == [3]
    assert workspace.read("location_surges").isEmpty()

    load_messages_individually(
        spark,
        job,
        [message(3, payload, MINUTE_MS - 1), message(4, payload, 2 * MINUTE_MS)],
    )
    assert [row.events_num for row in workspace.read("location_surges").collect()] == [
        4
    ]


def test_very_late_message_merges_two_closed_sessions(spark, workspace):
    payload = {"rsvp_id": 1, "member": {"member_id": 1}}
    messages = [
        message(seq, payload, minute * MINUTE_MS)
        for seq, minute in enumerate([0, 8, 60, 4])
    ]
    load_messages_individually(spark, MemberSessions(workspace), messages)
    assert_same_rows(workspace.read("member_sessions").select("messages"), [(3,)])


def test_very_late_message_rewrites_hot_topic_changelog(spark, workspace):
    topics = [
        ("Chess", 0),
        ("Yoga Yoga", 5 * MINUTE_MS),
        ("Chess", 30 * MINUTE_MS),
        ("Go Go Go Go", MINUTE_MS),
    ]
    messages = [
        message(seq, {"rsvp_id": 1, "group": group(text)}, ms)
        for seq, (text, ms) in enumerate(topics)
    ]
    load_messages_individually(spark, LiveHotTopic(workspace), messages)
    expected = [
        (None, FIRST_BATCH, "Chess", 1, None),
        (None, FIRST_BATCH + 6, "Go", 4, "Chess"),
    ]
    assert_same_rows(workspace.read("hot_topic_changes"), expected)


def test_late_messages_trigger_alert_without_duplicating_existing_alerts(
    spark, workspace
):
    payload = {"rsvp_id": 1, "venue": {"lon": 1, "lat": 2}, "group": group()}
    job = LocationSurges(workspace)
    messages = [
        message(seq, payload, minute * MINUTE_MS)
        for seq, minute in enumerate([20, 20, 20, 40, 0, 0, 0, 0])
    ]
    job.load(make_df(spark, "rsvp_messages", messages[:4])).load(
        make_df(spark, "rsvp_messages", messages[4:])
    )
    assert_same_rows(
        workspace.read("location_surges_revisions").select("events_num", "sign"),
        [(3, 1), (4, 1)],
    )


def test_group_directory_upsert_is_idempotent(spark, workspace, awkward_dir):
    for _ in range(2):
        GroupDirectory(workspace, datasets.archive(spark, awkward_dir)).load(
            datasets.messages(spark, awkward_dir)
        )
    result = workspace.read("group_directory").drop("revision")
    assert_same_rows(
        result, duckdb_rows(awkward_dir, load_expected_sql(group_directory))
    )
