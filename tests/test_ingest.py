"""Tests that ingest job outputs are unaffected by micro-batch boundaries, failures and replays."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from guestlist.jobs.serving import register_event_spreading
from guestlist.plans.expected_sql import load_expected_sql
from guestlist.plans.ingest import queries
from guestlist.plans.messages.queries import rsvp_rejects
from guestlist.schema import FLAT_COLUMNS
from guestlist.sources import datasets
from guestlist.sources.topic import stream_file_messages
from guestlist.storage.workspace import Workspace
from guestlist.streaming.drills import FailingOutput, summarize_archived_responses
from guestlist.streaming.ingest import FanOutJob, IngestJob
from guestlist.streaming.outputs import RecordArchive, TextArchive
from tests.builders import FIRST_BATCH, make_df, group, message, publish_messages
from tests.comparing import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return pq.read_table(f"{awkward_dir}/rsvp_messages.parquet").to_pylist()


@pytest.fixture
def store(spark, awkward_dir):
    return datasets.store(spark, awkward_dir)


def assert_matches_uninterrupted_run(job, data_dir):
    outputs = {
        queries.rsvp_stream_ingest: job.result(),
        queries.stream_state_upsert: job.workspace.read("rsvps").select(*FLAT_COLUMNS),
        queries.serve_event_spreading: register_event_spreading(job.workspace),
        queries.stream_text_archive: job.archive.read().selectExpr(
            "batch_ms div 10000", "line"
        ),
        rsvp_rejects: job.workspace.read("rsvp_quarantine").select(
            "seq", "reject_reason", "payload"
        ),
    }
    for query, output_df in outputs.items():
        assert_same_rows(output_df, duckdb_rows(data_dir, load_expected_sql(query)))


@pytest.mark.usefixtures("small_limits")
def test_outputs_do_not_depend_on_micro_batch_boundaries(
    spark, workspace, tmp_path, awkward_dir, rows, store
):
    for start in range(0, len(rows), 130):
        publish_messages(tmp_path / "topic", rows[start : start + 130])
    job = IngestJob(workspace, store).catch_up(
        stream_file_messages(spark, str(tmp_path / "topic"), files_per_trigger=1)
    )
    assert job.receipts.last_delivery() == 4
    assert_matches_uninterrupted_run(job, awkward_dir)


@pytest.mark.parametrize("outputs_written", [1, 4])
def test_resumes_after_failure_between_writes(
    spark, workspace, tmp_path, awkward_dir, rows, store, outputs_written
):
    publish_messages(tmp_path / "topic", rows[:200])
    stream_df = stream_file_messages(spark, str(tmp_path / "topic"))
    outputs = IngestJob(workspace, store).catch_up(stream_df).outputs
    publish_messages(tmp_path / "topic", rows[200:])
    with pytest.raises(StreamingQueryException, match="planned outage"):
        FanOutJob(workspace, [*outputs[:outputs_written], FailingOutput()]).catch_up(
            stream_df
        )

    # Use a different database name to simulate a new process with an empty catalog.
    reopened_workspace = Workspace.open(
        spark, workspace.root, f"{workspace.database}_again"
    )
    job = IngestJob(reopened_workspace, store).catch_up(stream_df).catch_up(stream_df)
    assert job.receipts.last_delivery() == 2
    assert_matches_uninterrupted_run(job, awkward_dir)


@pytest.fixture
def archived_job(spark, workspace, tmp_path):
    """Return a job loaded with synthetic messages whose IDs are duplicated, empty, null or collide once archived."""
    ids = ["a b", "a\tb", "a\tb", "c\nd", "", None, "lost", "doubled"]
    messages = [
        message(seq, {"rsvp_id": rsvp_id, "response": "yes"})
        for seq, rsvp_id in enumerate(ids)
    ]
    job = IngestJob(
        workspace,
        archive_root=str(tmp_path / "archive"),
        more=[RecordArchive(workspace)],
    )
    return job.load(make_df(spark, "rsvp_messages", messages))


def test_lines_and_records_are_counted_in_one_shuffle_without_a_join(
    archived_job, capsys
):
    summarize_archived_responses(archived_job).explain()
    plan = capsys.readouterr().out
    assert "FullOuter" not in plan
    assert plan.count("Exchange hashpartitioning(batch_id") == 2


def test_archive_summary_reflects_missing_duplicate_and_unmatched_lines(archived_job):
    def assert_counts(counts):
        expected = [
            (FIRST_BATCH, rsvp_id, n, None if rsvp_id is None else "yes")
            for rsvp_id, n in counts.items()
        ]
        assert_same_rows(summarize_archived_responses(archived_job), expected)

    assert_counts({"a b": 1, "a\tb": 2, "c\nd": 1, "": 1, "lost": 1, "doubled": 1})
    # Simulate corruption of the archive file.
    (file,) = Path(archived_job.archive.root).glob("rsvps-*/part-*")
    remaining_lines = [
        line
        for line in file.read_text().splitlines()
        if not line.startswith(("lost", "c d"))
    ]
    file.write_text("\n".join([*remaining_lines, "doubled\t", "a b\t", "stray\t"]))
    assert_counts(
        {"a b": 2, "a\tb": 3, "c\nd": 0, "": 1, "lost": 0, "doubled": 2, None: 1}
    )


def test_replay_after_failure_allows_different_micro_batch_boundaries(
    spark, workspace, awkward_dir, rows, store
):
    job = IngestJob(workspace, store).load(make_df(spark, "rsvp_messages", rows[:200]))
    with pytest.raises(ConnectionError):
        FanOutJob(workspace, [*job.outputs, FailingOutput()]).load(
            make_df(spark, "rsvp_messages", rows[200:])
        )

    # The topic no longer retains its first hundred messages.
    job = IngestJob(workspace, store)
    for batch_rows in (rows[100:150], rows[150:210], rows[100:]):
        job.load(make_df(spark, "rsvp_messages", batch_rows))
    assert_matches_uninterrupted_run(job, awkward_dir)


def test_restart_publishes_committed_but_unpublished_lines(
    spark, workspace, monkeypatch
):
    messages_df = make_df(
        spark,
        "rsvp_messages",
        [message(1, {"rsvp_id": 1}), message(2, {"rsvp_id": 2}, 10_000)],
    )
    interrupted_archive = TextArchive(workspace)
    monkeypatch.setattr(interrupted_archive, "publish", lambda delivery: None)
    FanOutJob(workspace, [interrupted_archive]).load(messages_df)
    assert interrupted_archive.read().count() == 0

    archive = TextArchive(workspace)
    FanOutJob(workspace, [archive]).load(messages_df)
    assert archive.read().count() == 2


def test_consumes_live_topic_with_custom_settings(spark, workspace, tmp_path):
    payload = {
        "rsvp_id": 1,
        "venue": {"lon": 1, "lat": 2},
        "group": group(group_country="gb"),
    }
    publish_messages(
        tmp_path / "topic", [message(1, payload), message(2, payload, 499)]
    )
    job = IngestJob(
        workspace, archive_root=str(tmp_path / "text"), country="gb", interval_ms=500
    )
    register_event_spreading(workspace)
    query = job.start(stream_file_messages(spark, str(tmp_path / "topic")))
    try:
        query.processAllAvailable()
        assert [
            row.events_num for row in workspace.read("events_spreading_rsvps").collect()
        ] == [2]
        publish_messages(
            tmp_path / "topic", [message(3, payload, 499), message(4, payload, 500)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        row.events_num for row in workspace.read("events_spreading_rsvps").collect()
    ) == [1, 3]
    batch_dirs = sorted(
        path.name
        for path in (tmp_path / "text").iterdir()
        if not re.match("[._]", path.name)
    )
    assert batch_dirs == ["rsvps-1714951800000", "rsvps-1714951800500"]
