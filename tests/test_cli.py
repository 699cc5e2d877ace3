"""End-to-end CLI tests, from raw messages to serving tables."""

import re

import pytest

from guestlist.cli import main
from guestlist.plans.catalog import all_queries


@pytest.fixture
def run(workspace):
    return lambda *args: main(
        [*args, "--workspace", workspace.root, "--database", workspace.database]
    )


@pytest.fixture
def messages(data_root):
    return str(data_root / "sf0.001/rsvp_messages.parquet")


def test_ingest_daily_job_serving_and_maintenance(workspace, run, messages):
    run("ingest", "--files", messages, "--once", "--interval-ms", "600000")
    run("hot-topic")
    full_refresh_rows = set(workspace.read("daily_hot_topic").collect())
    run("refresh", "--archive-root", workspace.path("archive"))
    assert set(workspace.read("daily_hot_topic").collect()) == full_refresh_rows
    with pytest.warns(UserWarning, match="catalog is in memory"):
        run("serve")
    for task in ("audit", "repair", "deduplicate", "restore", "compact"):
        run("upkeep", task)
    with pytest.raises(ValueError, match="apart from the old one"):
        run("upkeep", "restore", "--new-root", workspace.path("archive/inside"))
    archived_count = 300 - workspace.read("rsvp_quarantine").count()
    assert (
        workspace.read("rsvps_hive").count()
        == workspace.read("compacted_rsvps").count()
        == archived_count
    )
    assert workspace.read("archive_audit").selectExpr(
        "count(*)", "sum(intact_lines)"
    ).first() == (6, archived_count)
    assert (
        workspace.read("daily_hot_topic_keyword").count()
        == workspace.read("daily_hot_topic").count()
        > 0
    )
    assert workspace.read("events_spreading_rsvps").count() > 0


def test_stream_job_reads_options_from_file(workspace, run, messages, tmp_path):
    (tmp_path / "options").write_text(f"--files={messages}\n--once\n")
    run("stream", "health", f"@{tmp_path}/options")
    assert workspace.read("feed_health").selectExpr("sum(messages)").first()[0] == 300


def test_stream_job_reads_partitioned_topic_files(
    spark, workspace, run, messages, tmp_path
):
    records_df = spark.read.parquet(messages).selectExpr(
        "int(seq % 3) AS topic_partition", "seq AS topic_offset", "*"
    )
    records_df.write.parquet(str(tmp_path / "topic"))
    for group in ("first", "second"):
        run(
            "stream",
            "health",
            "--record-files",
            str(tmp_path / "topic"),
            "--group",
            group,
            "--once",
        )
    assert workspace.read("feed_health").selectExpr("sum(messages)").first()[0] == 300


def test_backfill_does_not_advance_ingest_progress(workspace, run, messages):
    run("backfill", "--files", messages)
    run("ingest", "--files", messages, "--once", "--interval-ms", "600000")
    assert workspace.read("daily_hot_topic_keyword").count() > 0
    assert (
        workspace.read("rsvps").count()
        == workspace.read("rsvp_records").select("id").distinct().count()
        > 0
    )


def test_query_writes_its_result(spark, data_root, tmp_path):
    main(
        [
            "query",
            "topic_list_counts",
            "--data-dir",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .selectExpr("sum(num_of_events)")
        .first()[0]
        == 750
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
