"""Tests for batch job outputs and idempotency."""

import pytest

from guestlist.jobs import archive_upkeep, hot_topics, serving, star_schema
from guestlist.operators.archive_quality import deduplicate_lines, number_lines
from guestlist.operators.keywords import daily_hot_topics
from guestlist.plans.expected_sql import load_expected_sql
from guestlist.plans.ingest.queries import (
    ingest_analyse_serve,
    serve_event_spreading,
    stream_text_archive,
)
from guestlist.plans.keywords.queries import daily_hot_topic
from guestlist.sources import datasets, text_archive
from guestlist.sources.cells import flatten_store
from tests import awkward_data
from tests.builders import (
    make_df,
    group,
    to_archive_line,
    message,
    record,
    write_tables,
)
from tests.comparing import assert_same_rows, duckdb_rows


def make_record_for_day(seq, day, topics):
    return record(seq, event_time=f"2024-01-{day}T18:00:00Z", group_topics=topics)


def make_lines_df(spark, *records):
    rows = (
        {
            "line_seq": row["seq"],
            "file_path": "rsvps-1/part-0",
            "line": to_archive_line(row),
        }
        for row in records
    )
    return make_df(spark, "archive_lines", rows)


def write_archive_file(root, batch, *records):
    (root / f"rsvps-{batch}").mkdir(parents=True)
    (root / f"rsvps-{batch}/part [0]").write_text(
        "".join(to_archive_line(row) + "\n" for row in records)
    )


def test_refresh_removes_stale_dates_and_updates_view(workspace, tmp_path):
    root = tmp_path / "text"
    root.mkdir()
    (root / "part-0").write_text(to_archive_line(make_record_for_day(1, 10, "Chess")))
    serving.register_hot_topics(workspace)
    for _ in range(2):
        hot_topics.refresh_from_text(workspace, str(root))
        assert_same_rows(
            workspace.read(serving.HOT_TOPIC_VIEW),
            [("2024-01-10", "2024-01-10", "Chess", 1)],
        )

    (root / "part-0").write_text(
        to_archive_line(make_record_for_day(1, 11, "The Go,THE and"))
    )
    hot_topics.refresh_from_text(workspace, str(root), stop_words=["The", "go"])
    assert_same_rows(
        workspace.read(serving.HOT_TOPIC_VIEW), [("2024-01-11", "2024-01-11", "and", 1)]
    )


def test_backfill_can_be_rerun_with_additional_messages(spark, workspace):
    messages = [
        message(1, {"rsvp_id": 1, "group": group("null")}),
        message(2, "{cut"),
        message(3, {"rsvp_id": 1}),
    ]
    hot_topics.backfill(workspace, make_df(spark, "rsvp_messages", messages[:2]))
    result_df = hot_topics.backfill(
        workspace, make_df(spark, "rsvp_messages", messages)
    )
    assert_same_rows(result_df, [("null", None, "null", 1, 2)])
    assert workspace.read("backfill_quarantine").count() == 1


def test_incremental_refresh_processes_lines_once_without_rereading_archive(
    spark, workspace, tmp_path
):
    write_archive_file(
        tmp_path / "text",
        1,
        make_record_for_day(3, 10, "Go,Go"),
        make_record_for_day(4, 12, "C++"),
    )
    history_df = make_df(
        spark,
        "rsvp_archive",
        [
            make_record_for_day(1, 10, "Chess Chess Go"),
            make_record_for_day(2, 11, "Yoga"),
        ],
    )
    hot_topics.IncrementalRefresh(workspace, history_df)
    unreadable_df = history_df.selectExpr(
        "event_time", "CAST(raise_error('read again') AS string) AS group_topics"
    )
    expected = [
        ("2024-01-10", "Go", 3, "Chess", 2, "changed"),
        ("2024-01-11", "Yoga", 1, "Yoga", 1, "same"),
        ("2024-01-12", "", 0, None, None, "added"),
    ]
    for _ in range(2):
        refresh = hot_topics.IncrementalRefresh(workspace, unreadable_df)
        refresh.take(str(tmp_path / "text"))
        assert_same_rows(refresh.changes(), expected)


def test_incremental_refresh_matches_full_refresh_with_out_of_order_files(
    workspace, tmp_path
):
    root = tmp_path / "text"
    steps = [
        (20, "Chess", "Chess", 1),
        (30, "Chess", "Chess", 2),
        (10, "Go " * 5, "Go", 5),
        (None, None, "Go", 5),
    ]
    for batch, topics, *expected_row in steps:
        if batch:
            write_archive_file(root, batch, make_record_for_day(batch, 10, topics))
        hot_topics.IncrementalRefresh(workspace).take(str(root))
        result_df = workspace.read("daily_hot_topic").drop("rowkey")
        assert_same_rows(result_df.select("hot_topic", "occ_num"), [expected_row])
        assert_same_rows(
            result_df,
            daily_hot_topics(text_archive.register_archive(workspace, str(root))),
        )


def test_published_serving_tables_include_historical_and_new_lines(
    spark, awkward_dir, tmp_path
):
    new_lines = duckdb_rows(awkward_dir, load_expected_sql(stream_text_archive))
    combined_dir = write_tables(
        tmp_path,
        archive_lines=awkward_data.generate_tables()["archive_lines"] + new_lines,
    )
    expected = [
        (serving.SPREADING_VIEW, *row.values(), None, None, None)
        for row in duckdb_rows(awkward_dir, load_expected_sql(serve_event_spreading))
    ]
    for row in duckdb_rows(combined_dir, load_expected_sql(daily_hot_topic)):
        rowkey = "null" if row["event_date"] is None else row["event_date"]
        expected.append(
            (serving.HOT_TOPIC_VIEW, rowkey, None, None, None, *row.values())
        )
    assert_same_rows(ingest_analyse_serve(spark, awkward_dir), expected)
    with pytest.raises(FileNotFoundError):
        serving.open_published(spark, combined_dir)


def test_rejoined_star_schema_matches_distinct_source_rows(
    spark, workspace, awkward_dir
):
    records_df = datasets.archive(spark, awkward_dir)
    for _ in range(2):
        star_schema.build_star_schema(workspace, records_df)
    assert_same_rows(workspace.read(star_schema.REJOINED_VIEW), records_df.distinct())


def test_compaction_accounts_for_every_row_and_is_idempotent(
    spark, workspace, awkward_dir
):
    records_df = datasets.archive(spark, awkward_dir)
    lines_df = datasets.archive_lines(spark, awkward_dir)
    for _ in range(2):
        compacted_df = archive_upkeep.compact(workspace, lines_df, records_df)
    assert (
        compacted_df.count() + workspace.read("unsound_lines").count()
        == records_df.count() + lines_df.count()
    )
    files = (
        compacted_df.selectExpr("event_day", "input_file_name() AS file")
        .dropna()
        .distinct()
        .collect()
    )
    assert len(files) == len({row.event_day for row in files})
    assert all(f"/event_day={row.event_day}/" in row.file for row in files)


def test_deduplicated_archive_has_no_duplicates(spark, workspace, awkward_dir):
    lines_df = datasets.archive_lines(spark, awkward_dir)
    deduplicated_df = archive_upkeep.deduplicate_archive(
        workspace, lines_df, workspace.path("new")
    )
    second_pass_df = deduplicate_lines(
        number_lines(text_archive.read_lines(spark, workspace.path("new")))
    )
    assert_same_rows(
        second_pass_df.select("line", "copies"), deduplicated_df.selectExpr("line", "1")
    )


def test_repaired_and_unrepaired_lines_go_to_separate_tables(spark, workspace):
    intact_line = to_archive_line(record(1, event_name="Two words"))
    lines = [*intact_line.split("Two "), intact_line, "stray note"]
    rows = (
        {"line_seq": seq, "file_path": "part-0", "line": line}
        for seq, line in enumerate(lines)
    )
    archive_upkeep.repair_lines(workspace, make_df(spark, "archive_lines", rows))
    assert_same_rows(
        workspace.read("repaired_lines"),
        [(0, "part-0", 2, True, intact_line.replace("Two ", " "))],
    )
    assert_same_rows(
        workspace.read("unrepaired_lines"), [(3, "part-0", 1, False, "stray note")]
    )


def test_realigns_fields_shifted_by_embedded_tabs(spark, workspace):
    corruptions = [
        {"venue_name": "The\t1.5\tHall"},
        {"event_name": "Tea\tand cake", "event_time": None},
        {"mem_name": "Sam\t(host)", "group_topics": "Field\tNotes,Go\u2028"},
        {"group_topics": "\tGo", "group_lon": float("nan")},
    ]
    records = [
        record(seq, group_id="77", **overrides)
        for seq, overrides in enumerate(corruptions)
    ]
    unrepairable = record(8, venue_lon="east", venue_lat="north", mem_name="\t" * 5000)
    with_extra_field = record(9, group_id="77", group_country="us\textra")
    lines_df = make_lines_df(
        spark, *records, unrepairable, with_extra_field, record(10)
    )
    result_df = archive_upkeep.realign_lines(
        workspace, lines_df, make_df(spark, "rsvp_archive", records)
    )
    expected = [
        (row["seq"], False, False, "", to_archive_line(row))
        for row in (unrepairable, with_extra_field)
    ]
    for row in records:
        cleaned = {
            name: value.replace("\t", " ")
            for name, value in row.items()
            if "\t" in str(value)
        }
        expected.append(
            (row["seq"], True, False, ",".join(cleaned), to_archive_line(row | cleaned))
        )
    assert_same_rows(result_df.drop("file_path"), expected)


def test_ambiguous_tab_near_group_name_is_resolved_only_from_intact_lines(
    spark, workspace
):
    intact = record(1, group_id="g7", group_name="Chess Club", group_topics="Go")
    tab_in_name = intact | {"seq": 2, "group_name": "Chess\tClub"}
    tab_in_topics = intact | {"seq": 3, "group_topics": "Board\tGames"}
    unknown_group = tab_in_name | {"seq": 4, "group_id": "8"}
    assert_same_rows(
        archive_upkeep.realign_lines(
            workspace,
            make_lines_df(spark, intact, tab_in_name, tab_in_topics, unknown_group),
        ).drop("file_path"),
        [
            (2, True, False, "group_name", to_archive_line(intact)),
            (
                3,
                True,
                False,
                "group_topics",
                to_archive_line(intact | {"group_topics": "Board Games"}),
            ),
            (4, False, True, "", to_archive_line(unknown_group)),
        ],
    )


def test_restore_accounts_for_every_line_and_is_idempotent(spark, workspace, tmp_path):
    first = to_archive_line(record(1, event_name="Two words"))
    second = to_archive_line(record(2))
    lines_by_path = {
        "rsvps-1/a": [
            first.split(" ")[0],
            "",
            first.split(" ", 1)[1],
            second,
            "stray note",
        ],
        "rsvps-2/b": [first.replace(" ", "\t", 1), second],
    }
    rows = [
        {"file_path": path, "line": line}
        for path, lines in lines_by_path.items()
        for line in lines
    ]
    lines = make_df(
        spark,
        "archive_lines",
        (row | {"line_seq": seq} for seq, row in enumerate(rows)),
    )
    for _ in range(2):
        audit_df = archive_upkeep.restore(workspace, lines, str(tmp_path / "new"))
    outcomes = [
        ("kept", 0, first),
        ("blank", None, None),
        ("joined", 0, None),
        ("kept", 3, second),
    ]
    outcomes += [("quarantined", None, None), ("copy", 0, None), ("copy", 3, None)]
    assert_same_rows(
        audit_df.drop("file_path"),
        [(seq, *outcome) for seq, outcome in enumerate(outcomes)],
    )
    assert_same_rows(
        workspace.read("quarantined_lines"), [(4, "rsvps-1/a", "stray note")]
    )
    assert (tmp_path / "new/rsvps-1/a").read_text() == f"{first}\n{second}\n"
    assert text_archive.read_lines(spark, str(tmp_path / "new")).count() == 2


@pytest.mark.usefixtures("small_limits")
def test_restore_is_noop_on_restored_archive(spark, workspace, awkward_dir):
    lines_df = datasets.archive_lines(spark, awkward_dir)
    audit_rows = sorted(
        archive_upkeep.restore(workspace, lines_df, workspace.path("new")).collect()
    )
    restored_df = number_lines(text_archive.read_lines(spark, workspace.path("new")))
    second_pass_df = archive_upkeep.restore(
        workspace, restored_df, workspace.path("newer")
    )
    assert len(audit_rows) == lines_df.count()
    assert_same_rows(
        second_pass_df.select("fate", "record"),
        [("kept", row.record) for row in audit_rows if row.fate == "kept"],
    )


def test_realigned_sample_lines_match_keyed_store(spark, workspace, data_root):
    data_dir = str(data_root / "sf0.1")
    records_df = datasets.archive(spark, data_dir)
    realigned_df = archive_upkeep.realign_lines(
        workspace, datasets.archive_lines(spark, data_dir), records_df
    )
    stored_by_key = {
        (row.id, row.mtime): row
        for row in flatten_store(datasets.store(spark, data_dir)).collect()
    }
    lines = text_archive.split_lines(realigned_df.select("line")).collect()
    pairs = [
        (line, stored_by_key[line.id, line.mtime])
        for line in lines
        if (line.id, line.mtime) in stored_by_key
    ]
    assert realigned_df.where("NOT repaired").isEmpty()
    assert len(pairs) > 100
    for line, row in pairs:
        for name in (
            "venue_name",
            "event_name",
            "event_time",
            "mem_name",
            "group_name",
            "group_topics",
            "group_city",
        ):
            # Only the archive marks a member as the host.
            assert line[name] is None or line[name].removesuffix(" (host)") == row[
                name
            ].replace("\t", " ")
