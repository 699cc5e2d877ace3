"""Small test cases with expected results computed by hand from each report's requirements."""

from datetime import UTC, date, datetime

import pytest

from guestlist.plans.catalog import all_queries
from tests.builders import (
    FIRST_BATCH,
    to_archive_line,
    message,
    record,
    to_store_row,
    write_tables,
)
from tests.comparing import assert_same_rows

HOUR_MS = 3_600_000


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def at(day, hour):
    return f"2024-01-{day}T{hour}:00:00Z"


def test_double_bookings_use_latest_start_time_of_rescheduled_events(run):
    rsvps = [
        ("freed", "a", 18),
        ("freed", "b", 19),
        ("caught", "a", 18),
        ("caught", "c", 12),
    ]
    # Another member's later RSVPs show that b was rescheduled away from a, and c now conflicts with a.
    rsvps += [("other", "b", 23), ("other", "c", 17)]
    rows = [
        record(seq, mem_id=member, event_id=e, event_time=at(10, hour))
        for seq, (member, e, hour) in enumerate(rsvps)
    ]
    rows.append(record(9, mem_id="unsure", event_id="c", event_time="soon"))
    expected = [("caught", "a", datetime(2024, 1, 10, 18, tzinfo=UTC), "c", HOUR_MS)]
    assert_same_rows(run("member_double_bookings", rsvp_archive=rows), expected)


def test_ids_that_collide_in_archive_are_counted_separately(run):
    rsvps = [("a b", "yes"), ("a\tb", "no"), ("a\tb", "no"), ("c", "yes")]
    messages = [
        message(seq, {"rsvp_id": rsvp_id, "response": text})
        for seq, (rsvp_id, text) in enumerate(rsvps)
    ]
    expected = [
        (FIRST_BATCH, "a b", 1, "yes"),
        (FIRST_BATCH, "a\tb", 2, "no"),
        (FIRST_BATCH, "c", 1, "yes"),
    ]
    assert_same_rows(run("stream_ingest_restart", rsvp_messages=messages), expected)


def test_store_export_preserves_cells_not_updated_by_messages(run):
    store = [to_store_row(record(1)), to_store_row(record(2, guests="two"))]
    messages = [
        message(1, {"rsvp_id": "r1", "guests": 3}),
        message(2, {"rsvp_id": "r3"}),
        message(3, "{cut"),
    ]
    exported = run("store_export", rsvp_store=store, rsvp_messages=messages)
    assert_same_rows(
        exported.selectExpr(
            "rowkey",
            "cf_basic_info.guests",
            "cf_venue.name",
            "cf_venue.lon",
            "cf_event IS NULL",
        ),
        [
            ("r1", "3", "Hall", "0.0", False),
            ("r2", "two", "Hall", "-74.0", False),
            ("r3", "0", None, "0.0", True),
        ],
    )


def test_batch_gaps_are_measured_in_typical_batch_intervals(run):
    paths = [
        *(f"rsvps-{ms}/part-0" for ms in (1000, 1010, 1020, 1050, 1060, 1075)),
        "rsvps-1010/part-1",
        "notes",
    ]
    lines = [
        {"line_seq": seq, "file_path": path, "line": ""}
        for seq, path in enumerate(paths)
    ]
    assert_same_rows(
        run("archive_batch_gaps", archive_lines=lines), [(1020, 1050, 10, 2)]
    )


def test_replayed_lines_can_change_hot_topic(run):
    rows = [
        *[record(1, group_topics="Chess")] * 3,
        record(2, group_topics="Go"),
        record(3, group_topics="Go"),
    ]
    lines = [
        {"line_seq": seq, "file_path": "part-0", "line": to_archive_line(row)}
        for seq, row in enumerate(rows)
    ]
    expected = [("2024-01-10", 5, "Chess", 3, 3, "Go", 2, True)]
    assert_same_rows(run("hot_topic_replay_effect", archive_lines=lines), expected)


def test_coordinates_are_fixed_only_if_result_is_in_expected_area(run):
    coords = {
        "right": (-74.0, 40.75),
        "swapped": (40.75, -74.0),
        "unsigned": (74.0, 40.75),
        "abroad": (2.35, 48.85),
    }
    rows = [
        record(len(name), venue_id=name, venue_lon=lon, venue_lat=lat)
        for name, (lon, lat) in coords.items()
    ]
    fixes = run("venue_coordinate_fixes", rsvp_archive=rows).select(
        "venue_id", "fix", "fixed_lon", "fixed_lat"
    )
    assert_same_rows(
        fixes,
        [("swapped", "swap", -74.0, 40.75), ("unsigned", "negate_lon", -74.0, 40.75)],
    )


def test_topic_changes_ignore_reordering(run):
    topic_lists = ["Chess,Go", "Go, Chess", None, "Go,Yoga", "Go,Yoga", ""]
    rows = [record(seq, group_topics=topics) for seq, topics in enumerate(topic_lists)]
    expected = [("g1", 3, ["Yoga"], ["Chess"]), ("g1", 5, [], ["Go", "Yoga"])]
    assert_same_rows(run("group_topic_changes", rsvp_archive=rows + rows), expected)


def test_keyword_trend_score_is_excess_over_prior_week_average(run):
    daily_topics = [(10, "Chess " * 14), (17, "Chess Chess Go"), (18, "Chess")]
    rows = [
        record(day, event_time=at(day, 18), group_topics=topics)
        for day, topics in daily_topics
    ]
    assert_same_rows(
        run("trending_keywords", rsvp_archive=rows),
        [
            (date(2024, 1, 10), 1, "Chess", 14, 0, 14.0),
            (date(2024, 1, 17), 1, "Go", 1, 0, 1.0),
            (date(2024, 1, 18), 1, "Chess", 1, 2, 5 / 7),
        ],
    )


def test_reschedule_is_detected_at_first_rsvp_with_new_start_time(run):
    rsvps = [(13, at(21, 18)), (10, at(20, 18)), (11, at(20, 18)), (12, at(21, 18))]
    rows = [
        record(seq, mtime=at(10, hour), event_time=start)
        for seq, (hour, start) in enumerate(rsvps)
    ]
    reschedules = run("event_reschedules", rsvp_archive=rows).select(
        "seq", "date_changed", "earlier_rsvps"
    )
    assert_same_rows(reschedules, [(3, True, 2)])
