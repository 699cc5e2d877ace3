"""End-to-end pipeline tests on seven messages, with manually calculated expected results."""

import math

import pytest

from guestlist.jobs import hot_topics, serving
from guestlist.operators.decode import flatten_messages
from guestlist.sources.cells import to_cells
from guestlist.storage.workspace import Workspace
from guestlist.streaming.ingest import IngestJob
from tests.builders import FIRST_BATCH, make_df, group, message
from tests.comparing import assert_same_rows

PAYLOADS = [
    {
        "rsvp_id": "1",
        "mtime": 1637000000120,
        "response": "yes",
        "guests": 2,
        "visibility": "public",
        "venue": {"venue_id": 10, "venue_name": "Hall", "lon": -73.99, "lat": 40.75},
        "member": {"member_id": 7, "member_name": "Member\t7"},
        "event": {
            "event_id": "e1",
            "event_name": "Talk",
            "time": 1637086400000,
            "event_url": "u",
        },
        "group": group(
            "Big Data", "Data and AI", group_id=3, group_lon=-74.0, group_lat=0.0005
        ),
    },
    {
        "rsvp_id": "2",
        "response": "no",
        "venue": {"venue_id": 11, "lon": "-73.99", "lat": 40.75},
        "event": {"time": "1637090000000"},
        "group": group("data AND C++", "Café Data"),
    },
    {
        "rsvp_id": "3",
        "venue": {},
        "event": {"time": 1637172800000},
        "group": group("Yoga Hiking"),
    },
    {
        "rsvp_id": "4",
        "venue": {"venue_id": 12, "lon": 1.5, "lat": 2.5},
        "event": {"time": 1637259200000},
        "group": group("Self-Help & C#", group_country="US"),
    },
    {"rsvp_id": "1", "mtime": 1636000000000, "response": "no", "group": group("Chess")},
    {
        "rsvp_id": "5",
        "venue": {"venue_id": 10, "lon": -73.99, "lat": 40.75},
        "event": {},
        "group": group("Go"),
    },
    {
        "rsvp_id": "6",
        "event": {"time": 1637259200000},
        "group": group(group_country="gb"),
    },
]


@pytest.fixture(scope="module")
def messages(spark):
    """The first four messages arrive in one batch, the other three in the next."""
    rows = (message(seq, payload, 2_500 * seq) for seq, payload in enumerate(PAYLOADS))
    return make_df(spark, "rsvp_messages", rows)


@pytest.fixture(scope="module")
def job(spark, messages):
    return IngestJob(Workspace.scratch(spark)).load(messages)


def test_archive_lines(job):
    lines = {row.line.replace("\t", "|") for row in job.archive.read().collect()}
    assert len(lines) == 7
    assert lines >= {
        "1|2021-11-15T18:13:20.120Z|yes|2|public|10|Hall|-73.99|40.75|e1|Talk|2021-11-16T18:13:20Z|u|7|Member 7"
        "|3||Big Data,Data and AI|-74.0|5.0E-4|||us",
        "3|||0||||NaN|NaN|||2021-11-17T18:13:20Z||null|null|||Yoga Hiking|NaN|NaN|||us",
        "1|2021-11-04T04:26:40Z|no|0||null|null|0.0|0.0|null|null|null|null|null|null|||Chess|NaN|NaN|||us",
    }


def test_location_counts_reset_per_batch(job):
    assert_same_rows(
        serving.register_event_spreading(job.workspace),
        [
            (f"{FIRST_BATCH}:-73.99:40.75", -73.99, 40.75, 2),
            (f"{FIRST_BATCH}:NaN:NaN", math.nan, math.nan, 1),
            (f"{FIRST_BATCH + 1}:-73.99:40.75", -73.99, 40.75, 1),
        ],
    )


def test_upsert_preserves_names_but_resets_coordinates(job):
    rsvps_by_id = {row.id: row for row in job.rsvps.read().collect()}
    rsvp = rsvps_by_id["1"]
    assert len(rsvps_by_id) == 6
    assert (rsvp.response, rsvp.guests, rsvp.visibility, rsvp.mtime) == (
        "no",
        0,
        "",
        "2021-11-04T04:26:40Z",
    )
    assert (rsvp.venue_name, rsvp.event_id, rsvp.mem_id, rsvp.venue_lon) == (
        "Hall",
        "e1",
        "7",
        0.0,
    )


def test_hot_topics(job):
    hot_topics.refresh_from_text(job.workspace, job.archive.root)
    assert_same_rows(
        serving.register_hot_topics(job.workspace),
        [
            ("2021-11-16", "2021-11-16", "Data", 3),
            ("2021-11-17", "2021-11-17", "Hiking", 1),
            ("2021-11-18", "2021-11-18", "", 0),
            ("", "", "Go", 1),
            ("null", None, "Chess", 1),
        ],
    )


def test_ledger_records_batch_metrics(job):
    assert_same_rows(
        job.result(),
        [(FIRST_BATCH, 4, 0, 4, 4, 2, 3), (FIRST_BATCH + 1, 3, 0, 3, 2, 1, 1)],
    )


def test_to_cells_drops_only_nulls(messages):
    assert_same_rows(
        to_cells(flatten_messages(messages)).groupBy("seq").count(),
        enumerate([23, 21, 21, 21, 15, 21, 19]),
    )
