"""Generates small random tables with skewed keys and schema-valid edge cases.

All data is synthetic, including the malformed payloads and lines. RSVPs, members, events, groups and files
each have one hot key that accounts for about a third of the rows. Timestamps use coarse increments so that
many gaps exactly equal a window length.
"""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import (
    START,
    group,
    to_iso_timestamp,
    to_archive_line,
    message,
    record,
    to_store_row,
)

TOPICS = [
    *(
        "Open Data",
        "Data and AI",
        "data",
        "AND",
        "Q++",
        "Do-It-Together",
        "Crêpe",
        "a\u00a0b",
        "日本語",
        "Über",
    ),
    *(
        " padded ",
        "\x01bell\x02",
        "in\x01side",
        "tab\tbed",
        "vertical\x0btab",
        "x_1",
        "null",
        "",
        "a,b",
        "Yoga",
    ),
    *("Chess", "Go", "end\u2028", "\x1f \x0e", "😀", "\uffee"),
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.0, 5.5),
    (0.0, 5.5),
    (math.nan, math.nan),
    (math.nan, 3.0),
    (200.0, 95.0),
]
MISTYPED_COORDINATES = [(40.75, -74.0), (74.0, 40.75), (-74.0, -40.75), (74.0, -40.75)]
CENTRES = [(-74.0, 40.75), (179.995, -16.5), (20.0, 89.995)]
INVALID_TIMESTAMPS = [
    "",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00.12Z",
    "2024-03-01",
    "x",
]
FILES = [
    "rsvps-7/part-1",
    "deep/er/rsvps-0012/part-0",
    "rsvps-1/sub/part-0",
    "loose.txt",
    "_logs/a b%41=:.txt",
]
FILES += ["rsvps-17/part-0", "rsvps-33/part-0"]
INVALID_PAYLOADS = [
    None,
    "",
    "[]",
    '{"rsvp_id":',
    '{"mtime":1}',
    '{"rsvp_id":1,"guests":""}',
    '{"rsvp_id":1} x',
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all four input tables, keyed by table name."""
    rng = Random(seed)
    archive = _generate_archive(rng)
    return {
        "rsvp_archive": archive,
        "rsvp_messages": _generate_messages(rng),
        "archive_lines": _lines(rng, archive),
        "rsvp_store": _store(rng, archive),
    }


def _key(rng: Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _random_coordinates(rng: Random) -> tuple[float, float]:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_COORDINATES)
    (lon, lat), max_offset = rng.choice(CENTRES), rng.choice([0.002, 0.02, 0.1])
    lon = lon + rng.uniform(-max_offset, max_offset)
    lat = lat + rng.uniform(-max_offset, max_offset)
    return round((lon + 180) % 360 - 180, 4), min(round(lat, 4), 90.0)


def _generate_archive(rng: Random) -> list[dict]:
    coordinates = [
        _random_coordinates(rng) for _ in range(250)
    ] + MISTYPED_COORDINATES * 3
    topic_lists = [
        ",".join(rng.choices(TOPICS, k=rng.randrange(10))) for _ in range(40)
    ]
    # This date range includes the start of daylight saving time in the test session's time zone.
    first_day = datetime(2024, 3, 3, tzinfo=UTC)
    rows = []
    for seq in rng.sample(range(-5_000, 50_000), 900):
        event_id = _key(rng, "e", 300)
        event_rng = Random(event_id if rng.random() < 0.9 else seq)
        event_time = first_day + timedelta(
            days=event_rng.choice([7, 7, 7, *range(16)]),
            hours=event_rng.choice([0, 3, 4, 10]),
        )
        answered_at = first_day + timedelta(
            hours=6 * rng.randrange(-50, 60), milliseconds=rng.choice([0, 120])
        )
        lon, lat = event_rng.choice(coordinates)
        row = record(
            seq,
            id=_key(rng, "r", 400),
            mtime=(
                to_iso_timestamp(answered_at)
                if rng.random() < 0.95
                else rng.choice(INVALID_TIMESTAMPS)
            ),
            response=rng.choice(
                ["yes", "yes", "yes", "yes", "no", "no", "YES", "", "waitlist"]
            ),
            guests=rng.choice([0, 0, 0, 0, 0, 0, 1, -3, 2**31 - 1]),
            venue_id=_key(rng, "v", 60),
            venue_name=rng.choice(["Hall", "hall", "Loft"]),
            venue_lon=lon,
            venue_lat=lat,
            event_id=event_id,
            event_time=(
                to_iso_timestamp(event_time)
                if rng.random() < 0.95
                else rng.choice(INVALID_TIMESTAMPS)
            ),
            mem_id=_key(rng, "m", 40),
            group_id=_key(rng, "g", 50),
            group_topics=rng.choice(topic_lists),
            group_lon=rng.choice([-74.0, -179.9, math.nan]),
            group_city=rng.choice(["Harbour", "Mill", "Ford"]),
            group_state=rng.choice(["NY", "ZA"]),
            group_country=rng.choice(["us", "us", "us", "US", "gb"]),
        )
        for column in list(row)[6:]:
            if isinstance(row[column], str) and rng.random() < 0.08:
                row[column] = rng.choice([None, ""])
        rows.append(row)
    rows += rng.choices(rows, k=60) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def _generate_payload(
    rng: Random, after_ms: int, coordinates: list[tuple[float, float]]
) -> dict:
    lon, lat = (
        "n/a" if math.isnan(degrees) else degrees for degrees in rng.choice(coordinates)
    )
    lag_ms = rng.choice(
        [0, 120, 10_000, 10_001, -1, 600_000, -600_000, 600_001, 86_400_000]
    )
    start_ms = int(START.timestamp()) * 1000
    payload = {
        "mtime": rng.choice([start_ms + after_ms - lag_ms] * 8 + ["", str(start_ms)]),
        "response": rng.choice(["yes", "yes", "no", "YES"]),
        "guests": rng.choice([0, 2, "3", -1]),
        "venue": {
            "venue_id": rng.choice([1, 2, None]),
            "venue_name": "Tab\tand\r\nbreak",
            "lon": lon,
            "lat": lat,
        },
        "event": {
            "event_id": _key(rng, "e", 8),
            "time": rng.choice([start_ms, start_ms + 86_400_000, ""]),
        },
        "member": {
            "member_id": rng.choice([_key(rng, "m", 60)] * 9 + [""]),
            "avatar": [True],
        },
        "group": group(
            *rng.choices(TOPICS, k=rng.randrange(4)), group_id=_key(rng, "g", 70)
        ),
        "venue.lon": 1.5,
    }
    fields = {
        key: value if rng.random() < 0.95 else None
        for key, value in payload.items()
        if rng.random() < 0.9
    }
    return {"rsvp_id": _key(rng, "r", 150)} | fields


def _generate_messages(rng: Random) -> list[dict]:
    coordinates = [(-74.0, 40.75)] * 8 + [
        (0.0005, 12_345_678.5),
        (1.5, -2.5e-7),
        *EDGE_CASE_COORDINATES,
    ]
    rows, payloads, elapsed_ms = [], [], 0
    for seq in range(10, 5_000, 10):
        elapsed_ms += rng.choice(
            [0] * 30 + [5_000] * 20 + [30_000] * 8 + [300_000, 600_000]
        )
        # Simulate slightly out-of-order arrival timestamps.
        after_ms = elapsed_ms - rng.choice([0] * 8 + [1, 30_000])
        random_value = rng.random()
        if random_value < 0.05:
            payloads.append(rng.choice(INVALID_PAYLOADS))
        elif random_value < 0.35 and payloads:
            payloads.append(rng.choice([payloads[0], rng.choice(payloads[-30:])]))
        else:
            payloads.append(_generate_payload(rng, after_ms, coordinates))
        rows.append(message(seq, payloads[-1], after_ms))
    return rows


def _lines(rng: Random, archive: list[dict]) -> list[dict]:
    rows = []
    for row in rng.choices(archive, k=300):
        line = to_archive_line(row)
        split_index = rng.randrange(1, 120)
        corrupted = [
            [line[:split_index], "", line[split_index:]],
            [line[:split_index]],
            [line + "\t"],
            [""],
            ['"'],
        ]
        corrupted += [
            [to_archive_line(row | fault)]
            for fault in ({"id": None}, {"guests": "1.0"}, {"venue_lon": "?"})
        ]
        corrupted.append([line.replace("null", "\\N")])
        file_path = rng.choice([*FILES, FILES[0], FILES[0]])
        for text in rng.choice(corrupted) if rng.random() < 0.4 else [line]:
            rows.append(
                {"line_seq": 3 * len(rows), "file_path": file_path, "line": text}
            )
    rng.shuffle(rows)
    return rows


def _store(rng: Random, archive: list[dict]) -> list[dict]:
    rows = [
        to_store_row(row) for row in {row["id"]: row for row in archive[:400]}.values()
    ]
    for row in rows:
        row["cf_basic_info"]["guests"] = rng.choice(
            [row["cf_basic_info"]["guests"]] * 8 + ["two", None]
        )
        if rng.random() < 0.2:
            row[rng.choice(["cf_basic_info", "cf_venue", "cf_event", "cf_group"])] = (
                None
            )
    return rows
