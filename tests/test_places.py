"""Tests for proximity search on dense clusters and duplicate venue matching."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from guestlist.functions.geo import to_cartesian
from guestlist.operators.proximity import ProximityGrid, build_proximity_edges
from guestlist.operators.venues import match_duplicate_venues
from guestlist.plans.expected_sql import load_expected_sql
from guestlist.plans.places import queries
from tests.builders import START, make_df, to_iso_timestamp, record, write_tables
from tests.comparing import assert_same_rows, duckdb_rows

DEGREES_PER_KM = 180 / math.pi / 6371


def make_event_clusters(spacing_km, width_km):
    """Yield dense event clusters about `spacing_km` apart along the equator, spanning the antimeridian."""
    rng = Random(5)
    for seq in range(600):
        east_km, north_km = (
            rng.choice([0, 1]) * rng.random() * width_km for _ in range(2)
        )
        east_km += spacing_km * rng.choice([-2.05, -1, 0, 0, 0, 1, 2.2])
        yield record(
            seq,
            event_id=f"e{seq}",
            group_id=f"g{rng.choice([0, 0, 0, 1, 2, seq])}",
            event_time=to_iso_timestamp(
                START + timedelta(hours=rng.choice([0, 0, 0, 3, 4]))
            ),
            venue_lon=(east_km * DEGREES_PER_KM) % 360 - 180,
            venue_lat=north_km * DEGREES_PER_KM,
        )


@pytest.mark.parametrize(
    ("query", "km"), [(queries.competing_events, 10), (queries.venue_hotspots, 1)]
)
@pytest.mark.usefixtures("small_limits")
def test_proximity_search_matches_brute_force_on_dense_clusters(
    spark, tmp_path, query, km
):
    data_dir = write_tables(
        tmp_path, rsvp_archive=list(make_event_clusters(1.02 * km, 0.1 * km))
    )
    assert_same_rows(
        query(spark, data_dir), duckdb_rows(data_dir, load_expected_sql(query))
    )


def test_proximity_search_scales_linearly_on_dense_cluster(spark):
    cluster = spark.range(50_000).selectExpr(
        "id AS node", "0 AS scope", "id % 250 / 1e5 AS lon", "id / 2.5e7 AS lat"
    )
    points = cluster.withColumns(to_cartesian("lon", "lat"))
    assert build_proximity_edges(points, km=1.0).count() < 50_100
    unresolved_pairs = ProximityGrid(km=1.0).search(
        points, settle=lambda pairs, _: pairs.where(~F.col("whole"))
    )
    assert unresolved_pairs.count() < 200_000


def test_venue_name_variants_match_only_when_nearby(spark):
    venues = {
        "busy": ("Harbour Café", 0),
        "upper": ("HARBOUR CAFE ", 0.02),
        "article": ("The Harbour Café", 0),
        "room": ("Harbour Café - Room 2", 0.05),
        "typo": ("Harbor Café", 0.09),
        "chained": ("arbor Café", 0.18),
        "branch": ("Harbour Café", 5),
        "upstairs": ("Chess Loft", 0),
        "pier17": ("Pier Hall 17", 0),
        "pier18": ("Pier Hall 18", 0),
        "building a": ("Building A", 0),
        "building b": ("Building B", 0.078),
        "unnamed": ("", 0),
        "unnamed too": (None, 0),
        "nowhere": ("Harbour Café", math.nan),
    }
    rows = [
        record(
            seq,
            venue_id=venue_id,
            venue_name=name,
            venue_lon=10.0,
            venue_lat=north_km * DEGREES_PER_KM,
        )
        for seq, (venue_id, (name, north_km)) in enumerate(
            [*venues.items(), ("busy", venues["busy"])]
        )
    ]
    result = match_duplicate_venues(
        make_df(spark, "rsvp_archive", [*rows, record(99, venue_id="")])
    )
    merged_ids = {"busy", "upper", "article", "room", "typo", "chained"}
    assert_same_rows(
        result.select("venue_id", "canonical_id", "venue_ids", "venue_messages"),
        [
            (
                (venue_id, "busy", 6, 7)
                if venue_id in merged_ids
                else (venue_id, venue_id, 1, 1)
            )
            for venue_id in venues
        ],
    )


def test_venue_matching_agrees_with_pairwise_similarity_on_sample_data(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    canonical = {
        row.venue_id: row.canonical_id
        for row in queries.venue_duplicate_matching(spark, data_dir).collect()
    }
    nearby_pairs = duckdb_rows(
        data_dir,
        """
        WITH venues AS (
            SELECT DISTINCT venue_id, trim(lower(venue_name)) AS name, venue_lon AS lon, venue_lat AS lat
            FROM rsvp_archive
            WHERE venue_id <> '' AND isfinite(venue_lon + venue_lat) AND (venue_lon <> 0 OR venue_lat <> 0))
        SELECT a.venue_id AS a, b.venue_id AS b, contains(a.name, b.name[5:]) OR contains(b.name, a.name[5:]) AS alike
        FROM venues AS a JOIN venues AS b ON a.venue_id < b.venue_id AND abs(a.lon - b.lon) + abs(a.lat - b.lat) < 5e-4
        """,
    )
    agreeing = [
        pair
        for pair in nearby_pairs
        if pair["alike"] == (canonical[pair["a"]] == canonical[pair["b"]])
    ]
    assert len(agreeing) >= 0.95 * len(nearby_pairs) > 0
