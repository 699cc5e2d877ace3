"""Density-based hotspot clustering and entity resolution for venues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.functions.geo import to_cartesian, event_location, is_valid_coordinate
from guestlist.functions.values import is_non_empty, once
from guestlist.operators.combine import join_skewed
from guestlist.operators.graphs import connected_components
from guestlist.operators.locations import LOCATION, location_counts
from guestlist.operators.proximity import (
    CLIQUE_LEVEL,
    ProximityGrid,
    build_proximity_edges,
)

_LEADING_ARTICLE = r"\A\s*the\s+"
_TRAILING_ROOM = r"[-,(]\s*(room|suite|floor|level)\b.*\z"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
_STANDALONE_LETTER = r"(?<![\p{L}\p{N}'’])\p{L}(?![\p{L}\p{N}'’])"
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"
_MIN_FUZZY_MATCH_LENGTH = 6


def find_venue_hotspots(
    records: DataFrame, radius_km: float = 1.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster distinct locations with exact DBSCAN, labelling each hotspot with its smallest core location."""
    valid_locations = records.where(
        is_valid_coordinate("venue_lon", "venue_lat")
    ).select(*event_location())
    node = F.concat_ws(",", *(F.col(axis).cast("string") for axis in LOCATION))
    points = materialize(
        location_counts(valid_locations).withColumns(
            to_cartesian(*LOCATION) | {"node": node, "scope": F.lit(0)}
        )
    )
    # Every point in a dense cell is a core point, so only points in sparse cells need a neighbour search.
    pairs = ProximityGrid(radius_km).search(
        points, CLIQUE_LEVEL, wanted=F.col("a_size") <= min_neighbours
    )
    neighbours = materialize(pairs.selectExpr("p_node AS node", "q_node AS neighbour"))
    non_core = (
        neighbours.groupBy("node").count().where(F.col("count") <= min_neighbours)
    )
    core_points = materialize(points.join(non_core, "node", "left_anti"))
    clustered = _with_components(
        core_points, build_proximity_edges(core_points, radius_km)
    )
    labels = clustered.groupBy("component").agg(
        F.min(F.struct(*LOCATION)).alias("label")
    )
    core_labels = join_skewed(clustered, labels, "component").select("node", "label")
    borders = neighbours.join(non_core, "node", "left_semi").join(
        core_labels.toDF("neighbour", "label"), "neighbour"
    )
    assignments = core_labels.withColumn("is_core", F.lit(True)).unionByName(
        borders.groupBy("node").agg(F.min("label").alias("label")),
        allowMissingColumns=True,
    )
    return points.join(assignments, "node", "left").select(
        *LOCATION,
        "events_num",
        F.col("is_core").isNotNull().alias("is_core"),
        F.col("label.event_lon").alias("hotspot_lon"),
        F.col("label.event_lat").alias("hotspot_lat"),
    )


def match_duplicate_venues(records: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Map each venue id to a canonical id, name and location.

    Two ids match if they are within ``radius_km`` and their `normalize_venue_name` values are at most one typo
    apart; matches are transitive. Each id uses its most frequent name and location, and the id with the most
    messages is canonical. Ids without a name or valid coordinates are never merged.
    """
    venues = materialize(_aggregate_venues(records))
    variants = (
        repartition_across_cores(venues.where(is_valid_coordinate(*LOCATION)), "node")
        .withColumn("key", once(normalize_venue_name(F.col("venue_name"))))
        .where(F.col("key") != "")
        .withColumn(
            "outline",
            once(
                normalize_venue_name(
                    F.regexp_replace("venue_name", _STANDALONE_LETTER, "0")
                )
            ),
        )
        .select(
            "node",
            *LOCATION,
            F.explode(_typo_variants(F.col("key"), F.col("outline"))).alias("scope"),
        )
    )
    shared_keys = variants.groupBy("scope").count().where(F.col("count") > 1)
    points = materialize(
        join_skewed(variants, shared_keys, "scope", "left_semi").withColumns(
            to_cartesian(*LOCATION)
        )
    )
    matched = _with_components(
        venues, build_proximity_edges(points, radius_km).distinct()
    )
    canonical = matched.groupBy("component").agg(
        F.min(F.struct(-F.col("messages"), "node", "venue_name", *LOCATION)).alias(
            "shown"
        ),
        F.count("*").alias("venue_ids"),
        F.sum("messages").alias("venue_messages"),
    )
    return join_skewed(matched, canonical, "component").select(
        F.col("node").alias("venue_id"),
        "venue_name",
        *LOCATION,
        "messages",
        F.col("shown.node").alias("canonical_id"),
        F.col("shown.venue_name").alias("canonical_name"),
        F.col("shown.event_lon").alias("canonical_lon"),
        F.col("shown.event_lat").alias("canonical_lat"),
        "venue_ids",
        "venue_messages",
    )


def normalize_venue_name(name: Column) -> Column:
    """Lowercase a venue name and strip accents, punctuation, spaces, a leading article and any room suffix."""
    folded = F.translate(F.lower(name), _ACCENTED, _PLAIN)
    return F.regexp_replace(
        F.regexp_replace(folded, f"{_LEADING_ARTICLE}|{_TRAILING_ROOM}", ""),
        _NOT_ALPHANUMERIC,
        "",
    )


def _typo_variants(key: Column, masked_key: Column) -> Column:
    """Hash a key and its single-letter deletions, so that keys one typo apart share a blocking key.

    Digits are never deleted, because 'Pier 17' and 'Pier 18' are different venues. Neither are standalone letters,
    as in 'Building A'; ``masked_key`` is the key with those letters replaced by digits.
    """

    def hash_deletion(position: Column) -> Column:
        can_delete = F.substring(masked_key, position, 1).rlike(r"\p{L}") & (
            F.length(key) >= _MIN_FUZZY_MATCH_LENGTH
        )
        return F.xxhash64(
            F.when(can_delete, F.overlay(key, F.lit(""), position, 1)).otherwise(key)
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(key) + 1), hash_deletion)
    )


def _aggregate_venues(records: DataFrame) -> DataFrame:
    """Return the message count and most frequent name and location per venue id (``node``), preferring valid values."""
    nodes = records.where(is_non_empty("venue_id")).select(
        F.col("venue_id").alias("node"), "venue_name", *event_location()
    )
    sort_key = F.struct(
        is_valid_coordinate(*LOCATION),
        is_non_empty("venue_name"),
        "events_num",
        "venue_name",
        *LOCATION,
    )
    grouped = location_counts(nodes, "node", "venue_name").groupBy("node")
    venues = grouped.agg(
        F.max(sort_key).alias("usual"), F.sum("events_num").alias("messages")
    )
    return venues.select(
        "node", "usual.venue_name", "usual.event_lon", "usual.event_lat", "messages"
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component``; an isolated node forms its own component."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return materialize(joined.withColumn("component", F.coalesce("component", "node")))
