"""Detection of events from different groups that compete for the same attendees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.geo import chord_to_arc_km, to_cartesian, is_valid_coordinate
from guestlist.functions.times import HOUR_MS, parse_iso_timestamp_ms
from guestlist.functions.values import is_non_empty, once
from guestlist.operators.combine import join_skewed, union_all
from guestlist.operators.proximity import ProximityGrid


def find_competing_events(
    records: DataFrame, radius_km: float = 10.0, within_ms: int = 3 * HOUR_MS
) -> DataFrame:
    """Return each event's competitor count and the distance to its nearest competitor.

    Competitors are other groups' events that lie within ``radius_km`` and start at most ``within_ms`` apart.
    In dense areas, bounding boxes entirely within range are counted in bulk, and are only refined if they
    may contain the nearest competitor.
    """
    events = materialize(_events(records))
    grid = ProximityGrid(
        radius_km,
        within_ms,
        [F.min("group_id").alias("first_group"), F.max("group_id").alias("last_group")],
    )
    partial_results = []

    def resolve_dense_pairs(
        dense_pairs: DataFrame, indexed_points: DataFrame
    ) -> DataFrame:
        pairs = dense_pairs.withColumn("cell", F.col("a_cell"))
        bounds = _distance_upper_bounds(pairs)
        partial_results.append(
            _count_competitors_by_cell(
                indexed_points, pairs.where("whole AND NOT was_whole")
            )
        )
        partial_results.append(
            join_skewed(indexed_points, bounds, "cell").select("number", "chord")
        )
        has_multiple_groups = F.expr(
            "least(a_first_group, b_first_group) < greatest(a_last_group, b_last_group)"
        )
        may_contain_nearest = F.col("chord").isNull() | (F.col("gap") < F.col("chord"))
        return pairs.join(bounds, "cell", "left").where(
            has_multiple_groups & (~F.col("whole") | may_contain_nearest)
        )

    competitor_pairs = grid.search(events, settle=resolve_dense_pairs).where(
        "p_group_id <> q_group_id"
    )
    by_event = competitor_pairs.groupBy(F.col("p_number").alias("number"))
    partial_results.append(
        by_event.agg(
            F.count_if(~F.col("was_whole")).alias("rivals"),
            F.min("chord").alias("chord"),
        )
    )
    totals = (
        union_all(partial_results)
        .groupBy("number")
        .agg(F.sum("rivals").alias("rivals"), F.min("chord").alias("chord"))
    )
    return events.join(totals, "number", "left").select(
        "event_id",
        "group_id",
        F.coalesce("rivals", F.lit(0)).alias("rivals"),
        chord_to_arc_km(F.col("chord")).alias("nearest_km"),
    )


def _events(records: DataFrame) -> DataFrame:
    """Return each event's latest group, start time and location as a point.

    ``number`` is a surrogate key that is cheaper to join and group on than the event ID.
    """
    detail_cols = ("group_id", "event_time", "venue_lon", "venue_lat")
    valid_records = records.where(
        is_non_empty("event_id")
        & is_non_empty("group_id")
        & is_valid_coordinate("venue_lon", "venue_lat")
    )
    versions = valid_records.groupBy("event_id", *detail_cols).agg(
        F.max("seq").alias("seq")
    )
    parsed = versions.withColumn("t", once(parse_iso_timestamp_ms("event_time"))).where(
        F.col("t").isNotNull()
    )
    latest_values = (
        F.max_by(name, "seq").alias(name)
        for name in ("group_id", "t", "venue_lon", "venue_lat")
    )
    point_cols = to_cartesian("venue_lon", "venue_lat") | {
        "scope": F.lit(0),
        "number": F.monotonically_increasing_id(),
    }
    return (
        parsed.groupBy("event_id")
        .agg(*latest_values)
        .withColumns(point_cols)
        .drop("venue_lon", "venue_lat")
    )


def _count_competitors_by_cell(
    indexed_points: DataFrame, fully_in_range_pairs: DataFrame
) -> DataFrame:
    """For each event, count the events in boxes entirely within range, excluding those from its own group."""
    group_counts = indexed_points.groupBy("cell", "group_id").count()
    competitor_counts = (
        fully_in_range_pairs.select("cell", F.col("b_cell").alias("other"), "b_size")
        .join(group_counts.select("cell", "group_id"), "cell")
        .join(
            group_counts.toDF("other", "group_id", "own"), ["other", "group_id"], "left"
        )
        .groupBy("cell", "group_id")
        .agg(F.sum(F.col("b_size") - F.coalesce("own", F.lit(0))).alias("rivals"))
    )
    return join_skewed(indexed_points, competitor_counts, ["cell", "group_id"]).select(
        "number", "rivals"
    )


def _distance_upper_bounds(pairs: DataFrame) -> DataFrame:
    """Return a per-cell upper bound ``chord`` on the distance from any of its events to the nearest competitor."""
    has_competitor = F.expr(
        "b_first_group < b_last_group OR b_first_group NOT BETWEEN a_first_group AND a_last_group"
    )
    return (
        pairs.where(F.col("in_time") & has_competitor)
        .groupBy("cell")
        .agg(F.min("span").alias("chord"))
    )
