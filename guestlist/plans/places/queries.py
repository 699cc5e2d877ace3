"""Queries on event locations."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.operators import locations, rivals, venues
from guestlist.sources import datasets


def country_venue_filter(
    spark: SparkSession, data_dir: str, country: str = locations.DEFAULT_COUNTRY
) -> DataFrame:
    """Return the map's input: archived messages that have a venue and belong to a group in the given country."""
    venue_records = locations.filter_venue_records(
        datasets.archive(spark, data_dir), country
    )
    return venue_records.select(
        "seq", "id", "group_id", "venue_id", "venue_name", "event_lon", "event_lat"
    )


def spread_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate US messages into heatmap cells at eight zoom levels."""
    return locations.build_heatmap_grid(datasets.archive(spark, data_dir))


def spread_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity to city, state, country and global level in one drill-down table."""
    return locations.region_rollup(datasets.archive(spark, data_dir))


def top_locations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest map points per US state, each with a label and its number of merged venues."""
    return locations.top_locations_per_state(datasets.archive(spark, data_dir))


def venue_distance_from_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from venues to their group's location, to detect bad coordinates that distort the map."""
    return locations.venue_distances(datasets.archive(spark, data_dir))


def competing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, find other groups' events within ten kilometres and three hours."""
    return rivals.find_competing_events(datasets.archive(spark, data_dir))


def venue_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster map points by density into hotspots of arbitrary shape, excluding isolated venues."""
    return venues.find_venue_hotspots(datasets.archive(spark, data_dir))


def venue_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue id to the canonical id, name and location shared by its duplicates and spelling variants."""
    return venues.match_duplicate_venues(datasets.archive(spark, data_dir))


def venue_coordinate_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for venues whose coordinates are swapped or have the wrong sign."""
    return locations.suggest_coordinate_fixes(datasets.archive(spark, data_dir))
