"""Geographic RSVP aggregations by location, grid cell and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.functions.geo import event_location, haversine_km, is_valid_coordinate
from guestlist.functions.values import null_if_empty, is_non_empty
from guestlist.operators.distinct import distinct_counts, reach_id_columns
from guestlist.operators.ranking import top_per_group
from guestlist.schema import CITY_COLUMNS

DEFAULT_COUNTRY = "us"
LOCATION = ("event_lon", "event_lat")
# Input columns required by `filter_venue_records` and `filter_mappable_records`.
MAP_COLUMNS = ("group_country", "venue_id", "venue_lon", "venue_lat")

_DISTANCE_THRESHOLD_KM = 100.0
_REGION_LEVELS = ("world", "country", "state", "city")


def filter_venue_records(
    records: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Keep records from groups in ``country`` with a non-null (possibly empty) venue ID, and add the location."""
    venue_records = records.where(
        (F.col("group_country") == country) & F.col("venue_id").isNotNull()
    )
    return venue_records.select("*", *event_location())


def filter_mappable_records(
    records: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the records from `filter_venue_records` that have valid venue coordinates."""
    return filter_venue_records(
        records.where(is_valid_coordinate("venue_lon", "venue_lat")), country
    )


def location_counts(venue_records: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count messages as ``events_num`` per location and any additional grouping columns."""
    return venue_records.groupBy(*group_cols, *LOCATION).agg(
        F.count("*").alias("events_num")
    )


def location_totals(batch_counts: DataFrame) -> DataFrame:
    """Return the total message count, number of batches and peak per-batch count for each location."""
    return batch_counts.groupBy(*LOCATION).agg(
        F.sum("events_num").alias("events_num"),
        F.count("*").alias("batches"),
        F.max("events_num").alias("peak_num"),
    )


def build_heatmap_grid(
    records: DataFrame, country: str = DEFAULT_COUNTRY, max_zoom: int = 7
) -> DataFrame:
    """Aggregate messages into heatmap cells. Cell width is one degree at zoom 0 and halves at each zoom level."""
    points = location_counts(filter_mappable_records(records, country))
    with_zoom = points.withColumn(
        "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
    )
    cell_x, cell_y = (
        F.floor(F.col(axis) * F.pow(2, "zoom")).cast("int") for axis in LOCATION
    )
    cells = with_zoom.groupBy("zoom", cell_x.alias("cell_x"), cell_y.alias("cell_y"))
    return cells.agg(
        F.sum("events_num").alias("events_num"), F.count("*").alias("locations")
    )


def region_rollup(records: DataFrame) -> DataFrame:
    """Roll up message counts and exact distinct counts to the city, state, country and world levels."""

    def build_region_keys(city: Column) -> Column:
        def build_region_key(depth: int, level: str) -> Column:
            fields = (
                F.when(F.lit(i < depth), city[name]).alias(name)
                for i, name in enumerate(CITY_COLUMNS)
            )
            return F.struct(F.lit(level).alias("level"), *fields)

        return F.array(
            *(
                build_region_key(depth, level)
                for depth, level in enumerate(_REGION_LEVELS)
            )
        )

    id_cols = reach_id_columns()
    counts = distinct_counts(
        records, F.struct(*CITY_COLUMNS), build_region_keys, id_cols
    ).select("label.*", "messages", *id_cols)
    if records.isEmpty():
        world_row = records.agg(F.lit(_REGION_LEVELS[0]).alias("level"))
        return counts.unionByName(world_row, allowMissingColumns=True).fillna(0)
    return counts


def top_locations_per_state(
    records: DataFrame, country: str = DEFAULT_COUNTRY, limit: int = 10
) -> DataFrame:
    """Return each state's top locations by message count, with their venue count and most frequent venue name."""
    location_key = ["group_state", *LOCATION]
    venue_cols = [
        null_if_empty("venue_id").alias("venue_id"),
        null_if_empty("venue_name").alias("venue_name"),
    ]
    variant_counts = location_counts(
        filter_mappable_records(records, country), "group_state", *venue_cols
    )
    by_id_or_name = variant_counts.groupingSets(
        [[*location_key, "venue_id"], [*location_key, "venue_name"]],
        *location_key,
        "venue_id",
        "venue_name",
    ).agg(
        F.sum("events_num").alias("messages"),
        (F.grouping("venue_id") == 0).alias("is_by_id"),
    )
    name_sort_key = F.when(
        F.col("venue_name").isNotNull(), F.struct(-F.col("messages"), "venue_name")
    )
    location_stats = by_id_or_name.groupBy(*location_key).agg(
        F.sum(F.when(F.col("is_by_id"), F.col("messages"))).alias("events_num"),
        F.count("venue_id").alias("venue_count"),
        F.min(name_sort_key)["venue_name"].alias("venue_name"),
    )
    top = top_per_group(
        location_stats, ["group_state"], [F.desc("events_num"), *LOCATION], limit
    )
    return top.select(
        "group_state", "place", *LOCATION, "events_num", "venue_count", "venue_name"
    )


def venue_distances(
    records: DataFrame, threshold_km: float = _DISTANCE_THRESHOLD_KM
) -> DataFrame:
    """Return the latest distance between each group and each of its venues, flagging those over the threshold."""
    is_far = (F.col("distance_km") > threshold_km).alias("is_far")
    return _group_venues(records).select(
        "group_id", "venue_id", "distance_km", is_far, "event_count"
    )


def suggest_coordinate_fixes(
    records: DataFrame, threshold_km: float = _DISTANCE_THRESHOLD_KM
) -> DataFrame:
    """Suggest the best coordinate ``fix`` (axis swap or sign flip) for venues far from their group.

    A venue is returned only if the fix brings it within ``threshold_km`` of the group.
    """
    lon, lat = F.col("venue_lon"), F.col("venue_lat")
    fixes = {
        "swap": (lat, lon),
        "negate_lon": (-lon, lat),
        "negate_lat": (lon, -lat),
        "negate_both": (-lon, -lat),
    }
    candidates = (
        F.struct(
            haversine_km(
                new_lon, new_lat, F.col("group_lon"), F.col("group_lat")
            ).alias("fixed_distance_km"),
            F.lit(name).alias("fix"),
            (new_lon + 0.0).alias("fixed_lon"),
            (new_lat + 0.0).alias("fixed_lat"),
        )
        for name, (new_lon, new_lat) in fixes.items()
    )
    best_fix = F.array_min(
        F.filter(
            F.array(*candidates), lambda candidate: F.abs(candidate["fixed_lat"]) <= 90
        )
    )
    outliers = (
        _group_venues(records)
        .where(F.col("distance_km") > threshold_km)
        .select("*", F.inline(F.array(best_fix)))
    )
    return outliers.where(F.col("fixed_distance_km") <= threshold_km).select(
        "group_id",
        "venue_id",
        "distance_km",
        "fix",
        "fixed_lon",
        "fixed_lat",
        "fixed_distance_km",
    )


def _group_venues(records: DataFrame) -> DataFrame:
    """Return the latest valid coordinates, distance and distinct event count for each group-venue pair."""
    valid_records = records.where(
        is_non_empty("group_id")
        & is_non_empty("venue_id")
        & is_valid_coordinate("venue_lon", "venue_lat")
        & is_valid_coordinate("group_lon", "group_lat")
    )
    coordinate_cols = ("venue_lon", "venue_lat", "group_lon", "group_lat")
    pairs = valid_records.groupBy("group_id", "venue_id").agg(
        *(F.max_by(name, "seq").alias(name) for name in coordinate_cols),
        F.count_distinct(null_if_empty("event_id")).alias("event_count"),
    )
    return pairs.withColumn("distance_km", haversine_km(*map(F.col, coordinate_cols)))
