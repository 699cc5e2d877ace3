"""Clusters venue locations into activity regions with weighted k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.operators.locations import (
    DEFAULT_COUNTRY,
    LOCATION,
    location_counts,
    filter_mappable_records,
)

Centroid = tuple[float, float]

_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 100


def cluster_venues(
    records: DataFrame,
    num_regions: int = 12,
    country: str = DEFAULT_COUNTRY,
    seed: int = 7,
) -> DataFrame:
    """Cluster locations into non-empty regions by nearest centroid, using Euclidean distance in degrees."""
    points = materialize(location_counts(filter_mappable_records(records, country)))
    centroids = [tuple(row) for row in points.select(*LOCATION).take(num_regions + 1)]
    if len(centroids) > num_regions:
        vectors = points.select(
            array_to_vector(F.array(*LOCATION)).alias("features"), "events_num"
        )
        model = KMeans(k=num_regions, weightCol="events_num", seed=seed).fit(vectors)
        centroids = _refine_centroids(
            points, [tuple(c.tolist()) for c in model.clusterCenters()], num_regions
        )
    return _assign_regions(points, sorted(centroids) or [(0.0, 0.0)]).drop("distance")


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_regions: int
) -> list[Centroid]:
    """Run Lloyd iterations until no cluster is empty and the next cost reduction is within tolerance.

    MLlib guarantees neither condition. Empty clusters are reseeded with the highest-cost points.
    """
    weight = F.col("events_num")
    means = [
        (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis) for axis in LOCATION
    ]
    squared_shift = (F.col("event_lon") - F.col("centre_lon")) ** 2 + (
        F.col("event_lat") - F.col("centre_lat")
    ) ** 2
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_regions(points, centroids).withColumn(
            "cost", weight * F.col("distance")
        )
        totals = assigned.groupBy("centre_lon", "centre_lat").agg(
            *means, F.sum(weight).alias("weight"), F.sum("cost").alias("cost")
        )
        non_empty_clusters = totals.withColumn(
            "gain", F.col("weight") * squared_shift
        ).collect()
        gain = sum(row.gain for row in non_empty_clusters)
        cost = sum(row.cost for row in non_empty_clusters)
        if (
            len(non_empty_clusters) == num_regions
            and gain <= _CONVERGENCE_TOLERANCE * cost
        ):
            return centroids
        reseed_points = assigned.orderBy(F.desc("cost"), *LOCATION).take(
            num_regions - len(non_empty_clusters)
        )
        centroids = [
            (row.event_lon, row.event_lat) for row in non_empty_clusters + reseed_points
        ]
    raise RuntimeError(f"the regions did not settle within {_MAX_ITERATIONS} steps")


def _assign_regions(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each point's nearest ``region``, its centroid and the squared ``distance`` to that centroid."""
    candidates = (
        f"struct(pow(event_lon - {lon!r}D, 2) + pow(event_lat - {lat!r}D, 2) AS distance,"
        f" {region} AS region, {lon!r}D AS centre_lon, {lat!r}D AS centre_lat)"
        for region, (lon, lat) in enumerate(centroids)
    )
    return points.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(candidates)}))))"
    )
