"""Queries that fit a model to the archive. Predictive queries hold out the last four weeks by default."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from guestlist.models import declines, recommendations, regions, turnout
from guestlist.sources import datasets

CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)
FORECAST_SPAN = timedelta(weeks=4)


def venue_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster US venue locations into twelve activity regions, weighted by message count."""
    return regions.cluster_venues(datasets.archive(spark, data_dir))


def decline_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the decline probability of each RSVP at or after the cutoff, training on earlier responses."""
    return declines.predict_declines(datasets.archive(spark, data_dir), cutoff)


def event_turnout_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast final sign-ups three days ahead for events in the four weeks starting at the cutoff."""
    return turnout.forecast_turnout(
        datasets.archive(spark, data_dir), cutoff, cutoff + FORECAST_SPAN
    )


def group_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five new groups per member, based on member-group interactions before the cutoff."""
    return recommendations.recommend_groups(datasets.archive(spark, data_dir), cutoff)
