"""Queries on RSVP responses, events, members and groups."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.jobs import audience
from guestlist.jobs.directory import GroupDirectory
from guestlist.operators import attendance, groups, history, sketches
from guestlist.sources import datasets
from guestlist.storage.workspace import Workspace


def rsvp_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RSVP's response history with validity intervals. The keyed table overwrites this history."""
    return history.version_history(datasets.archive(spark, data_dir))


def response_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response transitions between consecutive messages, and how often stale updates overwrite newer ones."""
    return history.response_transitions(datasets.archive(spark, data_dir))


def event_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event start time changes, which split an event's messages across dates in the daily counts."""
    return history.event_reschedules(datasets.archive(spark, data_dir))


def event_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current responses and expected attendance for each event."""
    return attendance.event_attendance(datasets.archive(spark, data_dir))


def event_signup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's cumulative sign-ups over the days before it starts."""
    return attendance.compute_signup_curve(datasets.archive(spark, data_dir))


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly member cohorts and the number of members still responding in later weeks."""
    return attendance.compute_retention_cohorts(datasets.archive(spark, data_dir))


def group_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group with its latest attributes and totals, loaded from the archive and then the topic."""
    directory = GroupDirectory(
        Workspace.scratch(spark), datasets.archive(spark, data_dir)
    )
    return directory.load(datasets.messages(spark, data_dir)).result()


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of groups linked by shared regular members."""
    return groups.find_group_communities(datasets.archive(spark, data_dir))


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per country by event day, by week and overall, using stored daily sketches."""
    daily_sketches = audience.store_member_sketches(
        Workspace.scratch(spark), datasets.archive(spark, data_dir)
    )
    return sketches.estimate_distinct_members(daily_sketches)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from RSVP to event start, per country and response."""
    return sketches.lead_time_quantiles(datasets.archive(spark, data_dir))


def group_topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when groups add or remove topics, which shifts keyword counts without any change in member activity."""
    return history.topic_changes(datasets.archive(spark, data_dir))


def member_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with a current "yes" RSVP to events less than two hours apart, which inflates one headcount."""
    return attendance.find_double_bookings(datasets.archive(spark, data_dir))
