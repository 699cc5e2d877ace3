"""Queries that run one stateful streaming job over the stored topic and return its final tables."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.sources import datasets
from guestlist.storage.workspace import Workspace
from guestlist.streaming.cancellations import QuickCancellations
from guestlist.streaming.headcount import EventHeadcounts
from guestlist.streaming.health import LagMonitor
from guestlist.streaming.hot_topic import LiveHotTopic
from guestlist.streaming.job import StreamJob
from guestlist.streaming.live_map import LocationSurges, SlidingSpread
from guestlist.streaming.newcomers import GroupNewcomers
from guestlist.streaming.redelivery import RedeliveryFilter
from guestlist.streaming.sessions import MemberSessions


def stream_hot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each event date's top keyword across batches."""
    return _run(LiveHotTopic(Workspace.scratch(spark)), data_dir)


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid messages, dropping those whose exact payload arrived in the previous ten minutes."""
    return _run(RedeliveryFilter(Workspace.scratch(spark)), data_dir)


def stream_sliding_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate US activity per location in five-minute sliding windows over the response timestamp."""
    return _run(SlidingSpread(Workspace.scratch(spark)), data_dir)


def stream_location_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each minute in which a location's message count spikes relative to the previous ten."""
    return _run(LocationSurges(Workspace.scratch(spark)), data_dir)


def stream_event_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's expected headcount before and after consuming the topic, retracting superseded responses."""
    return _run(
        EventHeadcounts(Workspace.scratch(spark), datasets.store(spark, data_dir)),
        data_dir,
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect declines that follow an acceptance of the same RSVP within ten minutes."""
    return _run(QuickCancellations(Workspace.scratch(spark)), data_dir)


def stream_member_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each member's responses with a five-minute inactivity gap and report the events per session."""
    return _run(MemberSessions(Workspace.scratch(spark)), data_dir)


def stream_group_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect members who RSVP to a group for the first time, using the archive as history."""
    return _run(
        GroupNewcomers(Workspace.scratch(spark), datasets.archive(spark, data_dir)),
        data_dir,
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed health per minute: invalid messages, lag, and stale updates that overwrite newer ones."""
    return _run(LagMonitor(Workspace.scratch(spark)), data_dir)


def _run(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        datasets.read_message_stream(job.workspace.spark, data_dir)
    ).result()
