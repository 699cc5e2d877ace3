"""Serving layer for SQL users and dashboards. It uses views, which copy no data and are never stale."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from guestlist.jobs.hot_topics import HOT_TOPIC_TABLE, load_hot_topics
from guestlist.storage import files
from guestlist.storage.workspace import Workspace
from guestlist.streaming.outputs import LocationCounts

SPREADING_VIEW = "events_spreading_rsvps"
HOT_TOPIC_VIEW = "daily_hot_topic_keyword"

_PUBLISHED = "_published"


def publish(workspace: Workspace) -> None:
    """Register both views and create the workspace marker that `open_published` checks for."""
    register_event_spreading(workspace)
    register_hot_topics(workspace)
    files.make_folder(workspace.spark, workspace.path(_PUBLISHED))


def open_published(
    spark: SparkSession, root: str, database: str | None = None
) -> Workspace:
    """Open a published workspace by path and re-register both views in any catalog, without computing any data."""
    if not files.exists(spark, f"{root}/{_PUBLISHED}"):
        raise FileNotFoundError(f"nothing has been published at {root}")
    workspace = Workspace.open(spark, root, database or f"served_{uuid.uuid4().hex}")
    register_event_spreading(workspace)
    register_hot_topics(workspace)
    return workspace


def register_event_spreading(workspace: Workspace) -> DataFrame:
    """Register the view over the location counts if absent, and return its rows."""
    query = f"""
        SELECT rowkey, event_lon, event_lat, sum(events_num) AS events_num
        FROM {LocationCounts(workspace).table.name}
        GROUP BY rowkey, event_lon, event_lat
    """
    workspace.register_view(SPREADING_VIEW, query)
    return workspace.read(SPREADING_VIEW)


def register_hot_topics(workspace: Workspace) -> DataFrame:
    """Register the view over the daily hot topics if absent, and return its rows.

    The misspelled ``occurance`` column is kept for compatibility with existing dashboards.
    """
    load_hot_topics(workspace)
    query = f"""
        SELECT rowkey, event_date, hot_topic AS hot_topic_keyword, occ_num AS occurance
        FROM {workspace.full_name(HOT_TOPIC_TABLE)}
    """
    workspace.register_view(HOT_TOPIC_VIEW, query)
    return workspace.read(HOT_TOPIC_VIEW)
