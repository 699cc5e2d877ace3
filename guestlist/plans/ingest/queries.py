"""Queries that run the ingest job over the stored topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlist.functions.values import floor_div
from guestlist.jobs import hot_topics, serving
from guestlist.operators.combine import union_all
from guestlist.operators.locations import location_totals
from guestlist.sources import datasets
from guestlist.storage.workspace import Workspace
from guestlist.streaming import drills
from guestlist.streaming.ingest import FanOutJob, IngestJob
from guestlist.streaming.outputs import KeyedRsvps, LocationCounts, TextArchive


def rsvp_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the keyed table, location counts, archive and quarantine; return the ledger."""
    job = IngestJob(Workspace.scratch(spark), datasets.store(spark, data_dir))
    return job.catch_up(datasets.read_message_stream(spark, data_dir)).result()


def stream_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the topic's messages to the stored RSVPs as column-level upserts; return one row per RSVP."""
    workspace = Workspace.scratch(spark)
    rsvps = KeyedRsvps(workspace, datasets.store(spark, data_dir))
    FanOutJob(workspace, [rsvps]).catch_up(
        datasets.read_message_stream(spark, data_dir)
    )
    return rsvps.read()


def stream_event_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages for US groups per ten-second batch and venue location."""
    workspace = Workspace.scratch(spark)
    counts = LocationCounts(workspace)
    FanOutJob(workspace, [counts]).catch_up(
        datasets.read_message_stream(spark, data_dir)
    )
    return counts.read()


def stream_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's valid messages as text, one directory per batch; return the archived lines."""
    workspace = Workspace.scratch(spark)
    archive = TextArchive(workspace)
    job = FanOutJob(workspace, [archive]).catch_up(
        datasets.read_message_stream(spark, data_dir)
    )
    return archive.read().select(
        floor_div(F.col("batch_ms"), job.interval_ms).alias("batch_id"), "line"
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest job between two writes and resume it; return each RSVP's archive lines per batch."""
    job = drills.simulate_restart(
        Workspace.scratch(spark), datasets.messages(spark, data_dir)
    )
    return drills.summarize_archived_responses(job)


def stream_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic after checkpoint loss; return per-location totals, which must not double-count messages."""
    job = drills.simulate_replay(
        Workspace.scratch(spark), datasets.messages(spark, data_dir)
    )
    return location_totals(job.locations.read())


def serve_event_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's location counts and read them through the view ``events_spreading_rsvps``."""
    workspace = Workspace.scratch(spark)
    FanOutJob(workspace, [LocationCounts(workspace)]).load(
        datasets.messages(spark, data_dir)
    )
    return serving.register_event_spreading(workspace)


def ingest_analyse_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, the daily job and publishing in sequence, sharing only files; return the published views' rows."""
    workspace = Workspace.scratch(spark)
    archive_root = datasets.unpack_archive(workspace, data_dir)
    IngestJob(workspace, archive_root=archive_root).catch_up(
        datasets.read_message_stream(spark, data_dir)
    )
    # Use a separate database for each step to simulate the empty catalog of a new process.
    hot_topics.refresh_from_text(
        Workspace.open(spark, workspace.root, f"{workspace.database}_daily"),
        archive_root,
    )
    serving.publish(
        Workspace.open(spark, workspace.root, f"{workspace.database}_serve")
    )
    reader = serving.open_published(spark, workspace.root)
    views = serving.SPREADING_VIEW, serving.HOT_TOPIC_VIEW
    return union_all(
        reader.read(view).select(F.lit(view).alias("served_table"), "*")
        for view in views
    )
