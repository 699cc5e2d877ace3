"""Batch queries over the raw messages."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.operators import decode, drift, state
from guestlist.sources import cells, datasets
from guestlist.storage.workspace import Workspace
from guestlist.streaming.ingest import FanOutJob
from guestlist.streaming.outputs import Quarantine


def rsvp_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a reject reason so that they cannot fail a job."""
    workspace = Workspace.scratch(spark)
    quarantine = Quarantine(workspace)
    FanOutJob(workspace, [quarantine]).load(datasets.messages(spark, data_dir))
    return quarantine.read().select("seq", "reject_reason", "payload")


def rsvp_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid messages into 23-column records."""
    return decode.flatten_messages(datasets.messages(spark, data_dir)).drop(
        "arrived_at"
    )


def rsvp_decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed, nested records, with topics as arrays and missing fields as nulls."""
    return decode.decode_nested(datasets.messages(spark, data_dir))


def rsvp_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid messages to sparse string cells in five column families, for loading into a keyed store."""
    return cells.to_cells(decode.flatten_messages(datasets.messages(spark, data_dir)))


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and column-level updates that the topic's messages make to the keyed store."""
    return state.build_change_feed(
        datasets.store(spark, data_dir),
        decode.flatten_messages(datasets.messages(spark, data_dir)),
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in messages, and flag those that the decoder ignores."""
    return drift.profile_fields(datasets.messages(spark, data_dir))


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the keyed store; return column-family rows for bulk loading or bootstrapping a job."""
    return state.upsert_into_store(
        datasets.store(spark, data_dir),
        decode.flatten_messages(datasets.messages(spark, data_dir)),
    )
