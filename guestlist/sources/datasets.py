"""Readers for the four input tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.schema import FLAT_SCHEMA, LINE_SCHEMA, STORE_SCHEMA
from guestlist.sources.text_archive import DEFAULT_FOLDER, export_lines
from guestlist.sources.topic import stream_file_messages, read_messages
from guestlist.storage.workspace import Workspace


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages: ``seq``, ``arrived_at`` and the JSON ``payload``."""
    return read_messages(spark, f"{data_dir}/rsvp_messages.parquet")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages as a stream."""
    return stream_file_messages(spark, f"{data_dir}/rsvp_messages.parquet")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the columnar archive: ``seq`` and the flat record. Rows with the same ``seq`` are duplicates."""
    return spark.read.schema(f"seq bigint, {FLAT_SCHEMA}").parquet(
        f"{data_dir}/rsvp_archive.parquet"
    )


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text archive as a table of ``line_seq``, ``file_path`` and ``line``."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/archive_lines.parquet")


def unpack_archive(workspace: Workspace, data_dir: str) -> str:
    """Unpack the text archive into directories of text files in the workspace and return the root path."""
    root = workspace.path(DEFAULT_FOLDER)
    export_lines(archive_lines(workspace.spark, data_dir), root)
    return root


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed store export: ``rowkey`` and one struct of string cells per column family."""
    return spark.read.schema(STORE_SCHEMA).parquet(f"{data_dir}/rsvp_store.parquet")
