"""Jobs that populate ``daily_hot_topic``: full refresh, incremental refresh and backfill from raw messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.words import STOP_WORDS
from guestlist.operators.keywords import daily_hot_topics, daily_tallies, hot_topics
from guestlist.sources.text_archive import (
    folder_batch_ms,
    list_files,
    read_lines,
    register_archive,
    split_lines,
)
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery, DeliveryLog
from guestlist.storage.tables import DeliveryTable, open_table, replace_table
from guestlist.storage.workspace import Workspace
from guestlist.streaming.ingest import FanOutJob
from guestlist.streaming.outputs import Quarantine, RecordArchive

HOT_TOPIC_TABLE = "daily_hot_topic"

_METRIC_COLUMNS = ("hot_topic", "occ_num", "messages")
_SCHEMA = "event_date string, hot_topic string, occ_num bigint, messages bigint"


def load_hot_topics(workspace: Workspace) -> DataFrame:
    """Return the hot topics table, registering it if absent."""
    return open_table(workspace, HOT_TOPIC_TABLE, f"rowkey string, {_SCHEMA}")


def replace_hot_topics(
    workspace: Workspace, top_keywords: DataFrame, table_name: str = HOT_TOPIC_TABLE
) -> DataFrame:
    """Overwrite the entire table so that no stale dates remain, then read it back and return it.

    ``rowkey`` is the event date, or the string "null" for messages without an event.
    """
    rowkey = F.coalesce("event_date", F.lit("null")).alias("rowkey")
    return replace_table(
        workspace,
        table_name,
        top_keywords.select(rowkey, "event_date", *_METRIC_COLUMNS),
    )


def refresh_from_text(
    workspace: Workspace,
    archive_root: str,
    table_name: str = HOT_TOPIC_TABLE,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Run the daily full refresh: compute hot topics from the entire text archive and overwrite the result table."""
    records = register_archive(workspace, archive_root)
    return replace_hot_topics(
        workspace, daily_hot_topics(records, stop_words), table_name
    )


def backfill(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """Archive or quarantine unprocessed messages, then rebuild the hot topics from that archive.

    The backfill has its own delivery log and tables, so it can share a workspace with the ingest job.
    """
    archive = RecordArchive(workspace)
    FanOutJob(
        workspace,
        [archive, Quarantine(workspace, "backfill_quarantine")],
        name="backfill",
    ).load(messages)
    return replace_hot_topics(workspace, daily_hot_topics(archive.read()))


class IncrementalRefresh:
    """Updates the hot topics from new archive files without rescanning older records.

    New data can change a date's top keyword, so counts are stored for all keywords, and each refresh re-ranks
    only the affected dates. ``records`` is an optional archive used to seed a new workspace. Archive files are
    immutable, so each is identified by its path and counted once, regardless of when it arrives.
    """

    def __init__(
        self,
        workspace: Workspace,
        records: DataFrame | None = None,
        stop_words: Sequence[str] = STOP_WORDS,
    ):
        self._workspace = workspace
        self._stop_words = stop_words
        self._receipts = DeliveryLog(
            workspace,
            "hot_topic_refresh",
            "file_path string",
            clock="coalesce(batch_ms, 0)",
        )
        self._versions = DeliveryTable(
            workspace, "hot_topic_versions", f"{_SCHEMA}, refresh bigint"
        )
        self._tallies = KeyedTable(
            workspace,
            "keyword_tallies",
            "event_date string, keyword string, occ_num bigint, messages bigint",
            {"occ_num": "sum(occ_num)", "messages": "sum(messages)"},
            lookup_by="event_date",
        )
        if records is not None and self._receipts.last_delivery() == 0:
            self._tallies.seed(daily_tallies(records, stop_words))
            self._store(self._tallies.read(before=1), 0)

    def take(self, archive_root: str) -> None:
        """Ingest the unprocessed files under ``archive_root``. No other files are opened."""
        archive_files = list_files(self._workspace.spark, archive_root)
        timestamped_files = archive_files.withColumn(
            "batch_ms", folder_batch_ms(F.col("file_path"))
        )
        self._receipts.deliver(timestamped_files, partial(self._refresh, archive_root))

    def changes(self) -> DataFrame:
        """Compare the table with its state before the last refresh, marking each date 'added', 'changed' or 'same'."""
        previous = self._latest(before=self._receipts.last_delivery()).select(
            F.col("event_date").alias("date"),
            F.col("hot_topic").alias("previous_hot_topic"),
            F.col("occ_num").alias("previous_occ_num"),
        )
        is_unchanged = (F.col("hot_topic") == F.col("previous_hot_topic")) & (
            F.col("occ_num") == F.col("previous_occ_num")
        )
        status = (
            F.when(F.col("previous_occ_num").isNull(), "added")
            .when(is_unchanged, "same")
            .otherwise("changed")
        )
        current = load_hot_topics(self._workspace)
        joined = current.join(
            previous, F.col("event_date").eqNullSafe(F.col("date")), "left"
        )
        return joined.select(
            "event_date",
            "hot_topic",
            "occ_num",
            "previous_hot_topic",
            "previous_occ_num",
            status.alias("status"),
        )

    def _refresh(self, archive_root: str, delivery: Delivery) -> None:
        # Collecting the new paths is fine: Spark needs the file list on the driver to plan the scan anyway.
        lines = read_lines(
            self._workspace.spark,
            archive_root,
            [row.file_path for row in delivery.rows.collect()],
        )
        self._tallies.upsert(
            daily_tallies(split_lines(lines), self._stop_words), delivery.number
        )
        affected_dates = self._tallies.written(delivery.number)
        self._store(
            self._tallies.lookup(affected_dates, before=delivery.number + 1),
            delivery.number,
        )

    def _store(self, keyword_counts: DataFrame, refresh_id: int) -> None:
        """Append each date's top keyword to the version history and merge it into the hot topics table."""
        self._versions.append(
            hot_topics(keyword_counts, ["event_date"]).withColumn(
                "refresh", F.lit(refresh_id)
            ),
            refresh_id,
        )
        replace_hot_topics(self._workspace, self._latest(before=refresh_id + 1))

    def _latest(self, before: int) -> DataFrame:
        latest_metrics = (
            F.max_by(name, "refresh").alias(name) for name in _METRIC_COLUMNS
        )
        return (
            self._versions.read(before=before)
            .groupBy("event_date")
            .agg(*latest_metrics)
        )
