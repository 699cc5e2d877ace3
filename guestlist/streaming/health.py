"""Tracks data quality and lag metrics for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.times import (
    BATCH_INTERVAL_MS,
    arrival_minute,
    parse_iso_timestamp_ms,
)
from guestlist.operators.decode import decode
from guestlist.operators.sequences import find_stale_responses
from guestlist.operators.state import MIN_ORDER_VALUE
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob

_COUNT_COLUMNS = ("messages", "rejected", "untimed", "early", "late", "stale")


class LagMonitor(DeliveryJob):
    """Maintains ``feed_health``: counts of invalid, early, late and stale messages per arrival minute.

    A stale message overwrites a newer response for the same RSVP, so the job tracks each RSVP's latest response time.
    """

    def __init__(self, workspace: Workspace, late_after_ms: int = BATCH_INTERVAL_MS):
        super().__init__(workspace, "lag_monitor")
        self._late_after_ms = late_after_ms
        self._newest = KeyedTable(
            workspace,
            "newest_answers",
            "id string, answered_ms bigint",
            {"answered_ms": "max(answered_ms)"},
            "id",
        )
        merge_exprs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS} | {
            "max_lag_ms": "max(max_lag_ms)"
        }
        schema = ", ".join(
            ["minute_start timestamp", *(f"{name} bigint" for name in merge_exprs)]
        )
        self._minutes = KeyedTable(
            workspace, "feed_health", schema, merge_exprs
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_valid = F.col("reject_reason").isNull()
        answered_ms = F.when(is_valid, parse_iso_timestamp_ms("mtime")).alias(
            "answered_ms"
        )
        decoded = decode(messages, ["id", "mtime"])
        return decoded.select(
            "seq", "arrived_at", "id", is_valid.alias("is_valid"), answered_ms
        )

    def write(self, delivery: Delivery) -> None:
        lag_ms = F.unix_millis("arrived_at") - F.col("answered_ms")
        metrics = delivery.rows.groupBy(arrival_minute()).agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
            F.count_if(F.col("is_valid") & lag_ms.isNull()).alias("untimed"),
            F.count_if(lag_ms < 0).alias("early"),
            F.count_if(lag_ms > self._late_after_ms).alias("late"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
        timestamped_df = delivery.rows.where(F.col("answered_ms").isNotNull())
        latest_responses = self._newest.lookup(timestamped_df, before=delivery.number)
        stale_responses = find_stale_responses(
            timestamped_df, latest_responses.withColumn("seq", F.lit(MIN_ORDER_VALUE))
        )
        stale_counts = stale_responses.groupBy(arrival_minute()).agg(
            F.count("*").alias("stale")
        )
        self._minutes.upsert(
            metrics.unionByName(stale_counts, allowMissingColumns=True), delivery.number
        )
        self._newest.upsert(timestamped_df, delivery.number)

    def result(self) -> DataFrame:
        return self._minutes.read()
