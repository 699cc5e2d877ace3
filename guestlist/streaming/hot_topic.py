"""Tracks the hot topic (top keyword) for each event date as messages arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.functions.times import BATCH_INTERVAL_MS, batch_id, event_date
from guestlist.operators.decode import flatten_messages
from guestlist.operators.keywords import (
    keyword_counts,
    top_keyword,
    weighted_topic_lists,
)
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import LookbackTable, RetractableTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import ALLOWED_LATENESS_MS, DeliveryJob


class LiveHotTopic(DeliveryJob):
    """Logs each batch that changes an event date's top keyword to ``hot_topic_changes``.

    A batch is only logged once it closes, after the allowed lateness, because its top keyword may change until then.
    For open batches, `result` computes the changes from the messages received so far. A late message for a closed
    batch revises the log from that batch on.
    """

    def __init__(
        self,
        workspace: Workspace,
        interval_ms: int = BATCH_INTERVAL_MS,
        settle_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(workspace, "live_hot_topic")
        self.interval_ms = interval_ms
        self._settle_ms = settle_ms
        schema = "event_date string, keyword string, occ_num bigint"
        self._counts = LookbackTable(
            workspace, "recent_keyword_counts", f"batch_id bigint, {schema}"
        )
        self._totals = KeyedTable(
            workspace,
            "keyword_totals",
            schema,
            {"occ_num": "sum(occ_num)"},
            "event_date",
        )
        self._log = RetractableTable(
            workspace,
            "hot_topic_changes",
            "event_date string, batch_id bigint, hot_topic string, occ_num bigint, previous_hot_topic string",
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = flatten_messages(messages, ["event_time", "group_topics"])
        return records.select("seq", "arrived_at", event_date(), "group_topics")

    def write(self, delivery: Delivery) -> None:
        number, batch = delivery.number, F.col("batch_id")
        topic_lists = weighted_topic_lists(
            delivery.rows, [batch_id(self.interval_ms), "event_date"]
        )
        self._counts.append(
            keyword_counts(topic_lists, ["batch_id", "event_date"]),
            number,
            delivery.latest,
        )
        old_watermark = self._first_open_batch(number)
        watermark = self._first_open_batch(number + 1)
        start = min(old_watermark, delivery.earliest // self.interval_ms)
        old_counts = self._counts_from(start, before=number)
        counts = self._counts_from(start, before=number + 1)
        baseline = self._opening(counts, old_counts, before=number)
        old_df = (
            find_hot_topic_changes(baseline, old_counts.where(batch < old_watermark))
            if start < old_watermark
            else None
        )
        self._log.revise(
            old_df,
            find_hot_topic_changes(baseline, counts.where(batch < watermark)),
            number,
            delivery.latest,
        )
        grouped_deltas = self._counts.table.read_deliveries([number]).groupBy(
            "event_date", "keyword"
        )
        self._totals.upsert(
            grouped_deltas.agg(F.sum("occ_num").alias("occ_num")), number
        )

    def result(self) -> DataFrame:
        next_delivery = self.receipts.last_delivery() + 1
        pending_counts = self._counts_from(
            self._first_open_batch(next_delivery), before=next_delivery
        )
        baseline = self._opening(pending_counts, pending_counts, before=next_delivery)
        return self._log.read(before=next_delivery).unionByName(
            find_hot_topic_changes(baseline, pending_counts)
        )

    def _first_open_batch(self, before: int) -> int:
        return (
            self._counts.open_from_ms(before, self.interval_ms, self._settle_ms)
            // self.interval_ms
        )

    def _counts_from(self, first_batch: int, before: int) -> DataFrame:
        return self._counts.since(first_batch * self.interval_ms, before).where(
            F.col("batch_id") >= first_batch
        )

    def _opening(
        self, dates: DataFrame, recent_counts: DataFrame, before: int
    ) -> DataFrame:
        """Return baseline counts for ``dates``: the totals before a delivery, minus the included ``recent_counts``."""
        negated_counts = recent_counts.select(
            "event_date", "keyword", (-F.col("occ_num")).alias("occ_num")
        )
        totals = (
            self._totals.lookup(dates, before)
            .unionByName(negated_counts)
            .groupBy("event_date", "keyword")
        )
        return totals.agg(F.sum("occ_num").alias("occ_num")).where("occ_num > 0")


def find_hot_topic_changes(baseline: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return the batches that first set or change a date's top keyword, given baseline and per-batch counts.

    Running counts never decrease, so the top keyword after a batch has the highest count reached in that batch or any
    earlier one. Keywords absent from a batch need no row for it. Baseline rows have a null ``batch_id`` and sort first.
    """
    counts = batch_counts.unionByName(baseline, allowMissingColumns=True)
    running_count = F.sum("occ_num").over(
        Window.partitionBy("event_date", "keyword").orderBy("batch_id")
    )
    by_batch = counts.withColumn("running", running_count).groupBy(
        "event_date", "batch_id"
    )
    date_window = Window.partitionBy("event_date").orderBy("batch_id")
    leaders = by_batch.agg(top_keyword("running").alias("best")).withColumn(
        "leader", F.min("best").over(date_window)
    )
    hot_topics = leaders.select(
        "event_date",
        "batch_id",
        F.col("leader.keyword").alias("hot_topic"),
        (-F.col("leader.deficit")).alias("occ_num"),
        F.lag("leader.keyword").over(date_window).alias("previous_hot_topic"),
    )
    return hot_topics.where(
        F.col("batch_id").isNotNull()
        & ~F.col("hot_topic").eqNullSafe(F.col("previous_hot_topic"))
    )
