"""Ingestion jobs that decode each message once and write it to multiple outputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import run_concurrently
from guestlist.functions.times import BATCH_INTERVAL_MS, batch_id
from guestlist.functions.values import floor_div
from guestlist.operators.combine import union_all
from guestlist.operators.decode import decode
from guestlist.operators.locations import DEFAULT_COUNTRY
from guestlist.operators.state import single_partition_position
from guestlist.storage.receipts import Delivery
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob
from guestlist.streaming.outputs import (
    KeyedRsvps,
    LocationCounts,
    Output,
    Quarantine,
    TextArchive,
)

_LEDGER_COUNT_COLUMNS = (
    "messages",
    "rejected",
    "archived",
    "new_ids",
    "locations",
    "located",
)


class FanOutJob(DeliveryJob):
    """Writes decoded messages to a configurable set of outputs.

    A job processes each message only once, so a different set of outputs requires a different ``name``.

    Batch IDs are derived from arrival time, regardless of which micro-batch reads the message. Processing a
    backlog or replaying the stream therefore produces the same batches as a live run.
    """

    receipt_schema = "seq bigint, batch_id bigint"

    def __init__(
        self,
        workspace: Workspace,
        outputs: Sequence[Output],
        interval_ms: int = BATCH_INTERVAL_MS,
        name: str = "ingest",
    ):
        if interval_ms <= 0:
            raise ValueError("the batch interval must be positive")
        super().__init__(workspace, name)
        self.outputs = tuple(outputs)
        self.interval_ms = interval_ms

    def prepare(self, messages: DataFrame) -> DataFrame:
        required_columns = dict.fromkeys(
            column for output in self.outputs for column in output.columns
        )
        batch_id_col = batch_id(self.interval_ms)
        if "position" not in messages.columns:
            messages = messages.withColumn(
                "position", single_partition_position(F.col("seq"))
            )
        rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
        decoded_df = decode(messages, required_columns).withColumns(
            {
                "batch_id": batch_id_col,
                "batch_ms": batch_id_col * self.interval_ms,
                "payload": rejected_payload,
            }
        )
        return decoded_df.select(
            "seq", "arrived_at", "batch_id", "reject_reason", *required_columns
        )

    def take(self, batch_df: DataFrame) -> None:
        # The previous run may have stopped after committing a delivery but before publishing it.
        self._publish()
        super().take(batch_df)
        self._publish()

    def write(self, delivery: Delivery) -> None:
        write_tasks = (
            partial(output.write, delivery.rows, delivery.number)
            for output in self.outputs
        )
        run_concurrently(delivery.rows.sparkSession, *write_tasks)

    def result(self) -> DataFrame:
        """Return the number of ``messages`` ingested per batch."""
        return (
            self.receipts.read().groupBy("batch_id").agg(F.count("*").alias("messages"))
        )

    def _publish(self) -> None:
        delivery = self.receipts.last_delivery()
        for output in self.outputs:
            output.publish(delivery)


class IngestJob(FanOutJob):
    """Writes the keyed table, location counts, text archive, quarantine and any extra outputs in ``more``."""

    def __init__(
        self,
        workspace: Workspace,
        store: DataFrame | None = None,
        archive_root: str | None = None,
        country: str = DEFAULT_COUNTRY,
        interval_ms: int = BATCH_INTERVAL_MS,
        more: Sequence[Output] = (),
    ):
        self.rsvps = KeyedRsvps(workspace, store)
        self.locations = LocationCounts(workspace, country)
        self.archive = TextArchive(workspace, archive_root)
        self.quarantine = Quarantine(workspace)
        super().__init__(
            workspace,
            [self.rsvps, self.locations, self.archive, self.quarantine, *more],
            interval_ms,
        )

    def result(self) -> DataFrame:
        """Return per-batch counts for reconciling ingested messages with each output."""
        one = F.lit(1)
        archive_batch_id = floor_div(F.col("batch_ms"), self.interval_ms).alias(
            "batch_id"
        )
        ledger_df = union_all(
            [
                self.receipts.read().select("batch_id", one.alias("messages")),
                self.quarantine.read().select("batch_id", one.alias("rejected")),
                self.archive.read().select(archive_batch_id, one.alias("archived")),
                self.rsvps.insertions().select("batch_id", one.alias("new_ids")),
                self.locations.read().select(
                    "batch_id", one.alias("locations"), F.expr("events_num AS located")
                ),
            ]
        )
        sum_exprs = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in _LEDGER_COUNT_COLUMNS
        )
        return ledger_df.groupBy("batch_id").agg(*sum_exprs)
