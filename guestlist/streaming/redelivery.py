"""Deduplicates redelivered messages in the stream while preserving updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.times import MINUTE_MS
from guestlist.functions.values import digest
from guestlist.operators.decode import decode, filter_valid
from guestlist.operators.sequences import deduplicate_messages
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import DeliveryTable, LookbackTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob


class RedeliveryFilter(DeliveryJob):
    """Appends valid messages to ``unique_messages`` unless the same payload arrived in the preceding ``horizon_ms``.

    Each duplicate extends the deduplication window, so ``dropDuplicatesWithinWatermark`` cannot be used.
    """

    def __init__(self, workspace: Workspace, horizon_ms: int = 10 * MINUTE_MS):
        super().__init__(workspace, "redelivery_filter")
        self._horizon_ms = horizon_ms
        self._recent = LookbackTable(
            workspace,
            "recent_payloads",
            "seq bigint, arrived_at timestamp, digest binary",
        )
        self._passed = DeliveryTable(
            workspace,
            "unique_messages",
            "seq bigint, arrived_at timestamp, id string, mtime string, response string, guests int",
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        columns = ("id", "mtime", "response", "guests")
        payload_hash = digest(F.col("payload")).alias("digest")
        return filter_valid(decode(messages, columns)).select(
            "seq", "arrived_at", *columns, payload_hash
        )

    def write(self, delivery: Delivery) -> None:
        lookback_df = self._recent.since(
            delivery.earliest - self._horizon_ms, before=delivery.number
        )
        deduplicated_df = deduplicate_messages(
            delivery.rows.unionByName(lookback_df, allowMissingColumns=True),
            self._horizon_ms,
        )
        # Exclude lookback rows, which have a null id and were already processed in earlier deliveries.
        self._passed.append(
            deduplicated_df.where(F.col("id").isNotNull()), delivery.number
        )
        self._recent.append(delivery.rows, delivery.number, delivery.latest)

    def result(self) -> DataFrame:
        return self._passed.read()
