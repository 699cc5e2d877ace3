"""Base classes that handle startup, checkpointing and recovery for streaming jobs.

Jobs consume the stream in arrival order, so for any given RSVP, later micro-batches have higher ``seq`` values.
``arrived_at`` may be arbitrarily out of order. Results do not depend on micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from guestlist.functions.times import BATCH_INTERVAL_MS, MINUTE_MS
from guestlist.session import (
    SMALL_PARTITION_SETTINGS,
    overridden,
    shuffle_partition_count,
)
from guestlist.storage.receipts import Delivery, DeliveryLog
from guestlist.storage.workspace import Workspace

# How long to wait after a minute, batch or session ends before writing it. Later messages are still counted by
# revising the output, so this setting only trades output latency against the number of revisions.
ALLOWED_LATENESS_MS = MINUTE_MS


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in a workspace."""

    interval_ms = BATCH_INTERVAL_MS

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.name = name
        self.checkpoint = workspace.path(f"_checkpoints/{name}")

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, selecting only the required columns."""

    @abstractmethod
    def take(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its tables."""

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start the streaming query from the last checkpoint, triggering one micro-batch per interval."""
        return self._start(messages, processingTime=f"{self.interval_ms} milliseconds")

    def catch_up(self, messages: DataFrame) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self._start(messages, availableNow=True).awaitTermination()
        return self

    def load(self, messages: DataFrame) -> Self:
        """Process a static DataFrame of messages as the next micro-batch."""
        self.take(self.prepare(messages))
        return self

    def _start(self, messages: DataFrame, **trigger: str | bool) -> StreamingQuery:
        spark = messages.sparkSession
        writer = (
            self.prepare(messages)
            .writeStream.foreachBatch(lambda df, _: self.take(df))
            .trigger(**trigger)
        )
        # The query runs in a cloned session, which retains these settings.
        with overridden(
            spark,
            SMALL_PARTITION_SETTINGS
            | {"spark.sql.shuffle.partitions": str(shuffle_partition_count(spark))},
        ):
            return writer.start(checkpointLocation=self.checkpoint)


class DeliveryJob(StreamJob):
    """A job with table-backed state that processes each message exactly once, even if its checkpoint is lost.

    Prepared rows must include ``seq`` and ``arrived_at``.
    """

    receipt_schema = "seq bigint"

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace, name)
        self.receipts = DeliveryLog(
            workspace, name, self.receipt_schema, clock="unix_millis(arrived_at)"
        )

    @abstractmethod
    def write(self, delivery: Delivery) -> None:
        """Write outputs under the delivery's number, reading state only from earlier deliveries."""

    def take(self, batch_df: DataFrame) -> None:
        self.receipts.deliver(batch_df, self.write)
