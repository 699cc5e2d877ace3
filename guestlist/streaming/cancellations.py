"""Detects RSVPs that are cancelled shortly after a 'yes' response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.times import MINUTE_MS
from guestlist.operators.decode import flatten_messages
from guestlist.operators.sequences import quick_cancellations
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import DeliveryTable, LookbackTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob


class QuickCancellations(DeliveryJob):
    """Matches each 'no' to its RSVP's latest prior 'yes' within the horizon and appends to ``quick_cancellations``.

    A stream-stream join would pair every 'no' with every such 'yes'; this job makes a single pass over both instead.
    """

    def __init__(self, workspace: Workspace, horizon_ms: int = 10 * MINUTE_MS):
        super().__init__(workspace, "quick_cancellations")
        self._horizon_ms = horizon_ms
        self._accepted = LookbackTable(
            workspace,
            "recent_acceptances",
            "seq bigint, arrived_at timestamp, id string, response string",
        )
        self._matches = DeliveryTable(
            workspace,
            "quick_cancellations",
            "no_seq bigint, yes_seq bigint, id string, event_id string, gap_ms bigint",
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return flatten_messages(messages, ["id", "response", "event_id"]).where(
            F.col("response").isin("yes", "no")
        )

    def write(self, delivery: Delivery) -> None:
        recent_acceptances = self._accepted.since(
            delivery.earliest - self._horizon_ms, before=delivery.number
        )
        responses = delivery.rows.unionByName(
            recent_acceptances, allowMissingColumns=True
        )
        self._matches.append(
            quick_cancellations(responses, self._horizon_ms), delivery.number
        )
        self._accepted.append(
            delivery.rows.where(F.col("response") == "yes"),
            delivery.number,
            delivery.latest,
        )

    def result(self) -> DataFrame:
        return self._matches.read()
