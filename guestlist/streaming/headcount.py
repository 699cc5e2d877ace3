"""Incrementally maintains the expected headcount for each event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.values import expected_attendees, is_non_empty
from guestlist.operators.combine import union_all
from guestlist.operators.decode import flatten_messages
from guestlist.operators.state import MIN_ORDER_VALUE, current_state, last_non_null_sql
from guestlist.sources.cells import store_to_records
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob

_RESPONSE_COLUMNS = ("event_id", "response", "guests")
_COUNT_COLUMNS = (
    "opening_rsvps",
    "opening_headcount",
    "rsvps",
    "headcount",
    "yes_rsvps",
)


class EventHeadcounts(DeliveryJob):
    """Maintains ``event_headcounts``, optionally seeded with the RSVPs in ``store``.

    For each RSVP updated in a micro-batch, the old state is subtracted from the event totals and the new one is added.
    """

    def __init__(self, workspace: Workspace, store: DataFrame | None = None):
        super().__init__(workspace, "event_headcounts")
        self._answers = KeyedTable(
            workspace,
            "standing_answers",
            "id string, event_id string, response string, guests int, seq bigint",
            {name: last_non_null_sql(name) for name in _RESPONSE_COLUMNS}
            | {"seq": "max(seq)"},
            lookup_by="id",
        )
        self._events = KeyedTable(
            workspace,
            "event_headcounts",
            ", ".join(
                ["event_id string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
            ),
            {name: f"sum({name})" for name in _COUNT_COLUMNS},
        ).register()
        if store is not None:
            seed_df = store_to_records(store)
            initial_counts = {
                "opening_rsvps": F.col("rsvps"),
                "opening_headcount": F.col("headcount"),
            }
            self._answers.seed(seed_df.withColumn("seq", F.lit(MIN_ORDER_VALUE)))
            self._events.seed(
                _event_deltas(seed_df.withColumn("sign", F.lit(1))).withColumns(
                    initial_counts
                )
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return flatten_messages(messages, ["id", *_RESPONSE_COLUMNS])

    def write(self, delivery: Delivery) -> None:
        old_state = self._answers.lookup(delivery.rows, before=delivery.number)
        new_state = current_state(
            old_state.unionByName(delivery.rows.drop("arrived_at")), _RESPONSE_COLUMNS
        )
        changes = union_all(
            [
                new_state.withColumn("sign", F.lit(1)),
                old_state.withColumn("sign", F.lit(-1)),
            ]
        )
        self._events.upsert(_event_deltas(changes), delivery.number)
        self._answers.upsert(delivery.rows, delivery.number)

    def result(self) -> DataFrame:
        events_with_rsvps = self._events.read().where(
            (F.col("opening_rsvps") > 0) | (F.col("rsvps") > 0)
        )
        return events_with_rsvps.select(
            "event_id", "opening_headcount", "headcount", "yes_rsvps"
        )


def _event_deltas(states: DataFrame) -> DataFrame:
    """Aggregate RSVP states into per-event count deltas, subtracting rows where ``sign`` is -1."""
    sign = F.col("sign")
    return (
        states.where(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            F.lit(0).alias("opening_rsvps"),
            F.lit(0).alias("opening_headcount"),
            F.sum(sign).alias("rsvps"),
            F.sum(sign * expected_attendees()).alias("headcount"),
            F.sum(F.when(F.col("response") == "yes", sign).otherwise(0)).alias(
                "yes_rsvps"
            ),
        )
    )
