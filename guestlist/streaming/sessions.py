"""Sessionizes each member's messages by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import cached
from guestlist.functions.times import MINUTE_MS
from guestlist.functions.values import null_if_empty, is_non_empty
from guestlist.operators.combine import union_all
from guestlist.operators.decode import flatten_messages
from guestlist.operators.sequences import merge_sessions
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import DeliveryTable, RetractableTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import ALLOWED_LATENESS_MS, DeliveryJob

_SESSION_KEY_COLUMNS = ("mem_id", "session_start", "session_end")
_COUNT_COLUMNS = ("messages", "yes_messages")
_SCHEMA = "mem_id string, session_start timestamp, session_end timestamp, messages bigint, yes_messages bigint"


class MemberSessions(DeliveryJob):
    """Writes finalized sessions to ``member_sessions`` and keeps open sessions as state for the next delivery.

    State has one row per session and event, so counting distinct events needs no in-memory set. A late message
    causes any of the member's finalized sessions that it could extend or merge to be retracted and recomputed.
    """

    def __init__(
        self,
        workspace: Workspace,
        gap_ms: int = 5 * MINUTE_MS,
        settle_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(workspace, "member_sessions")
        self._gap_ms = gap_ms
        self._settle_ms = settle_ms
        self._open = DeliveryTable(
            workspace,
            "open_sessions",
            f"{_SCHEMA}, event_id string",
            keeps_history=False,
        )
        self._settled = RetractableTable(
            workspace, "session_visits", f"{_SCHEMA}, event_id string"
        )
        self._sessions = RetractableTable(
            workspace, "member_sessions", f"{_SCHEMA}, event_count bigint"
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return flatten_messages(messages, ["mem_id", "response", "event_id"]).where(
            is_non_empty("mem_id")
        )

    def write(self, delivery: Delivery) -> None:
        incoming_df = delivery.rows.select(
            "mem_id",
            F.col("arrived_at").alias("session_start"),
            F.col("arrived_at").alias("session_end"),
            F.lit(1).alias("messages"),
            (F.col("response") == "yes").cast("int").alias("yes_messages"),
            null_if_empty("event_id").alias("event_id"),
        )
        number = delivery.number
        reopened_df = self._reopened(delivery)
        state_dfs = [
            self._open.read_deliveries([number - 1]),
            *([reopened_df] if reopened_df else []),
        ]
        sessionized_df = merge_sessions(
            union_all([incoming_df, *state_dfs]), self._gap_ms
        )
        events_df = sessionized_df.groupBy(*_SESSION_KEY_COLUMNS, "event_id").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        latest_ms = max(delivery.latest, self._settled.clock_ms(before=number))
        is_open = (
            F.unix_millis("session_end") >= latest_ms - self._settle_ms - self._gap_ms
        )
        with cached(events_df):
            self._sessions.revise(
                reopened_df and _totals(reopened_df),
                _totals(events_df.where(~is_open)),
                number,
                latest_ms,
            )
            self._settled.revise(
                reopened_df, events_df.where(~is_open), number, latest_ms
            )
            self._open.append(events_df.where(is_open), number)

    def result(self) -> DataFrame:
        last = self.receipts.last_delivery()
        return self._sessions.read(before=last + 1).unionByName(
            _totals(self._open.read_deliveries([last]))
        )

    def _reopened(self, delivery: Delivery) -> DataFrame | None:
        """Return per-event rows of finalized sessions the delivery could affect, or None if it has no late data."""
        if (
            delivery.earliest
            >= self._settled.clock_ms(before=delivery.number) - self._settle_ms
        ):
            return None
        cutoff_ms = delivery.earliest - self._gap_ms
        recent_df = self._settled.read(delivery.number, cutoff_ms).where(
            F.unix_millis("session_end") >= cutoff_ms
        )
        return recent_df.join(
            delivery.rows.select("mem_id").distinct(), "mem_id", "left_semi"
        )


def _totals(events_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return events_df.groupBy(*_SESSION_KEY_COLUMNS).agg(
        *sum_exprs, F.count("event_id").alias("event_count")
    )
