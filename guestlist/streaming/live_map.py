"""Streaming jobs for the live map: recent activity per location and surge alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.functions.times import MINUTE_MS, arrival_minute, parse_iso_timestamp
from guestlist.operators.decode import flatten_messages
from guestlist.operators.locations import (
    DEFAULT_COUNTRY,
    LOCATION,
    MAP_COLUMNS,
    location_counts,
    filter_mappable_records,
    filter_venue_records,
)
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import LookbackTable, RetractableTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import ALLOWED_LATENESS_MS, DeliveryJob

_COUNT_SCHEMA = "event_lon double, event_lat double, events_num bigint"

_BASELINE_MINUTES = 10
_SURGE_FACTOR = 3
_MIN_SURGE_MESSAGES = 3


class SlidingSpread(DeliveryJob):
    """Maintains per-location message counts over five-minute sliding event-time windows in ``sliding_spread``.

    Messages whose arrival time differs from ``mtime`` by more than ``max_lag_ms`` are dropped. Each delivery
    increments the stored counts, so there is no watermark and no other message is dropped as late.
    """

    def __init__(
        self,
        workspace: Workspace,
        country: str = DEFAULT_COUNTRY,
        max_lag_ms: int = 10 * MINUTE_MS,
    ):
        super().__init__(workspace, "sliding_spread")
        self._country = country
        self._max_lag_ms = max_lag_ms
        schema = f"window_start timestamp, {_COUNT_SCHEMA}"
        self._counts = KeyedTable(
            workspace, "sliding_spread", schema, {"events_num": "sum(events_num)"}
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        venue_df = filter_venue_records(
            flatten_messages(messages, [*MAP_COLUMNS, "mtime"]), self._country
        )
        parsed_df = venue_df.select(
            "seq",
            "arrived_at",
            *LOCATION,
            parse_iso_timestamp("mtime").alias("answered_at"),
        )
        lag_micros = F.unix_micros("arrived_at") - F.unix_micros("answered_at")
        return parsed_df.where(F.abs(lag_micros) <= 1000 * self._max_lag_ms)

    def write(self, delivery: Delivery) -> None:
        counts = location_counts(
            delivery.rows, F.window("answered_at", "5 minutes", "1 minute")
        )
        self._counts.upsert(
            counts.withColumn("window_start", F.col("window.start")), delivery.number
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class LocationSurges(DeliveryJob):
    """Writes an alert to ``location_surges`` when a location's per-minute count spikes above its baseline.

    An alert is written once its minute is finalized; until then, `result` computes it from the current counts.
    A late message for a finalized minute inserts, updates or retracts only the affected alerts.
    """

    def __init__(
        self,
        workspace: Workspace,
        country: str = DEFAULT_COUNTRY,
        settle_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(workspace, "location_surges")
        self._country = country
        self._settle_ms = settle_ms
        schema = f"minute_start timestamp, {_COUNT_SCHEMA}"
        self._counts = LookbackTable(workspace, "recent_location_counts", schema)
        self._alerts = RetractableTable(
            workspace, "location_surges", f"{schema}, prior_num bigint"
        ).register()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_mappable_records(
            flatten_messages(messages, MAP_COLUMNS), self._country
        ).select("seq", "arrived_at", *LOCATION)

    def write(self, delivery: Delivery) -> None:
        number = delivery.number
        minute_ms = F.unix_millis("minute_start")
        self._counts.append(
            location_counts(delivery.rows, arrival_minute()), number, delivery.latest
        )
        old_cutoff = self._open_from_ms(number)
        new_cutoff = self._open_from_ms(number + 1)
        start = min(old_cutoff, delivery.earliest // MINUTE_MS * MINUTE_MS)
        old_df = (
            self._alerts_from(start, before=number).where(minute_ms < old_cutoff)
            if start < old_cutoff
            else None
        )
        new_df = self._alerts_from(start, before=number + 1).where(
            minute_ms < new_cutoff
        )
        self._alerts.revise(old_df, new_df, number, delivery.latest)

    def result(self) -> DataFrame:
        next_delivery = self.receipts.last_delivery() + 1
        pending_df = self._alerts_from(
            self._open_from_ms(next_delivery), before=next_delivery
        )
        return self._alerts.read(before=next_delivery).unionByName(pending_df)

    def _open_from_ms(self, before: int) -> int:
        return self._counts.open_from_ms(before, MINUTE_MS, self._settle_ms)

    def _alerts_from(self, start_ms: int, before: int) -> DataFrame:
        counts = self._counts.since(start_ms - _BASELINE_MINUTES * MINUTE_MS, before)
        return surges(counts).where(F.unix_millis("minute_start") >= start_ms)


def surges(counts: DataFrame) -> DataFrame:
    """Sum partial counts per minute and location, and return the minutes that spike above the trailing average."""
    minute_counts = counts.groupBy("minute_start", *LOCATION).agg(
        F.sum("events_num").alias("events_num")
    )
    location_window = Window.partitionBy(*LOCATION).orderBy(
        F.unix_millis("minute_start")
    )
    baseline_sum = F.sum("events_num").over(
        location_window.rangeBetween(-_BASELINE_MINUTES * MINUTE_MS, -1)
    )
    count = F.col("events_num")
    return minute_counts.withColumn(
        "prior_num", F.coalesce(baseline_sum, F.lit(0))
    ).where(
        (count >= _MIN_SURGE_MESSAGES)
        & (_BASELINE_MINUTES * count > _SURGE_FACTOR * F.col("prior_num"))
    )
