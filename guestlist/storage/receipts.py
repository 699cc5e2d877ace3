"""Exactly-once writes to multiple tables without a transaction.

A *delivery* is a set of rows that a job has not processed yet. The job writes each output under the delivery
number, then commits by recording the rows' ``seq`` values as a *receipt*. After a crash the number is reused,
so the retry replaces the incomplete attempt. On replay, the receipts filter out rows that were already
processed. Neither guarantee depends on input batch boundaries or on Spark's checkpoint.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from guestlist.execution import cached
from guestlist.storage.tables import DeliveryTable
from guestlist.storage.workspace import Workspace

# Target partition size, in rows or in bytes of string data, whichever yields more partitions. Small deliveries
# are coalesced to avoid writing many small files.
_PARTITION_ROWS = 20_000
_PARTITION_BYTES = 16 << 20


@dataclass(frozen=True)
class Delivery:
    """A non-empty set of new rows, cached while the job writes. Deliveries are numbered from 1.

    ``earliest`` and ``latest`` are the min and max clock values: for messages, arrival times in epoch milliseconds.
    """

    number: int
    rows: DataFrame
    earliest: int
    latest: int


class _DeliveryStats(NamedTuple):
    """The target partition count (0 for empty input) and the min and max of the clock and the key column.

    ``lowest`` and ``highest`` are None unless the key column is an integer.
    """

    partitions: int
    earliest: int
    latest: int
    lowest: int | None = None
    highest: int | None = None


class DeliveryLog:
    """Commit log of the rows that a job has processed. Supports only one writer process at a time.

    The first column of ``schema`` is the unique key. ``clock`` is an integer SQL expression that is stable across
    replays and roughly increases with the input. Each receipt is labelled with its clock range and is only read when
    incoming rows overlap that range. For integer keys the labels also include the maximum key, so the receipt is
    skipped when all incoming keys exceed it, regardless of their clock values.
    """

    def __init__(
        self,
        workspace: Workspace,
        job: str,
        schema: str = "seq bigint",
        clock: str = "seq",
    ):
        self._table = DeliveryTable(workspace, f"{job}_receipts", schema)
        self._identity = self._table.schema.names[0]
        self._clock = clock

    def read(self) -> DataFrame:
        """Return one row for each input row processed so far."""
        return self._table.read()

    def last_delivery(self) -> int:
        """Return the latest committed delivery number, or 0 if there is none."""
        return max(self._table.deliveries, default=0)

    def deliver(self, df: DataFrame, write_fn: Callable[[Delivery], None]) -> None:
        """Pass the unprocessed rows of ``df``, if any, to ``write_fn``, then commit their receipt."""
        with ExitStack() as stack:
            stats = self._measure(stack.enter_context(cached(df)))
            if stats.partitions and (overlapping := self._overlapping(stats)):
                processed_keys = self._table.read_deliveries(overlapping).select(
                    self._identity
                )
                df = df.join(processed_keys, self._identity, "left_anti")
                stats = self._measure(stack.enter_context(cached(df)))
            if not stats.partitions:
                return
            coalesced_df = df.coalesce(stats.partitions)
            delivery = Delivery(
                self.last_delivery() + 1, coalesced_df, stats.earliest, stats.latest
            )
            write_fn(delivery)
            key_labels = {} if stats.highest is None else {"highest": stats.highest}
            self._table.append(
                coalesced_df,
                delivery.number,
                earliest=stats.earliest,
                latest=stats.latest,
                **key_labels,
            )

    def _measure(self, df: DataFrame) -> _DeliveryStats:
        sizes = (
            F.coalesce(F.sum(F.octet_length(name)), F.lit(0))
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        partitions = F.ceil(
            F.greatest(
                F.count("*") / _PARTITION_ROWS, sum(sizes, F.lit(0)) / _PARTITION_BYTES
            )
        )
        clock = F.expr(self._clock)
        bounds = [F.min(clock), F.max(clock)]
        if isinstance(df.schema[self._identity].dataType, IntegralType):
            bounds += [F.min(self._identity), F.max(self._identity)]
        return _DeliveryStats(*df.select(partitions, *bounds).first())

    def _overlapping(self, stats: _DeliveryStats) -> list[int]:
        """Return the numbers of the deliveries that may already contain some of the incoming rows."""

        def overlaps(labels: dict[str, int]) -> bool:
            if (
                stats.lowest is not None
                and "highest" in labels
                and labels["highest"] < stats.lowest
            ):
                return False
            return (
                labels["earliest"] <= stats.latest
                and stats.earliest <= labels["latest"]
            )

        return [
            number
            for number, receipt in self._table.deliveries.items()
            if overlaps(receipt.labels)
        ]
