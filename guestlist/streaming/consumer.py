"""Runs any streaming job against a partitioned topic, where offsets are only ordered within a partition."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import cached, repartition_across_cores
from guestlist.operators.timeline import Timeline, max_before, sum_before
from guestlist.session import rows_per_task
from guestlist.storage.tables import DeliveryTable
from guestlist.streaming.job import DeliveryJob, StreamJob

DEFAULT_GROUP = "guestlist"

_RECORD_KEY_COLUMNS = ["topic_partition", "topic_offset"]
_PROGRESS_SCHEMA = "consumer_group string, topic_partition int, last_offset bigint, clock bigint, messages bigint"


class Consumer(StreamJob):
    """Reads records as a consumer ``group`` and passes each to ``job`` exactly once, as a message.

    A record's *clock* is the running maximum of ``arrived_at`` within its partition, and its ``position`` is (clock,
    partition, offset). This ordering follows arrival time, preserves per-partition order, and is independent of
    partition lag. The keyed table orders by ``position``. Other jobs order by ``seq``, a sequence number that
    continues across micro-batches and follows ``position`` within each.

    A new group starts at the earliest offsets, but skips those that another group has passed to the same job.
    """

    def __init__(self, job: DeliveryJob, group: str = DEFAULT_GROUP):
        super().__init__(job.workspace, f"{job.name}.{quote(group, safe='')}")
        self.interval_ms = job.interval_ms
        self._job = job
        self._group = group
        self._progress = DeliveryTable(
            job.workspace, f"{job.name}_progress", _PROGRESS_SCHEMA, keeps_history=False
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*_RECORD_KEY_COLUMNS, "arrived_at", "payload")

    def take(self, batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        # Small enough to collect: one row per consumer group and topic partition.
        old_progress = self.progress().toArrow()
        progress = spark.createDataFrame(old_progress).coalesce(1)
        committed = progress.groupBy("topic_partition").agg(
            *(F.max(c).alias(c) for c in ("last_offset", "clock"))
        )
        records = batch_df.join(F.broadcast(committed), "topic_partition", "left")
        new_df = repartition_across_cores(
            records.where("last_offset IS NULL OR topic_offset > last_offset"),
            *_RECORD_KEY_COLUMNS,
        )
        with cached(new_df.dropDuplicates(_RECORD_KEY_COLUMNS)) as new_df:
            times = new_df.select(
                *_RECORD_KEY_COLUMNS,
                F.greatest("clock", F.unix_micros("arrived_at")).alias("clock"),
            )
            new_progress = self._advanced(progress, times).toArrow()
            # Write progress under the job's next delivery number so it only takes effect once that delivery commits.
            self._progress.append(
                spark.createDataFrame(new_progress).coalesce(1),
                self._job.receipts.last_delivery() + 1,
            )
            n_processed, n_total = (
                sum(table["messages"].to_pylist())
                for table in (old_progress, new_progress)
            )
            position = F.struct("clock", *_RECORD_KEY_COLUMNS).alias("position")
            with _assign_clock_and_seq(
                times, first_seq=n_processed, n_rows=n_total - n_processed
            ) as ordering_df:
                messages = new_df.drop("clock").join(ordering_df, _RECORD_KEY_COLUMNS)
                self._job.load(
                    messages.select("seq", "arrived_at", "payload", position)
                )

    def result(self) -> DataFrame:
        return self._job.result()

    def progress(self) -> DataFrame:
        """Return the committed ``last_offset`` and ``messages`` count for each ``consumer_group`` and partition."""
        return self._progress.read_deliveries([self._job.receipts.last_delivery()])

    def _advanced(self, progress: DataFrame, times: DataFrame) -> DataFrame:
        combined_df = progress.union(
            times.select(F.lit(self._group), *_RECORD_KEY_COLUMNS, "clock", F.lit(1))
        )
        agg_exprs = F.max("last_offset"), F.max("clock"), F.sum("messages")
        return (
            combined_df.groupBy("consumer_group", "topic_partition")
            .agg(*agg_exprs)
            .toDF(*progress.columns)
        )


@contextmanager
def _assign_clock_and_seq(
    times: DataFrame, first_seq: int, n_rows: int
) -> Iterator[DataFrame]:
    """Yield the final ``clock`` and ``seq`` for ``n_rows`` new records.

    The input ``clock`` does not yet account for the other new records in the same partition.
    """
    scanned = Timeline.of(times, *_RECORD_KEY_COLUMNS, n_rows=n_rows).scan(
        times, earlier=max_before(F.col("clock"))
    )
    clocks = scanned.select(
        *_RECORD_KEY_COLUMNS, F.greatest("clock", "earlier").alias("clock")
    )
    # Cache only if the rows must be split across tasks, since assigning seq then reads the clocks more than once.
    with (
        cached(clocks) if n_rows > rows_per_task(times.sparkSession) else nullcontext()
    ):
        topic_clocks = clocks.withColumn("topic", F.lit(0))
        timeline = Timeline.of(
            topic_clocks, "topic", "clock", *_RECORD_KEY_COLUMNS, n_rows=n_rows
        )
        numbered = timeline.scan(topic_clocks, before=sum_before(F.lit(1)))
        yield numbered.select(
            *_RECORD_KEY_COLUMNS, "clock", (F.col("before") + first_seq).alias("seq")
        )
