"""Fault injection: simulate ingest job failures on real messages so the outputs can be inspected after recovery."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.functions.values import floor_div
from guestlist.sources.text_archive import one_line
from guestlist.sources.topic import stream_file_messages
from guestlist.storage.workspace import Workspace
from guestlist.streaming.ingest import FanOutJob, IngestJob
from guestlist.streaming.outputs import Output, RecordArchive


class FailingOutput(Output):
    """An output that simulates an outage by raising on write, which stops the job."""

    was_reached = False

    def write(self, decoded: DataFrame, delivery: int) -> None:
        self.was_reached = True
        raise ConnectionError(f"planned outage in delivery {delivery}")


def simulate_restart(
    workspace: Workspace,
    messages: DataFrame,
    quantiles: tuple[float, float] = (0.3, 0.6),
) -> IngestJob:
    """Fail the job after writing the messages between two quantiles to only some outputs, then restart it."""
    before, during, after = _split_at_quantiles(messages, quantiles)
    job = IngestJob(workspace, more=[RecordArchive(workspace)]).catch_up(
        _publish_messages(workspace, before)
    )
    failing_output = FailingOutput()
    try:
        FanOutJob(workspace, [job.rsvps, job.locations, failing_output]).catch_up(
            _publish_messages(workspace, during)
        )
    except StreamingQueryException:
        if not failing_output.was_reached:
            raise
    topic = _publish_messages(workspace, after)
    return (
        IngestJob(workspace, more=[RecordArchive(workspace)])
        .catch_up(topic)
        .catch_up(topic)
    )


def simulate_replay(
    workspace: Workspace, messages: DataFrame, quantile: float = 0.5
) -> IngestJob:
    """Process the messages up to ``quantile``, then replay the full input with a new checkpoint."""
    before, after = _split_at_quantiles(messages, [quantile])
    job = IngestJob(workspace).catch_up(_publish_messages(workspace, before))
    job.checkpoint = workspace.path("_checkpoints/ingest_replayed")
    return job.catch_up(_publish_messages(workspace, after))


def summarize_archived_responses(job: IngestJob) -> DataFrame:
    """Return the archive line count and keyed table response for each batch and RSVP after `simulate_restart`.

    IDs that differ only in tabs, line breaks and spaces collide in the text archive. The record archive is used to
    subtract the lines belonging to the other IDs, so missing or duplicate lines are still detected.
    """
    batch_id = floor_div(F.col("batch_ms"), job.interval_ms).alias("batch_id")
    written_id = F.substring_index("line", "\t", 1).alias("id")
    lines = job.archive.read().select(
        batch_id, written_id, F.lit(1).alias("lines"), F.lit(0).alias("records")
    )
    records = (
        RecordArchive(job.workspace)
        .read()
        .selectExpr("batch_id", "id", "0 AS lines", "1 AS records")
    )
    sums = (F.sum(name).alias(name) for name in ("lines", "records"))
    counts = lines.unionByName(records).groupBy("batch_id", "id").agg(*sums)
    written_id_window = Window.partitionBy("batch_id", "written_id")
    counts = counts.withColumn("written_id", one_line(F.col("id"))).withColumns(
        {
            "all_lines": F.sum("lines").over(written_id_window),
            "all_records": F.sum("records").over(written_id_window),
        }
    )
    # Lines with no matching record are reported with a null ID.
    archived = counts.where("records > 0 OR all_records = 0").selectExpr(
        "batch_id",
        "if(records > 0, id, NULL) AS id",
        "all_lines - (all_records - records) AS archived",
    )
    responses = archived.join(job.rsvps.read(), "id", "left").fillna(0)
    return responses.selectExpr(
        "batch_id", "id", "archived", "response AS current_response"
    )


def _split_at_quantiles(
    messages: DataFrame, quantiles: Sequence[float]
) -> list[DataFrame]:
    """Split the messages at the given quantiles of ``seq`` and return the splits in arrival order."""
    bounds = messages.agg(F.percentile_approx("seq", list(quantiles))).first()[0] or [
        0
    ] * len(quantiles)
    splits = []
    for bound in bounds:
        splits.append(messages.where(F.col("seq") <= bound))
        messages = messages.where(F.col("seq") > bound)
    return [*splits, messages]


def _publish_messages(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """Append messages to the simulated topic and return the whole topic as a stream."""
    topic_path = workspace.path("_topic")
    messages.write.mode("append").parquet(topic_path)
    return stream_file_messages(workspace.spark, topic_path)
