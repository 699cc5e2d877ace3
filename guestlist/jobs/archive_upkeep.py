"""Archive maintenance jobs. None of them modifies the source archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import cached
from guestlist.functions.times import parse_utc_date
from guestlist.operators import archive_quality
from guestlist.operators.state import rebuild_state
from guestlist.schema import FLAT_COLUMNS
from guestlist.sources.text_archive import export_files
from guestlist.storage.tables import replace_table
from guestlist.storage.workspace import Workspace


def rebuild_keyed_table(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Overwrite ``rebuilt_rsvps`` with the current state of every archived RSVP, and return the table."""
    return replace_table(workspace, "rebuilt_rsvps", rebuild_state(records))


def audit(workspace: Workspace, lines: DataFrame) -> None:
    """Overwrite ``archive_audit`` with each file's malformed lines, and ``archive_gaps`` with the missing batches."""
    replace_table(workspace, "archive_audit", archive_quality.audit_files(lines))
    replace_table(workspace, "archive_gaps", archive_quality.find_batch_gaps(lines))


def repair_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Write reassembled records to ``repaired_lines`` and other fragments to ``unrepaired_lines``; return the union."""
    with cached(archive_quality.reassemble_fragments(lines)) as fragment_groups:
        repaired = replace_table(
            workspace, "repaired_lines", fragment_groups.where("repaired")
        )
        unrepaired = replace_table(
            workspace, "unrepaired_lines", fragment_groups.where("NOT repaired")
        )
    return repaired.unionByName(unrepaired)


def realign_lines(
    workspace: Workspace, lines: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Realign lines whose fields were shifted by embedded tabs, then overwrite and return ``realigned_lines``.

    Historical flat ``records`` are used only as reference data for group names and topics.
    """
    return replace_table(
        workspace, "realigned_lines", archive_quality.realigned_lines(lines, records)
    )


def deduplicate_archive(
    workspace: Workspace, lines: DataFrame, output_root: str
) -> DataFrame:
    """Write each line's first occurrence to a text archive at ``output_root``, preserving file layout and line order.

    Returns the ``deduplicated_lines`` table, which records the source of each retained line. Two split records may
    have an identical fragment, so repair the archive first, or use `restore` to do both.
    """
    deduplicated = replace_table(
        workspace, "deduplicated_lines", archive_quality.deduplicate_lines(lines)
    )
    export_files(deduplicated, output_root)
    return deduplicated


def restore(
    workspace: Workspace,
    lines: DataFrame,
    output_root: str,
    records: DataFrame | None = None,
) -> DataFrame:
    """Write all recoverable records, deduplicated, to a text archive at ``output_root``.

    File layout and line order are preserved. Overwrites ``quarantined_lines`` with the unrecoverable lines, and
    overwrites and returns ``restoration_ledger``, which records the outcome of every line.
    """
    ledger = replace_table(
        workspace,
        "restoration_ledger",
        archive_quality.restoration_ledger(lines, records),
    )
    quarantined = lines.join(
        ledger.where("fate = 'quarantined'"), "line_seq", "left_semi"
    )
    replace_table(workspace, "quarantined_lines", quarantined)
    export_files(
        ledger.where("fate = 'kept'").withColumnRenamed("record", "line"), output_root
    )
    return ledger


def compact(
    workspace: Workspace, lines: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``compacted_rsvps`` with the valid lines and any historical records, and return the table.

    Invalid lines overwrite ``unsound_lines``. The compacted table is partitioned by event day. Rebalancing writes
    a low-volume day as a single file and distributes a high-volume day across many tasks.
    """
    replace_table(workspace, "unsound_lines", archive_quality.unsound_lines(lines))
    rsvps = archive_quality.parse_valid_records(lines).withColumn(
        "from_text", F.lit(True)
    )
    if records is not None:
        rsvps = rsvps.unionByName(
            records.select(*FLAT_COLUMNS, F.lit(False).alias("from_text"))
        )
    rebalanced = rsvps.withColumn("event_day", parse_utc_date("event_time")).hint(
        "rebalance", "event_day"
    )
    return replace_table(
        workspace, "compacted_rsvps", rebalanced, partition_by=["event_day"]
    )


def compute_daily_totals(compacted: DataFrame) -> DataFrame:
    """Count records, distinct RSVPs, text archive records and guests per event day in the compacted table."""
    return compacted.groupBy("event_day").agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("rsvps"),
        F.count_if("from_text").alias("from_text"),
        F.sum("guests").alias("guests"),
    )
