"""Queries that read, validate and rewrite the archives."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.jobs import archive_upkeep, star_schema
from guestlist.operators import archive_quality, state
from guestlist.sources import datasets, text_archive
from guestlist.storage.workspace import Workspace


def archive_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the text archive's directories as a table with 23 string columns and read it."""
    workspace = Workspace.scratch(spark)
    return text_archive.register_archive(
        workspace, datasets.unpack_archive(workspace, data_dir)
    )


def rsvp_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table from the archive, keeping the last non-null value of each column per RSVP."""
    return archive_upkeep.rebuild_keyed_table(
        Workspace.scratch(spark), datasets.archive(spark, data_dir)
    )


def archive_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the RSVPs that differ between the text archive and the keyed store."""
    return state.find_store_mismatches(
        datasets.archive_lines(spark, data_dir), datasets.store(spark, data_dir)
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, well-formed, long, short and duplicate lines in each archive file."""
    return archive_quality.audit_files(datasets.archive_lines(spark, data_dir))


def archive_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records split by embedded newlines and quarantine those that remain malformed."""
    return archive_upkeep.repair_lines(
        Workspace.scratch(spark), datasets.archive_lines(spark, data_dir)
    )


def archive_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new text archive without the duplicates caused by restarts and redeliveries."""
    workspace = Workspace.scratch(spark)
    lines = datasets.archive_lines(spark, data_dir)
    return archive_upkeep.deduplicate_archive(
        workspace, lines, workspace.path("archive")
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both archives into one typed table organized by event day; return daily totals."""
    records = datasets.archive(spark, data_dir)
    lines = datasets.archive_lines(spark, data_dir)
    return archive_upkeep.compute_daily_totals(
        archive_upkeep.compact(Workspace.scratch(spark), lines, records)
    )


def archive_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign fields shifted by embedded tabs and report which values contained the tabs."""
    records = datasets.archive(spark, data_dir)
    lines = datasets.archive_lines(spark, data_dir)
    return archive_upkeep.realign_lines(Workspace.scratch(spark), lines, records)


def archive_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing batch directories in the text archive to identify the time ranges that need a replay."""
    return archive_quality.find_batch_gaps(datasets.archive_lines(spark, data_dir))


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble, realign and deduplicate the text archive into a clean copy; return each line's outcome."""
    workspace = Workspace.scratch(spark)
    records = datasets.archive(spark, data_dir)
    lines = datasets.archive_lines(spark, data_dir)
    return archive_upkeep.restore(workspace, lines, workspace.path("archive"), records)


def archive_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lossless star schema with venue, event, member and group dimensions; return the fact table."""
    return star_schema.build_star_schema(
        Workspace.scratch(spark), datasets.archive(spark, data_dir)
    )
