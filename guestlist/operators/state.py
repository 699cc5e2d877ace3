"""Compute the current state of each RSVP and reconcile it with the keyed store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.schema import POSITION_TYPE, VALUE_COLUMNS
from guestlist.sources.cells import flatten_store, to_store
from guestlist.sources.text_archive import TABS_PER_LINE, split_lines, tab_count

# Sentinel ``seq`` that sorts pre-existing rows before all messages.
MIN_ORDER_VALUE = -(2**63)

_RECONCILED_COLUMNS = ("mtime", "response", "guests")


def last_non_null_sql(column: str, order_by: str = "seq") -> str:
    """Build the SQL aggregate used by all upserts: the column's last non-null value, ordered by ``order_by``."""
    return f"max_by({column}, if({column} IS NULL, NULL, {order_by}))"


def single_partition_position(seq: Column) -> Column:
    """Build a message ``position`` for an unpartitioned topic. It sorts before any from a partitioned topic."""
    return F.struct(F.lit(MIN_ORDER_VALUE), F.lit(0), seq).cast(POSITION_TYPE)


def current_state(
    records: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return the last non-null value of each column per ``id``, with the maximum seq as ``last_seq``.

    Records are ordered by arrival, not ``mtime``. A message without a venue preserves the venue name
    but resets the coordinates, because those are never null.
    """
    latest_values = (
        F.expr(last_non_null_sql(column)).alias(column) for column in columns
    )
    return records.groupBy("id").agg(*latest_values, F.max("seq").alias("last_seq"))


def rebuild_state(records: DataFrame) -> DataFrame:
    """Return the full `current_state`, with the number of distinct ``messages`` per RSVP."""
    message_counts = records.groupBy("id").agg(
        F.count_distinct("seq").alias("messages")
    )
    return current_state(records).join(message_counts, "id")


def upsert_into_store(store: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert flat records and return the result in the store's schema. Cells without an update are unchanged."""
    updates = records.select(
        "id", *(F.col(name).cast("string") for name in VALUE_COLUMNS), "seq"
    )
    return to_store(
        current_state(
            flatten_store(store)
            .withColumn("seq", F.lit(MIN_ORDER_VALUE))
            .unionByName(updates)
        )
    )


def build_change_feed(store: DataFrame, records: DataFrame) -> DataFrame:
    """Return the net changes from upserting flat records into the store, comparing values as strings."""
    incoming = current_state(records).alias("new")
    stored = flatten_store(store).withColumn("is_stored", F.lit(True)).alias("old")
    changed_columns = (
        F.expr(
            f"if(new.{name} IS NULL OR CAST(new.{name} AS string) <=> old.{name}, NULL, '{name}')"
        )
        for name in VALUE_COLUMNS
    )
    changes = incoming.join(stored, "id", "left").select(
        "id",
        F.when(F.col("is_stored"), "update").otherwise("insert").alias("change_type"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("old.response").alias("old_response"),
        F.col("new.response").alias("new_response"),
        "last_seq",
    )
    return changes.where(F.col("changed_columns") != "")


def find_store_mismatches(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Find RSVPs whose latest well-formed archive line differs from the store, or that exist on only one side."""
    parsed = split_lines(lines.where(tab_count(F.col("line")) == TABS_PER_LINE))
    latest_lines = parsed.groupBy("id").agg(
        F.max_by(F.struct(*_RECONCILED_COLUMNS), "line_seq").alias("archive")
    )
    stored = flatten_store(store).select(
        "id", F.struct(*_RECONCILED_COLUMNS).alias("store")
    )
    status = (
        F.when(F.col("store").isNull(), "archive_only")
        .when(F.col("archive").isNull(), "store_only")
        .when(F.col("archive") != F.col("store"), "differs")
    )
    values = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("archive", "store")
        for name in _RECONCILED_COLUMNS
    )
    compared = latest_lines.join(stored, "id", "full").select(
        "id", status.alias("status"), *values
    )
    return compared.where(F.col("id").isNotNull() & F.col("status").isNotNull())
