"""Output sinks for the ingestion job. Each is created if it does not exist, and existing data is preserved."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.operators.decode import rejected, filter_valid
from guestlist.operators.locations import (
    DEFAULT_COUNTRY,
    LOCATION,
    MAP_COLUMNS,
    location_counts,
    filter_venue_records,
)
from guestlist.operators.state import (
    MIN_ORDER_VALUE,
    last_non_null_sql,
    single_partition_position,
)
from guestlist.schema import FIELDS, FLAT_COLUMNS, FLAT_SCHEMA, POSITION_TYPE, Field
from guestlist.sources import text_archive
from guestlist.sources.cells import store_to_records
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.tables import DeliveryTable
from guestlist.storage.workspace import Workspace


def _ordering_column(field: Field) -> str:
    """Return the name of the position column that orders updates to a field.

    An optional object's string fields are either all null or all non-null. Other fields are never null.
    """
    return (
        f"{field.json_parent}_position"
        if field.json_parent and field.type == "string"
        else "position"
    )


# Maps each optional object's position column to a string field that is non-null when the object is present.
_OBJECT_POSITIONS = {
    _ordering_column(field): field.name
    for field in FIELDS
    if _ordering_column(field) != "position"
}


class Output(ABC):
    """A sink for decoded messages. ``columns`` lists the input columns it requires."""

    columns: tuple[str, ...] = ()

    @abstractmethod
    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        """Write a delivery, overwriting any output from a previous attempt at the same delivery."""

    def publish(self, delivery: int) -> None:
        """Publish a committed delivery. Implementations must be idempotent."""


class Quarantine(Output):
    """Stores invalid messages with their rejection reason, raw payload, topic partition and offset."""

    columns = ("payload", "position")

    def __init__(self, workspace: Workspace, name: str = "rsvp_quarantine"):
        schema = "seq bigint, batch_id bigint, reject_reason string, payload string"
        self.table = DeliveryTable(
            workspace, name, f"{schema}, topic_partition int, topic_offset bigint"
        ).register()

    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        self.table.append(rejected(decoded_df).select("*", "position.*"), delivery)

    def read(self) -> DataFrame:
        """Return all quarantined messages."""
        return self.table.read()


class KeyedRsvps(Output):
    """Upserts into ``rsvps``, keeping each column's latest non-null value per RSVP ID, ordered by ``position``.

    A new table is seeded from ``store``, if provided, which must have one row per key. Each row holds the flat record,
    its ``messages`` count, the latest message's ``position``, and the ``first_seq`` and ``first_batch_id`` of the
    message that inserted it. The latest position is also tracked for each optional object, so a message from a lagging
    partition overwrites only older values.
    """

    columns = (*FLAT_COLUMNS, "position")

    def __init__(self, workspace: Workspace, store: DataFrame | None = None):
        position_columns = ["position", *_OBJECT_POSITIONS]
        merge_exprs = {
            field.name: last_non_null_sql(field.name, _ordering_column(field))
            for field in FIELDS[1:]
        }
        merge_exprs |= {name: f"max({name})" for name in position_columns} | {
            "messages": "sum(messages)",
            "first_seq": "min(first_seq)",
            "first_batch_id": "min_by(first_batch_id, first_seq)",
        }
        schema = [
            FLAT_SCHEMA,
            *(f"{name} {POSITION_TYPE}" for name in position_columns),
        ]
        schema.append("messages bigint, first_seq bigint, first_batch_id bigint")
        self.table = KeyedTable(
            workspace, "rsvps", ", ".join(schema), merge_exprs
        ).register()
        if store is not None:
            metadata = dict.fromkeys(
                position_columns, single_partition_position(F.lit(MIN_ORDER_VALUE))
            )
            metadata |= {
                "messages": F.lit(0),
                "first_seq": F.lit(MIN_ORDER_VALUE),
                "first_batch_id": F.lit(None),
            }
            self.table.seed(
                store_to_records(store).withColumns(metadata), is_merged=True
            )

    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        position_exprs = (
            f"if({field} IS NULL, NULL, position) AS {name}"
            for name, field in _OBJECT_POSITIONS.items()
        )
        metadata_exprs = (
            "1 AS messages",
            "seq AS first_seq",
            "batch_id AS first_batch_id",
        )
        self.table.upsert(
            filter_valid(decoded_df).selectExpr("*", *position_exprs, *metadata_exprs),
            delivery,
        )

    def read(self) -> DataFrame:
        """Return the current flat record for each RSVP."""
        return self.table.read().select(*FLAT_COLUMNS)

    def read_with_origin(self) -> DataFrame:
        """Return each RSVP's flat record with its latest message's partition and offset and its ``messages`` count."""
        return self.table.read().select(
            *FLAT_COLUMNS,
            "position.topic_partition",
            "position.topic_offset",
            "messages",
        )

    def insertions(self) -> DataFrame:
        """Return the ``id`` and ``batch_id`` of each RSVP inserted by a message, excluding seeded rows."""
        return (
            self.table.read()
            .select("id", F.col("first_batch_id").alias("batch_id"))
            .dropna()
        )


class LocationCounts(Output):
    """Counts messages for one country's groups by batch and venue location in ``realtime_event_spreading``."""

    columns = MAP_COLUMNS

    def __init__(self, workspace: Workspace, country: str = DEFAULT_COUNTRY):
        schema = "rowkey string, batch_id bigint, event_lon double, event_lat double, events_num bigint"
        self.table = DeliveryTable(
            workspace, "realtime_event_spreading", schema
        ).register()
        self._country = country

    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        counts = location_counts(
            filter_venue_records(filter_valid(decoded_df), self._country), "batch_id"
        )
        rowkey = F.concat_ws(
            ":", *(F.col(name).cast("string") for name in ("batch_id", *LOCATION))
        )
        self.table.append(counts.withColumn("rowkey", rowkey), delivery)

    def read(self) -> DataFrame:
        """Return one row per batch and location, summing partial counts for batches that span multiple deliveries."""
        return (
            self.table.read()
            .groupBy("batch_id", *LOCATION)
            .agg(F.sum("events_num").alias("events_num"))
        )


class TextArchive(Output):
    """Writes each valid message as a tab-separated line, with one ``rsvps-<batch epoch ms>`` directory per batch.

    Lines are not visible to readers until their delivery is committed.
    """

    columns = ("batch_ms", *FLAT_COLUMNS)

    def __init__(self, workspace: Workspace, root: str | None = None):
        self.root = root or workspace.path(text_archive.DEFAULT_FOLDER)
        self._spark = workspace.spark
        self._writer = text_archive.ArchiveWriter(workspace.spark, self.root)

    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        folder = F.concat(
            F.lit(text_archive.FOLDER_PREFIX), F.col("batch_ms").cast("string")
        )
        lines = filter_valid(decoded_df).select(
            folder.alias("folder"), text_archive.format_line()
        )
        self._writer.stage(lines, delivery)

    def publish(self, delivery: int) -> None:
        self._writer.publish(delivery)

    def read(self) -> DataFrame:
        """Return each archived ``line`` with the ``batch_ms`` parsed from its directory name."""
        lines = text_archive.read_lines(self._spark, self.root)
        return lines.select(
            text_archive.folder_batch_ms(F.col("file_path")).alias("batch_ms"), "line"
        )


class RecordArchive(Output):
    """Appends valid messages to ``rsvp_records`` as typed flat records, avoiding lossy text serialization."""

    columns = FLAT_COLUMNS

    def __init__(self, workspace: Workspace):
        schema = f"seq bigint, batch_id bigint, {FLAT_SCHEMA}"
        self.table = DeliveryTable(workspace, "rsvp_records", schema).register()

    def write(self, decoded_df: DataFrame, delivery: int) -> None:
        self.table.append(filter_valid(decoded_df), delivery)

    def read(self) -> DataFrame:
        """Return all archived records."""
        return self.table.read()
