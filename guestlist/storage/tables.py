"""Parquet tables in a workspace, either fully overwritten or appended to one delivery at a time."""

from collections.abc import Iterable, Sequence
from itertools import batched, chain
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guestlist.execution import create_empty_df
from guestlist.functions.times import MIN_EPOCH_MS
from guestlist.session import snapshot_interval
from guestlist.storage import files
from guestlist.storage.versions import Version, VersionStore
from guestlist.storage.workspace import Workspace, sql_text

_PARTITIONS_PER_STATEMENT = 500


def replace_table(
    workspace: Workspace, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and return the table as read from the catalog.

    The table location only changes after the write completes, so readers see the old rows until then.
    """
    spark = workspace.spark
    full_name = workspace.full_name(name)
    version = VersionStore(spark, workspace.path(name)).write(
        df.write.format("parquet").partitionBy(*partition_by)
    )
    if partition_by:
        # Drop the table to clear the catalog's per-partition locations. It is external, so no files are deleted.
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    if spark.catalog.tableExists(full_name):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {sql_text(version.path)}")
    else:
        workspace.register_table(name, df.schema, version.path, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(full_name)
    return workspace.read(name)


def open_table(workspace: Workspace, name: str, schema: str) -> DataFrame:
    """Read an unpartitioned `replace_table` table, registering it if needed. It is empty until first written."""
    if not workspace.spark.catalog.tableExists(workspace.full_name(name)):
        versions = VersionStore(workspace.spark, workspace.path(name)).complete
        if not versions:
            return replace_table(
                workspace, name, create_empty_df(workspace.spark, schema)
            )
        workspace.register_table(name, StructType.fromDDL(schema), versions[-1].path)
    return workspace.read(name)


class DeliveryTable:
    """A table with one partition per delivery. A retry replaces the previous attempt.

    `deliveries` maps each delivery number to its latest committed version. Deliveries are grouped into *eras* of size
    ``spark.guestlist.snapshotEvery``. Each era except the last two is compacted into one version under its last
    delivery number, and its directories are never listed again. Compaction drops the rows unless ``keeps_history``
    is set.
    """

    def __init__(
        self, workspace: Workspace, name: str, schema: str, keeps_history: bool = True
    ):
        self._workspace = workspace
        self._short_name = name
        self._keeps_history = keeps_history
        self._is_registered = False
        self.name = workspace.full_name(name)
        self.schema = StructType.fromDDL(schema)
        self.deliveries: dict[int, Version] = {}

        era_starts = [
            int(files.partition_value(era))
            for era in files.find(workspace.spark, self._path, "era=*")
        ]
        compacted = (
            VersionStore(workspace.spark, f"{self._path}/rollups").complete
            if era_starts
            else []
        )
        last_compacted = max(
            (version.labels["delivery"] for version in compacted), default=-1
        )
        self._eras = {
            start: self._open_era(start)
            for start in sorted([0, *era_starts])
            if start > last_compacted
        }
        for version in chain(compacted, *(era.complete for era in self._eras.values())):
            self.deliveries[version.labels["delivery"]] = version

    def register(self) -> Self:
        """Register the table in the catalog, preserving existing data. Not needed for a job's internal state."""
        spark = self._workspace.spark
        schema = StructType([*self.schema]).add("delivery", "long")
        self._workspace.register_table(
            self._short_name, schema, self._path, ["delivery"]
        )
        self._is_registered = True
        for numbers in batched(self.deliveries, _PARTITIONS_PER_STATEMENT):
            self._add_partitions(numbers)
        if self.deliveries:
            # A previous run may have stopped after writing a retry or compaction but before updating the catalog.
            partitions = spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            self._drop_partitions(
                {int(files.partition_value(row[0])) for row in partitions}
                - set(self.deliveries)
            )
            compacted = [
                number for number in self.deliveries if number < min(self._eras)
            ]
            for number in [*sorted(compacted)[-1:], max(self.deliveries)]:
                self._move_partition(number)
        return self

    def append(self, df: DataFrame, delivery: int, **labels: int) -> None:
        """Write the rows of one delivery. ``labels`` let readers prune deliveries without opening any files.

        Compaction keeps only the labels shared by all deliveries in the era, taking the minimum of ``earliest`` and
        the maximum of every other label.
        """
        current_era = max(self._eras)
        if self._eras[
            current_era
        ].complete and delivery >= current_era + snapshot_interval(
            self._workspace.spark
        ):
            for start in sorted(self._eras)[:-1]:
                self._roll_up(self._eras.pop(start))
            self._eras[delivery] = self._open_era(delivery)
        self.put(df, delivery, {}, **labels)

    def put(
        self, df: DataFrame, delivery: int, options: dict[str, str], **labels: int
    ) -> None:
        """Like `append`, but takes Parquet writer options and never compacts. Intended for infrequent writes."""
        is_retry = delivery in self.deliveries
        writer = df.to(self.schema).write.format("parquet").options(**options)
        self.deliveries[delivery] = self._eras[max(self._eras)].write(
            writer, delivery=delivery, **labels
        )
        if self._is_registered and is_retry:
            self._move_partition(delivery)
        elif self._is_registered:
            self._add_partitions([delivery])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all deliveries, or only those preceding ``before``, which must be a recent (uncompacted) delivery."""
        return self.read_deliveries(
            number for number in self.deliveries if before is None or number < before
        )

    def read_deliveries(self, numbers: Iterable[int]) -> DataFrame:
        """Read the given deliveries, skipping any that do not exist."""
        spark = self._workspace.spark
        paths = [
            self.deliveries[number].path
            for number in numbers
            if number in self.deliveries
        ]
        if not paths:
            return create_empty_df(spark, self.schema.simpleString())
        return spark.read.schema(self.schema).parquet(*paths)

    def size_bytes(self, delivery: int) -> int:
        """Return the total size of a delivery's files in bytes."""
        return files.size_bytes(self._workspace.spark, self.deliveries[delivery].path)

    @property
    def _path(self) -> str:
        return self._workspace.path(self._short_name)

    def _open_era(self, start: int) -> VersionStore:
        return VersionStore(
            self._workspace.spark, f"{self._path}/era={start}" if start else self._path
        )

    def _roll_up(self, era: VersionStore) -> None:
        numbers = {version.labels["delivery"] for version in era.complete}
        labels = {}
        label_sets = [self.deliveries[number].labels for number in numbers]
        for name in label_sets[0]:
            if all(name in label_set for label_set in label_sets):
                labels[name] = (min if name == "earliest" else max)(
                    label_set[name] for label_set in label_sets
                )
        writer = self.read_deliveries(
            numbers if self._keeps_history else []
        ).write.format("parquet")
        compacted = VersionStore(self._workspace.spark, f"{self._path}/rollups").write(
            writer, **labels
        )
        last = labels["delivery"]
        self.deliveries = {
            n: version for n, version in self.deliveries.items() if n not in numbers
        } | {last: compacted}
        if self._is_registered:
            self._drop_partitions(numbers - {last})
            self._move_partition(last)

    def _add_partitions(self, numbers: Iterable[int]) -> None:
        clauses = (
            f"PARTITION (delivery = {n}) LOCATION {sql_text(self.deliveries[n].path)}"
            for n in numbers
        )
        self._workspace.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
        )

    def _move_partition(self, number: int) -> None:
        location = sql_text(self.deliveries[number].path)
        self._workspace.spark.sql(
            f"ALTER TABLE {self.name} PARTITION (delivery = {number}) SET LOCATION {location}"
        )

    def _drop_partitions(self, numbers: Iterable[int]) -> None:
        """Drop partitions from the catalog. The table is external, so no files are deleted."""
        for chunk in batched(numbers, _PARTITIONS_PER_STATEMENT):
            clauses = ", ".join(f"PARTITION (delivery = {number})" for number in chunk)
            self._workspace.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}"
            )


class LookbackTable:
    """Streaming job state that is queried over a lookback window.

    Each delivery is labelled with the stream's clock, the maximum arrival time so far. A query therefore reads only
    the directories within its window, regardless of how long the job has been running.
    """

    def __init__(self, workspace: Workspace, name: str, schema: str):
        self.table = DeliveryTable(workspace, name, schema)

    def append(self, df: DataFrame, delivery: int, last_arrival_ms: int) -> None:
        """Write the rows of one delivery, labelled with the maximum arrival time so far."""
        self.table.append(
            df,
            delivery,
            last_arrival_ms=max(last_arrival_ms, self.clock_ms(before=delivery)),
        )

    def since(self, arrival_ms: int, before: int) -> DataFrame:
        """Read rows that arrived from ``arrival_ms`` on, in deliveries preceding ``before``. May include older rows."""
        return self.table.read_deliveries(
            n for n, clock in self._clocks(before).items() if clock >= arrival_ms
        )

    def clock_ms(self, before: int) -> int:
        """Return the maximum arrival time in the deliveries preceding ``before``."""
        return max(self._clocks(before).values(), default=MIN_EPOCH_MS)

    def open_from_ms(self, before: int, period_ms: int, settle_ms: int) -> int:
        """Return the start of the earliest window still open before the given delivery.

        A window closes ``settle_ms`` after it ends.
        """
        return (self.clock_ms(before) - settle_ms) // period_ms * period_ms

    def _clocks(self, before: int) -> dict[int, int]:
        return {
            n: version.labels["last_arrival_ms"]
            for n, version in self.table.deliveries.items()
            if n < before
        }


class RetractableTable:
    """A table of distinct result rows that late messages can retract.

    The changelog ``<name>_revisions`` records insertions with ``sign`` 1 and retractions with ``sign`` -1.
    """

    def __init__(self, workspace: Workspace, name: str, schema: str):
        self._workspace = workspace
        self._name = name
        self._log = LookbackTable(
            workspace, f"{name}_revisions", f"{schema}, sign bigint"
        )
        self._columns = self._log.table.schema.names[:-1]

    def register(self) -> Self:
        """Register a view of the active (unretracted) rows under the table's name."""
        columns = ", ".join(self._columns)
        changelog = self._log.table.register().name
        self._workspace.register_view(
            self._name,
            f"SELECT {columns} FROM {changelog} GROUP BY ALL HAVING sum(sign) > 0",
        )
        return self

    def revise(
        self,
        old_df: DataFrame | None,
        new_df: DataFrame,
        delivery: int,
        last_arrival_ms: int,
    ) -> None:
        """Retract ``old_df``, if given, and insert ``new_df``. Rows present in both are not rewritten."""
        changes = new_df.withColumn("sign", F.lit(1))
        if old_df is not None:
            changes = self._net(
                changes.unionByName(old_df.withColumn("sign", F.lit(-1)))
            )
        self._log.append(changes, delivery, last_arrival_ms)

    def read(self, before: int, since_ms: int = MIN_EPOCH_MS) -> DataFrame:
        """Return the rows active before a delivery. Results are only complete and correct from ``since_ms`` on."""
        return (
            self._net(self._log.since(since_ms, before)).where("sign > 0").drop("sign")
        )

    def clock_ms(self, before: int) -> int:
        """Return the maximum arrival time in the deliveries preceding ``before``."""
        return self._log.clock_ms(before)

    def _net(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self._columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign != 0")
        )
