"""Merge-on-read upserts on plain Parquet: changes are appended, then merged by an aggregation at read time."""

from itertools import batched
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.session import rows_per_task, snapshot_interval
from guestlist.storage.tables import DeliveryTable
from guestlist.storage.workspace import Workspace

_NO_DELIVERY = -1
# Lookups of up to this many keys use Parquet's page index; snapshots are written with small pages for this purpose.
_MAX_INDEXED_LOOKUP_KEYS = 500
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}
# Spark pushes a longer IN list down to Parquet as little more than a min/max range filter.
_KEYS_PER_LIST = 10
# Scanning the oldest snapshot twice is cheaper than shuffling it when it is this many times larger than all newer data.
_SIZE_RATIO_THRESHOLD = 4


class KeyedTable:
    """A merge-on-read table with one row per key.

    Upsert cost scales with the changes, not the table size. Every ``spark.guestlist.snapshotEvery``
    deliveries, the changes are compacted into a snapshot, together with any earlier snapshots that are no larger.
    Readers therefore merge few directories, and a large table is only rewritten once as much new data has been added.

    ``merge_exprs`` maps each non-key column to the SQL aggregate that merges its values. Merging partial
    aggregates must give the same result as merging the original rows. ``lookup_by`` names the key column for `lookup`;
    snapshots are sorted by its hash.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        merge_exprs: dict[str, str],
        lookup_by: str | None = None,
    ):
        self._workspace = workspace
        self._name = name
        self._lookup_by = lookup_by
        self._merges = [f"{expr} AS {column}" for column, expr in merge_exprs.items()]
        storage_schema = f"{schema}, key_hash bigint" if lookup_by else schema
        self._snapshots = DeliveryTable(workspace, f"{name}_snapshots", storage_schema)
        self._changes = DeliveryTable(
            workspace, f"{name}_changes", storage_schema, keeps_history=False
        )
        self._keys = [
            column
            for column in self._changes.schema.names
            if column not in (*merge_exprs, "key_hash")
        ]
        self._is_registered = False

    def register(self) -> Self:
        """Register a SQL view of the current rows under the table's name."""
        self._snapshots.register()
        self._changes.register()
        self._is_registered = True
        self._update_view()
        return self

    def last_delivery(self) -> int | None:
        """Return the latest delivery number written: 0 for the seed, or None if the table is new."""
        return max(
            [*self._snapshots.deliveries, *self._changes.deliveries], default=None
        )

    def seed(self, df: DataFrame, is_merged: bool = False) -> None:
        """Load the initial rows into a new table. No-op if the table has already been written to.

        Set ``is_merged`` only if the input has one row per key; `read` can then return those rows without a shuffle.
        """
        if self.last_delivery() is None:
            self._write_snapshot(df, 0, above=_NO_DELIVERY, merged=int(is_merged))

    def upsert(self, changes: DataFrame, delivery: int) -> None:
        """Upsert the changes of one delivery. Replaying the same delivery is idempotent."""
        if delivery > self._latest_snapshot() + snapshot_interval(
            self._workspace.spark
        ):
            self._take_snapshot(before=delivery)
        self._changes.append(self._hashed(changes), delivery)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state before the delivery in progress.

        If at most ``spark.guestlist.rowsPerTask`` rows were written after a much larger snapshot, their key hashes
        are broadcast so that only the matching snapshot rows are shuffled.
        """
        layers = self._layers()
        if self._oldest_dominates(layers, before):
            base = self._snapshots.read_deliveries(layers[-1:])
            deltas = self._parts(layers[:-1], before)
            if deltas.count() <= rows_per_task(self._workspace.spark):
                changed_hashes = F.broadcast(
                    deltas.select(F.xxhash64(*self._keys).alias("touched"))
                )
                is_changed = F.xxhash64(*self._keys) == F.col("touched")
                merged = self._merged(
                    base.join(changed_hashes, is_changed, "left_semi").unionByName(
                        deltas
                    )
                )
                return merged.union(
                    base.join(changed_hashes, is_changed, "left_anti").select(
                        merged.columns
                    )
                )
        return self._merged(self._parts(layers, before))

    def written(self, delivery: int) -> DataFrame:
        """Return the stored changes of the delivery in progress, or the seed rows for delivery 0."""
        return (self._changes if delivery else self._snapshots).read_deliveries(
            [delivery]
        )

    def lookup(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` whose ``lookup_by`` value occurs in ``df``.

        Small key sets read only the matching snapshot pages. Larger ones are broadcast to filter a scan, so the table
        is only shuffled for a delivery with more keys than ``spark.guestlist.rowsPerTask``.
        """
        unmerged = self._parts(self._layers(), before)
        max_keys = rows_per_task(self._workspace.spark)
        if self.last_delivery() is None:
            return self._merged(unmerged)
        keys = df.select(F.col(self._lookup_by).alias("wanted")).distinct()
        hashes = keys.select(F.xxhash64("wanted").alias("key_hash"))
        hash_literals = [
            str(row.key_hash) for row in hashes.take(_MAX_INDEXED_LOOKUP_KEYS + 1)
        ]
        if len(hash_literals) <= min(_MAX_INDEXED_LOOKUP_KEYS, max_keys):
            predicates = (
                f"key_hash IN ({', '.join(chunk)})"
                for chunk in batched(hash_literals, _KEYS_PER_LIST)
            )
            unmerged = unmerged.where(" OR ".join(predicates) or "false")
        elif hashes.count() <= max_keys:
            unmerged = unmerged.join(F.broadcast(hashes), "key_hash", "left_semi")
        return self._merged(
            unmerged.join(
                keys, F.col(self._lookup_by).eqNullSafe(F.col("wanted")), "left_semi"
            )
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("key_hash", F.xxhash64(self._lookup_by))
            if self._lookup_by
            else df
        )

    def _write_snapshot(self, df: DataFrame, delivery: int, **labels: int) -> None:
        if self._lookup_by:
            # Include the full key in the sort so that a skewed lookup value is spread across tasks.
            self._snapshots.put(
                self._hashed(df).orderBy("key_hash", *self._keys),
                delivery,
                _SMALL_PAGE_OPTIONS,
                **labels,
            )
        else:
            self._snapshots.put(df, delivery, {}, **labels)

    def _latest_snapshot(self) -> int:
        return max(self._snapshots.deliveries, default=0)

    def _layers(self) -> list[int]:
        """Return the active snapshots, newest first. Each snapshot's ``above`` label points to its predecessor."""
        layers, delivery = [], self._latest_snapshot()
        while delivery in self._snapshots.deliveries:
            layers.append(delivery)
            delivery = self._snapshots.deliveries[delivery].labels["above"]
        return layers

    def _pending(self, before: int | None) -> list[int]:
        """Return the deliveries whose changes have not been compacted into a snapshot yet."""
        latest_snapshot = self._latest_snapshot()
        return [
            n
            for n in self._changes.deliveries
            if n > latest_snapshot and (before is None or n < before)
        ]

    def _parts(self, layers: list[int], before: int | None) -> DataFrame:
        return self._snapshots.read_deliveries(layers).unionByName(
            self._changes.read_deliveries(self._pending(before))
        )

    def _oldest_dominates(self, layers: list[int], before: int | None) -> bool:
        """Return whether the oldest snapshot has one row per key and accounts for most of the table's size."""
        if not layers or not self._snapshots.deliveries[layers[-1]].labels.get(
            "merged"
        ):
            return False
        *newer_sizes, base_size = map(self._snapshots.size_bytes, layers)
        return base_size >= _SIZE_RATIO_THRESHOLD * (
            sum(newer_sizes) + sum(map(self._changes.size_bytes, self._pending(before)))
        )

    def _take_snapshot(self, before: int) -> None:
        retained_layers = self._layers()
        layers_to_compact = []
        compaction_size = sum(map(self._changes.size_bytes, self._pending(before)))
        while (
            retained_layers
            and (layer_size := self._snapshots.size_bytes(retained_layers[0]))
            <= compaction_size
        ):
            layers_to_compact.append(retained_layers.pop(0))
            compaction_size += layer_size
        merged = self._merged(self._parts(layers_to_compact, before))
        self._write_snapshot(
            merged,
            before - 1,
            above=retained_layers[0] if retained_layers else _NO_DELIVERY,
            merged=1,
        )
        self._update_view()

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*map(F.expr, self._merges))

    def _update_view(self) -> None:
        if not self._is_registered:
            return
        keys = ", ".join(self._keys)
        layers = ", ".join(map(str, self._layers() or [0]))
        query = f"""
            SELECT {keys}, {", ".join(self._merges)}
            FROM (SELECT * FROM {self._snapshots.name} WHERE delivery IN ({layers})
                  UNION ALL
                  SELECT * FROM {self._changes.name} WHERE delivery > {self._latest_snapshot()})
            GROUP BY {keys}
        """
        self._workspace.register_view(self._name, query, replace=True)
