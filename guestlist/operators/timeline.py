"""Skew-tolerant window functions over the ordered rows of each key.

A regular window sorts all rows of a key in one task. This module samples the data to detect skewed keys and
range-partitions their rows into slices. The window runs within each slice, and contributions from preceding
or following slices come from one summary row per slice. Sampling affects only the partitioning, never the
result. Without skewed keys, the plan is a single window.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from guestlist.session import rows_per_task

_SAMPLES_PER_SLICE = 32
_MAX_SLICES = 4096


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row. ``value`` must never be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row. ``value`` must never be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over all preceding rows, or null if there is none."""
    return SlicedWindowFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda partial_sum, offset: partial_sum + F.coalesce(offset, F.lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by the non-null column ``key`` and ordered by non-null integer columns.

    ``cuts`` holds the sorted slice boundaries, each a key hash followed by the values of the ordering columns.
    """

    key: str
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: str, *order: str, n_rows: int | None = None
    ) -> Self:
        """Sample ``df`` to choose slice boundaries, which also apply to any subset of it.

        If the row count ``n_rows`` is given and fits in one task, no key needs splitting and ``df`` is not read.
        """
        max_rows = rows_per_task(df.sparkSession)
        if n_rows is not None and n_rows <= max_rows:
            return cls(key, order)
        samples_per_slice = min(_SAMPLES_PER_SLICE, max_rows)
        sample = df.sample(samples_per_slice / max_rows, seed=1).select(
            F.xxhash64(key).alias("key_hash"), *order
        )
        skewed_keys = (
            sample.groupBy("key_hash").count().where(F.col("count") > samples_per_slice)
        )
        n_skewed_samples = skewed_keys.agg(F.sum("count")).first()[0]
        if not n_skewed_samples:
            return cls(key, order)
        fraction = min(1.0, _MAX_SLICES * samples_per_slice / n_skewed_samples)
        positions = (
            sample.join(skewed_keys, "key_hash", "left_semi")
            .sample(fraction, seed=2)
            .collect()
        )
        return cls(
            key,
            order,
            tuple(sorted(map(tuple, positions))[samples_per_slice::samples_per_slice]),
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``. If no key is skewed, a subsequent `scan` reuses this shuffle."""
        return df.distinct() if self.cuts else df.repartition(self.key).distinct()

    def slice_of_large_key(self) -> Column:
        """Return the slice index, which ascends in sort order, for skewed keys and null for all others."""
        return (
            F.when(self._is_cut(), self._slice())
            if self.cuts
            else F.lit(None).cast("int")
        )

    def scan(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column for each of the named window functions."""
        if not self.cuts:
            window = Window.partitionBy(self.key).orderBy(*self.order)
            return df.withColumns(
                {name: f.over(f.value, window) for name, f in functions.items()}
            )
        sliced = df.withColumn("slice", self._slice())
        window = Window.partitionBy(self.key, "slice").orderBy(*self.order)
        partial_results = sliced.withColumns(
            {name: f.over(f.value, window) for name, f in functions.items()}
        )
        joined = partial_results.join(
            self._carried(sliced, functions), [self.key, "slice"], "left"
        )
        merged_columns = {
            name: f.combine(F.col(name), F.col("carried")[name])
            for name, f in functions.items()
        }
        return joined.withColumns(merged_columns).select(*df.columns, *functions)

    def _carried(
        self, sliced: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """For each slice of a skewed key, compute the contribution from that key's other slices."""
        position = F.struct(*self.order)
        summaries = (
            sliced.where(self._is_cut())
            .groupBy(self.key, "slice")
            .agg(
                *(
                    f.summarise(f.value, position).alias(name)
                    for name, f in functions.items()
                )
            )
        )
        window = Window.partitionBy(self.key).orderBy("slice")
        carry_over = F.struct(
            *(f.over(F.col(name), window).alias(name) for name, f in functions.items())
        )
        return summaries.select(self.key, "slice", carry_over.alias("carried"))

    def _is_cut(self) -> Column:
        return F.xxhash64(self.key).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )

    def _slice(self) -> Column:
        """Count the slice boundaries at or before a row's position using binary search."""
        boundaries = F.from_json(F.lit(json.dumps(self.cuts)), "array<array<bigint>>")
        position = F.array(F.xxhash64(self.key), *self.order)
        strides = F.lit(
            [2**power for power in range(math.floor(math.log2(len(self.cuts))), -1, -1)]
        )

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        return F.when(
            self._is_cut(), F.aggregate(strides, F.lit(0), search_step)
        ).otherwise(0)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
