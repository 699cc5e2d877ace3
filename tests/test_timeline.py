"""Compare Timeline's sliced window functions with standard Spark window functions."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from guestlist.operators.timeline import Timeline, lead, max_before, lag, sum_before
from guestlist.session import ROWS_PER_TASK, overridden
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with two hot keys. Most rows tie on the first ordering column, and some values are null."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN 'warm' ELSE string(id % 500) END AS key",
        "if(id % 10 = 0, -id * 1000000007, 5) AS major",
        "xxhash64(id) AS minor",
        "if(id % 5 > 0, pmod(hash(id), 1000), NULL) AS value",
    )


@pytest.mark.parametrize("limit", [1, 100, 1_000_000])
def test_sliced_scan_matches_standard_window(spark, rows, limit):
    value = F.col("value")
    value_struct = F.struct("value")
    with overridden(spark, {ROWS_PER_TASK: str(limit)}):
        timeline = Timeline.of(rows, "key", "major", "minor")
    actual_df = timeline.scan(
        rows,
        a=lag(value_struct),
        b=lead(value_struct),
        c=max_before(value),
        d=sum_before(value),
    )
    window = Window.partitionBy("key").orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.lag(value_struct).over(window),
        F.lead(value_struct).over(window),
        F.max(value).over(preceding_window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
    )
    assert bool(timeline.cuts) == (limit < 2000)
    assert_same_rows(actual_df, expected_df)


def test_slice_size_is_at_most_twice_rows_per_task(spark, rows):
    with overridden(spark, {ROWS_PER_TASK: "100"}):
        boundaries = Timeline.of(rows, "key", "major", "minor").cuts
    sort_keys = map(tuple, rows.select(F.xxhash64("key"), "major", "minor").collect())
    slice_sizes = Counter(
        (sort_key[0], bisect_right(boundaries, sort_key)) for sort_key in sort_keys
    )
    assert max(slice_sizes.values()) <= 200
