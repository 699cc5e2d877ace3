"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest
from pyspark.sql import functions as F

from guestlist.operators.combine import join_skewed
from guestlist.plans.catalog import all_queries
from guestlist.session import overridden

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a DataFrame with auto-broadcast disabled and returns its final AQE plan."""

    def execute_and_explain(df):
        with overridden(
            spark, LARGE_SCALE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def plan_of(spark, data_root, final_plan):
    return lambda name: final_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("topic_list_counts", 2, 1),
        ("daily_keyword_counts", 2, 2),
        ("daily_top_keywords", 2, 6),
        ("spread_map_grid", 4, 2),
        ("rsvp_version_history", 5, 1),
        ("event_attendance", 7, 2),
        ("topic_popularity", 5, 8),
    ],
)
def test_plan_has_one_pruned_scan_and_no_expensive_operators(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == columns
    assert plan.count("- Exchange") <= shuffles
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


def test_country_filter_is_pushed_down(plan_of):
    assert "EqualTo(group_country,us)" in plan_of("country_venue_filter")


def test_top_k_applies_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_locations_per_state"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_with_aggregate_splits_skewed_partition(spark, final_plan, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    totals = df.groupBy("key").agg(F.count("*").alias("rows"))
    assert "skew=true" not in final_plan(df.join(totals, "key", how))
    assert "skew=true" in final_plan(join_skewed(df, totals, "key", how))
