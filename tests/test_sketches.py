"""Check that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from guestlist.operators.sketches import (
    daily_member_sketches,
    find_keyword_heavy_hitters,
)
from guestlist.plans.expected_sql import with_shared_relations
from guestlist.plans.keywords.queries import approx_heavy_keywords
from guestlist.plans.people.queries import (
    approx_distinct_members,
    approx_lead_time_quantiles,
)
from guestlist.session import overridden
from tests.comparing import duckdb_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def query_exact_rows(data_dir, relation, sql):
    return [
        tuple(row.values())
        for row in duckdb_rows(
            data_dir, with_shared_relations(f"-- uses: {relation}\n{sql}")
        )
    ]


def test_distinct_member_estimates_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT group_country, grain,
               CASE grain WHEN 'day' THEN event_day WHEN 'week' THEN date_trunc('week', event_day)::DATE END,
               count(*), count(DISTINCT mem_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM records)
        WHERE mem_id <> '' AND event_day IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3:] for row in query_exact_rows(data_dir, "records", sql)
    }
    estimates = approx_distinct_members(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        message_count, member_count = exact_counts[row[:3]]
        assert row.messages == message_count
        assert row.member_estimate == pytest.approx(member_count, rel=0.05, abs=2)


def test_member_sketch_size_is_bounded(spark):
    records = spark.range(300_000).selectExpr(
        "string(id) AS mem_id",
        "'us' AS group_country",
        "'2024-01-05T18:00:00Z' AS event_time",
    )
    assert (
        daily_member_sketches(records).select(F.length("members")).first()[0] < 17_000
    )


def test_lead_time_quantiles_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT group_country, response, list_sort(list(epoch_ms(starts_at) - epoch_ms(answered_at)))
        FROM records
        WHERE starts_at IS NOT NULL AND answered_at IS NOT NULL
        GROUP BY ALL
    """
    lead_times_by_key = {
        row[:2]: row[2] for row in query_exact_rows(data_dir, "records", sql)
    }
    estimates = approx_lead_time_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(lead_times_by_key)
    for row in estimates:
        lead_times = lead_times_by_key[row[:2]]
        rank_tolerance = 0.005 * len(lead_times) + 1
        assert row.messages == len(lead_times)
        for quantile, value in [
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ]:
            min_rank = bisect_left(lead_times, value) + 1
            max_rank = bisect_right(lead_times, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(lead_times)
                <= max_rank + rank_tolerance
            )


def test_keyword_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT group_country, keyword, count(*), sum(count(*)) OVER (PARTITION BY group_country)
        FROM record_keywords
        GROUP BY group_country, keyword
    """
    estimates = {
        row[:2]: row for row in approx_heavy_keywords(spark, data_dir).collect()
    }
    for country, keyword, occurrences, total in query_exact_rows(
        data_dir, "record_keywords", sql
    ):
        if row := estimates.pop((country, keyword), None):
            assert row.total_num == total
            assert occurrences >= 0.009 * total
            assert 0 <= occurrences - row.occ_estimate <= 0.001 * total
        else:
            assert 100 * occurrences < total
    assert not estimates


def test_heavy_hitter_is_detected_among_many_rare_keywords(spark):
    records = spark.range(50_000).selectExpr(
        "string(NULL) AS group_country",
        "concat('a', id, if(id % 50 = 0, ',Heavy', ',b' || id)) AS group_topics",
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}):
        (row,) = find_keyword_heavy_hitters(records).collect()
    assert (row.group_country, row.keyword, row.total_num) == (None, "Heavy", 100_000)
    assert 900 <= row.occ_estimate < 1000
