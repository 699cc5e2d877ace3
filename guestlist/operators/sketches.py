"""Approximate aggregations based on fixed-size sketches."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.functions.times import parse_iso_timestamp_ms, parse_utc_date, week_start
from guestlist.functions.values import is_non_empty, once
from guestlist.functions.words import is_keyword
from guestlist.operators.keywords import weighted_topic_lists, weighted_tokens
from guestlist.operators.ranking import top_per_group

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def daily_member_sketches(records: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of ``members`` per country and event day."""
    dated = records.where(is_non_empty("mem_id")).withColumn(
        "event_day", once(parse_utc_date("event_time"))
    )
    return (
        dated.where(F.col("event_day").isNotNull())
        .groupBy("group_country", "event_day")
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("mem_id", _HLL_LG_CONFIG_K).alias("members"),
        )
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct members per country by day, by week and overall."""
    day = F.col("event_day")
    starts = {"day": day, "week": week_start(day), "all": F.lit(None).cast("date")}
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("group_country", "grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("member_estimate"),
        )
    )


def lead_time_quantiles(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of the time from RSVP to event start, per country and response."""
    lead_time = (
        parse_iso_timestamp_ms("event_time") - parse_iso_timestamp_ms("mtime")
    ).alias("lead_ms")
    quantiles = F.percentile_approx(
        "lead_ms", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    summaries = (
        records.select("group_country", "response", lead_time)
        .groupBy("group_country", "response")
        .agg(F.count("lead_ms").alias("messages"), quantiles.alias("quantiles"))
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return (
        summaries.where(F.col("messages") > 0)
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def find_keyword_heavy_hitters(
    records: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the keywords that account for at least ``min_share`` of each country's keyword occurrences.

    Each task keeps a weighted Misra-Gries summary of ``1 / error`` counters per country. Summaries are merged by
    addition, and the result undercounts by less than ``error`` times the country's total. Keywords up to ``error``
    below ``min_share`` may be returned as false positives. Spark's ``approx_top_k`` does not support weights, so
    it would require tokenizing the topics of every message.
    """
    capacity = math.ceil(1 / error)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = []
        for batch in batches:
            yield batch.groupby("country", as_index=False)["weight"].sum().assign(
                keyword=""
            )
            merged = (
                pd.concat([*counters, batch])
                .groupby(["country", "keyword"], as_index=False)["weight"]
                .sum()
            )
            rank = merged.groupby("country")["weight"].rank(
                method="first", ascending=False
            )
            decrement = merged["weight"].where(rank == capacity + 1, 0)
            merged["weight"] -= decrement.groupby(merged["country"]).transform("max")
            counters = [merged[merged["weight"] > 0]]
        yield from counters

    # JSON-encode the country so that pandas treats null as a regular grouping key.
    topics = weighted_topic_lists(records, ["group_country"]).withColumn(
        "country", F.to_json(F.array("group_country"))
    )
    keywords = weighted_tokens(topics, ["country"]).where(is_keyword(F.col("token")))
    summaries = keywords.withColumnRenamed("token", "keyword").mapInPandas(
        summarize_partition, "country string, keyword string, weight bigint"
    )
    country = F.from_json("country", "array<string>")[0].alias("group_country")
    counts = summaries.groupBy(country, "keyword").agg(
        F.sum("weight").alias("occ_estimate")
    )
    # The empty-keyword row holds the country's total. The share threshold bounds how many other rows can qualify.
    candidates = top_per_group(
        counts,
        ["group_country"],
        [F.desc("occ_estimate")],
        2 + int(1 / (min_share - error)),
    )
    with_totals = candidates.withColumn(
        "total_num", F.max("occ_estimate").over(Window.partitionBy("group_country"))
    )
    is_heavy_hitter = F.col("occ_estimate") >= (min_share - error) * F.col("total_num")
    return with_totals.where((F.col("keyword") != "") & is_heavy_hitter).drop("place")
