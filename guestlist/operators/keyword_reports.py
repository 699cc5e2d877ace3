"""Reports built on keyword counts. Window functions run over daily or per-city aggregates, never raw messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.times import event_date, parse_utc_date, week_start
from guestlist.functions.values import digest, expected_attendees, is_non_empty, once
from guestlist.functions.words import is_keyword, is_word
from guestlist.operators.combine import join_skewed
from guestlist.operators.keywords import (
    daily_keyword_counts,
    hot_topics,
    keyword_counts,
    keyword_tallies,
    token_counts,
    weighted_topic_lists,
)
from guestlist.operators.ranking import top_per_group
from guestlist.operators.state import current_state
from guestlist.schema import CITY_COLUMNS
from guestlist.sources.text_archive import split_lines


def daily_top_keywords(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top keywords per event date, with their share of that date's keyword occurrences."""
    counts = daily_keyword_counts(records)
    totals = counts.groupBy(F.col("event_date").alias("date")).agg(
        F.sum("occ_num").alias("total")
    )
    top = top_per_group(counts, ["event_date"], [F.desc("occ_num"), "keyword"], limit)
    return top.join(totals, F.col("event_date").eqNullSafe(F.col("date"))).select(
        "event_date",
        "place",
        "keyword",
        "occ_num",
        (F.col("occ_num") / F.col("total")).alias("share"),
    )


def city_weekly_hot_topics(records: DataFrame) -> DataFrame:
    """Return the most frequent keyword per city and event week."""
    group_cols = [*CITY_COLUMNS, "week_start"]
    with_week = _with_event_day(records).withColumn(
        "week_start", week_start(F.col("event_day"))
    )
    return hot_topics(
        keyword_tallies(weighted_topic_lists(with_week, group_cols), group_cols),
        group_cols,
    )


def hot_topics_by_attendance(records: DataFrame) -> DataFrame:
    """Return each date's hot topic by expected attendance, ignoring superseded, replayed and declined RSVPs."""
    states = current_state(
        records, ["response", "guests", "event_time", "group_topics"]
    )
    accepted = states.where(F.col("response") == "yes")
    topic_lists = accepted.groupBy(event_date(), "group_topics").agg(
        F.sum(expected_attendees()).alias("weight")
    )
    top_keywords = hot_topics(
        keyword_tallies(topic_lists, ["event_date"], once_per_list=True), ["event_date"]
    )
    return top_keywords.withColumnsRenamed(
        {"occ_num": "people", "messages": "all_people"}
    )


def trending_keywords(
    records: DataFrame, limit: int = 5, prior_days: int = 7
) -> DataFrame:
    """Return the keywords that most exceed their trailing daily average on each event day."""
    counts = keyword_counts(
        weighted_topic_lists(_with_event_day(records), ["event_day"]), ["event_day"]
    )
    trailing_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-prior_days, -1)
    )
    trending = (
        counts.withColumn(
            "prior_num", F.coalesce(F.sum("occ_num").over(trailing_window), F.lit(0))
        )
        .withColumn(
            "excess", (prior_days * F.col("occ_num") - F.col("prior_num")) / prior_days
        )
        .where(F.col("excess") > 0)
    )
    top = top_per_group(trending, ["event_day"], [F.desc("excess"), "keyword"], limit)
    return top.select("event_day", "place", "keyword", "occ_num", "prior_num", "excess")


def hot_topic_streaks(records: DataFrame) -> DataFrame:
    """Find streaks of consecutive event days on which a country has the same hot topic."""
    group_cols = ["group_country", "event_day"]
    counts = keyword_counts(
        weighted_topic_lists(_with_event_day(records), group_cols), group_cols
    )
    top_keywords = top_per_group(counts, group_cols, [F.desc("occ_num"), "keyword"], 1)
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("group_country", "keyword").orderBy("event_day")
    )
    with_streak_id = top_keywords.withColumn(
        "run", F.unix_date("event_day") - row_number
    )
    streaks = with_streak_id.groupBy(
        "group_country", F.col("keyword").alias("hot_topic"), "run"
    ).agg(
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        F.sum("occ_num").alias("occ_num"),
    )
    return streaks.select(
        "group_country", "first_day", "last_day", "hot_topic", "day_count", "occ_num"
    )


def dropped_tokens(records: DataFrame) -> DataFrame:
    """Report non-keyword tokens, with the number of dates on which each is more frequent than every keyword."""
    counts = materialize(
        token_counts(weighted_topic_lists(records, [event_date()]), ["event_date"])
    )
    token = F.col("token")
    by_date = counts.where(is_keyword(token)).groupBy(F.col("event_date").alias("date"))
    max_counts = by_date.agg(F.max("occ_num").alias("lead"))
    dropped = counts.where(~is_keyword(token)).join(
        max_counts, F.col("event_date").eqNullSafe(F.col("date")), "left"
    )
    reason = F.when(is_word(token), "stop_word").otherwise("other_character")
    return dropped.groupBy("token").agg(
        reason.alias("reason"),
        F.sum("occ_num").alias("occ_num"),
        F.count("*").alias("date_count"),
        F.count_if(F.col("occ_num") > F.coalesce("lead", F.lit(0))).alias(
            "dates_ahead"
        ),
    )


def distinctive_keywords(records: DataFrame, limit: int = 5) -> DataFrame:
    """Return each city's top keywords by TF-IDF, treating each city as a document."""
    topic_lists = weighted_topic_lists(
        records.where(is_non_empty("group_city")), CITY_COLUMNS
    )
    counts = materialize(keyword_counts(topic_lists, CITY_COLUMNS))
    num_cities = counts.select(*CITY_COLUMNS).distinct().count()
    with_doc_freq = join_skewed(
        counts,
        counts.groupBy("keyword").agg(F.count("*").alias("city_count")),
        "keyword",
    )
    scored = with_doc_freq.withColumn(
        "score", F.col("occ_num") * F.ln(num_cities / F.col("city_count"))
    )
    top = top_per_group(
        scored, CITY_COLUMNS, [F.round("score", 6).desc(), "keyword"], limit
    )
    return top.select(
        *CITY_COLUMNS, "place", "keyword", "occ_num", "city_count", "score"
    )


def compare_deduplicated_hot_topics(lines: DataFrame) -> DataFrame:
    """Compare each date's hot topic before and after deduplicating archive lines."""
    line_counts = (
        split_lines(lines)
        .groupBy(event_date(), "group_topics", digest(F.col("line")))
        .count()
    )
    topic_lists = line_counts.groupBy("event_date", "group_topics").agg(
        F.sum("count").alias("all"), F.count("*").alias("distinct")
    )
    group_cols = ["event_date", "counted"]
    weighted = topic_lists.unpivot(
        ["event_date", "group_topics"], None, "counted", "weight"
    )
    top_keywords = hot_topics(
        keyword_tallies(weighted, group_cols), group_cols
    ).withColumnRenamed("messages", "lines")
    agg_exprs = (
        F.first(name).alias(name) for name in ("lines", "hot_topic", "occ_num")
    )
    pivoted = (
        top_keywords.groupBy("event_date")
        .pivot("counted", ["all", "distinct"])
        .agg(*agg_exprs)
    )
    return pivoted.withColumn(
        "leader_differs", F.col("all_hot_topic") != F.col("distinct_hot_topic")
    )


def _with_event_day(records: DataFrame) -> DataFrame:
    return records.withColumn("event_day", once(parse_utc_date("event_time"))).where(
        F.col("event_day").isNotNull()
    )
