"""Keyword counts and hot topics.

Every message from a group repeats its topic list, so rows are pre-aggregated by topic list and only the
distinct lists are tokenized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.functions.times import event_date
from guestlist.functions.words import STOP_WORDS, is_keyword, tokens


def topic_list_counts(records: DataFrame) -> DataFrame:
    """Count messages per event start time and topic list, labeling each row with the event date."""
    counts = records.groupBy("event_time", "group_topics").agg(
        F.count("*").alias("num_of_events")
    )
    return counts.select(event_date(), "group_topics", "num_of_events")


def daily_topic_lists(records: DataFrame) -> DataFrame:
    """Collect `topic_list_counts` into one sorted array per date, with the date's total message count.

    The array holds aggregated counts, never individual messages. Hot topics are computed without it.
    """
    entries = F.sort_array(F.collect_list(F.struct("group_topics", "num_of_events")))
    by_date = topic_list_counts(records).groupBy("event_date")
    return by_date.agg(
        entries.alias("topic_lists"), F.sum("num_of_events").alias("messages")
    )


def weighted_topic_lists(
    records: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the distinct ``group_topics`` per grouping key, with their row count as ``weight``."""
    return records.groupBy(*group_cols, "group_topics").agg(
        F.count("*").alias("weight")
    )


def weighted_tokens(topic_lists: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode weighted topic lists into one row per non-empty ``token``."""
    exploded = topic_lists.select(
        *group_cols, "weight", F.explode(tokens(F.col("group_topics"))).alias("token")
    )
    return exploded.where(F.col("token") != "")


def token_counts(topic_lists: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the weighted count ``occ_num`` of each ``token`` per grouping key."""
    return (
        weighted_tokens(topic_lists, group_cols)
        .groupBy(*group_cols, "token")
        .agg(F.sum("weight").alias("occ_num"))
    )


def keyword_counts(
    topic_lists: DataFrame,
    group_cols: Sequence[str],
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the weighted count ``occ_num`` of each ``keyword`` per grouping key."""
    counts = token_counts(topic_lists, group_cols).withColumnRenamed("token", "keyword")
    return counts.where(is_keyword(F.col("keyword"), stop_words))


def keyword_tallies(
    topic_lists: DataFrame,
    group_cols: Sequence[str],
    stop_words: Sequence[str] = STOP_WORDS,
    once_per_list: bool = False,
) -> DataFrame:
    """Return keyword counts that include lists without keywords and are additive across inputs.

    Non-keyword tokens map to '' with zero occurrences. Each list's weight is added to ``messages`` for its
    first token only, so that ``messages`` sums to the total weight of each grouping key.
    """
    topic_tokens = tokens(F.col("group_topics"))
    if once_per_list:
        topic_tokens = F.array_distinct(topic_tokens)
    exploded = topic_lists.select(
        *group_cols, "weight", F.posexplode(topic_tokens).alias("position", "token")
    )
    token = F.col("token")
    keywords = exploded.withColumn(
        "keyword", F.when(is_keyword(token, stop_words), token).otherwise("")
    )
    return keywords.groupBy(*group_cols, "keyword").agg(
        F.sum(F.when(F.col("keyword") != "", F.col("weight")).otherwise(0)).alias(
            "occ_num"
        ),
        F.sum(F.when(F.col("position") == 0, F.col("weight")).otherwise(0)).alias(
            "messages"
        ),
    )


def top_keyword(count_col: str = "occ_num") -> Column:
    """Build an aggregate expression for the most frequent keyword, breaking ties lexicographically.

    The result is a (deficit, keyword) struct, where ``deficit`` is the negated count.
    """
    return F.min(F.struct((-F.col(count_col)).alias("deficit"), "keyword"))


def hot_topics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``hot_topic``, its ``occ_num`` and the total ``messages`` per grouping key.

    Keys without keywords get '' as the hot topic, with 0 occurrences.
    """
    top_keywords = counts.groupBy(*group_cols).agg(
        top_keyword().alias("leader"), F.sum("messages").alias("messages")
    )
    return top_keywords.select(
        *group_cols,
        F.col("leader.keyword").alias("hot_topic"),
        (-F.col("leader.deficit")).alias("occ_num"),
        "messages"
    )


def daily_tallies(
    records: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute `keyword_tallies` per event date, counting every record regardless of its response."""
    return keyword_tallies(
        weighted_topic_lists(records, [event_date()]), ["event_date"], stop_words
    )


def daily_keyword_counts(
    records: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute `keyword_counts` per event date."""
    return keyword_counts(
        weighted_topic_lists(records, [event_date()]), ["event_date"], stop_words
    )


def daily_hot_topics(
    records: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the most frequent keyword per event date."""
    return hot_topics(daily_tallies(records, stop_words), ["event_date"])
