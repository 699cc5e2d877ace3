"""Queries over the keywords in group topics."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.jobs import hot_topics, serving
from guestlist.operators import keyword_reports, keywords, sketches
from guestlist.sources import datasets
from guestlist.storage.workspace import Workspace


def daily_hot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: rebuild the table of each event date's most frequent keyword from the text archive."""
    workspace = Workspace.scratch(spark)
    table = hot_topics.refresh_from_text(
        workspace, datasets.unpack_archive(workspace, data_dir)
    )
    return table.select("event_date", "hot_topic", "occ_num")


def serve_daily_hot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's daily hot topics and read them through the view ``daily_hot_topic_keyword``."""
    workspace = Workspace.scratch(spark)
    hot_topics.replace_hot_topics(
        workspace, keywords.daily_hot_topics(datasets.archive(spark, data_dir))
    )
    return serving.register_hot_topics(workspace)


def messages_to_hot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full pipeline in one batch run: raw messages, archive, daily hot topics, serving view."""
    workspace = Workspace.scratch(spark)
    table = hot_topics.backfill(workspace, datasets.messages(spark, data_dir))
    serving.register_hot_topics(workspace)
    return table.drop("rowkey")


def hot_topic_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the older archive's hot topics from the newer text files; report which dates changed."""
    workspace = Workspace.scratch(spark)
    refresh = hot_topics.IncrementalRefresh(
        workspace, datasets.archive(spark, data_dir)
    )
    refresh.take(datasets.unpack_archive(workspace, data_dir))
    return refresh.changes()


def topic_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived messages per event start time and topic list, labelled with the event date."""
    return keywords.topic_list_counts(datasets.archive(spark, data_dir))


def daily_topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect topic lists and their message counts into one record per event date."""
    return keywords.daily_topic_lists(datasets.archive(spark, data_dir))


def daily_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each keyword per event date."""
    return keywords.daily_keyword_counts(datasets.archive(spark, data_dir))


def daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per event date, with their share of the daily total."""
    return keyword_reports.daily_top_keywords(datasets.archive(spark, data_dir))


def city_weekly_hot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keyword per city and event week."""
    return keyword_reports.city_weekly_hot_topics(datasets.archive(spark, data_dir))


def hot_topic_by_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's hot topic, weighted by expected attendance instead of message count."""
    return keyword_reports.hot_topics_by_attendance(datasets.archive(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing keywords per event day, relative to the previous seven days."""
    return keyword_reports.trending_keywords(datasets.archive(spark, data_dir))


def hot_topic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's streaks of consecutive event days with the same hot topic."""
    return keyword_reports.hot_topic_streaks(datasets.archive(spark, data_dir))


def dropped_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tokens dropped by the keyword filter, and on how many dates they outnumber the hot topic."""
    return keyword_reports.dropped_tokens(datasets.archive(spark, data_dir))


def city_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive keywords per city, down-weighting those common across cities."""
    return keyword_reports.distinctive_keywords(datasets.archive(spark, data_dir))


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's keywords with a share of at least 1%, using memory independent of vocabulary size."""
    return sketches.find_keyword_heavy_hitters(datasets.archive(spark, data_dir))


def hot_topic_replay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate lines from restarts inflate each date's hot topic count or change its hot topic."""
    return keyword_reports.compare_deduplicated_hot_topics(
        datasets.archive_lines(spark, data_dir)
    )
