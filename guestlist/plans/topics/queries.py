"""Queries on full topic names."""

from pyspark.sql import DataFrame, SparkSession

from guestlist.operators import groups, topics
from guestlist.sources import datasets


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSVPs, groups, events and members for each topic name."""
    return topics.topic_popularity(datasets.archive(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic pairs that co-occur in groups, with their lift."""
    return topics.topic_cooccurrence(datasets.archive(spark, data_dir))


def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or four topics across groups."""
    return topics.frequent_topic_sets(datasets.archive(spark, data_dir))


def topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's PageRank in the topic co-occurrence graph."""
    return topics.topic_centrality(datasets.archive(spark, data_dir))


def approx_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of groups with near-identical topic sets, without an all-pairs comparison."""
    return groups.find_similar_groups(datasets.archive(spark, data_dir))
