"""Popularity, co-occurrence and centrality of full topic names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.functions.values import is_non_empty
from guestlist.functions.words import topic_names
from guestlist.operators.combine import union_all
from guestlist.operators.distinct import distinct_counts, reach_id_columns
from guestlist.operators.graphs import page_rank
from guestlist.operators.itemsets import find_frequent_itemsets


def group_topic_sets(records: DataFrame) -> DataFrame:
    """Return each group's latest ``topics`` as a sorted array, excluding groups without topics."""
    with_topics = records.where(
        is_non_empty("group_id") & F.col("group_topics").isNotNull()
    )
    # Shrink the input with a hash aggregate first; ``max_by`` on a string would otherwise sort the whole table.
    topic_lists = with_topics.groupBy("group_id", "group_topics").agg(
        F.max("seq").alias("seq")
    )
    topic_sets = topic_lists.groupBy("group_id").agg(
        topic_names(F.max_by("group_topics", "seq")).alias("topics")
    )
    return topic_sets.where(F.size("topics") > 0)


def topic_popularity(records: DataFrame) -> DataFrame:
    """Count the distinct RSVPs, groups, events and members per topic."""
    counts = distinct_counts(
        records, F.col("group_topics"), topic_names, reach_id_columns()
    )
    return counts.select(
        F.col("label").alias("topic"),
        "rsvp_count",
        "group_count",
        "event_count",
        "member_count",
    )


def topic_cooccurrence(records: DataFrame, min_groups: int = 2) -> DataFrame:
    """Return the topic pairs that co-occur in at least ``min_groups`` groups, with their lift."""
    baskets, n_groups = _build_baskets(records)
    singletons, pairs = find_frequent_itemsets(baskets, min_groups, max_size=2)

    def get_topic_counts(suffix: str) -> DataFrame:
        return singletons.select(
            F.col("items")[0].alias(f"topic_{suffix}"),
            F.col("weight").alias(f"groups_{suffix}"),
        )

    pair_counts = pairs.selectExpr(
        "items[0] AS topic_a", "items[1] AS topic_b", "weight AS both_groups"
    )
    lift = (
        F.col("both_groups").cast("double")
        * n_groups
        / (F.col("groups_a").cast("double") * F.col("groups_b"))
    )
    return (
        pair_counts.join(get_topic_counts("a"), "topic_a")
        .join(get_topic_counts("b"), "topic_b")
        .select(
            "topic_a",
            "topic_b",
            "both_groups",
            "groups_a",
            "groups_b",
            lift.alias("lift"),
        )
    )


def frequent_topic_sets(
    records: DataFrame,
    sizes: range = range(3, 5),
    min_groups: int = 3,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find topic sets listed by at least ``min_groups`` groups, with support >= ``1 / support_denominator``."""
    baskets, n_groups = _build_baskets(records)
    itemsets_by_size = find_frequent_itemsets(
        baskets, max(min_groups, -(-n_groups // support_denominator)), max(sizes)
    )
    return union_all(itemsets_by_size[size - 1] for size in sizes).select(
        F.array_join("items", ",").alias("topic_set"),
        F.size("items").alias("set_size"),
        F.col("weight").alias("group_count"),
        F.try_divide("weight", F.lit(n_groups)).alias("support"),
    )


def topic_centrality(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each topic's PageRank, weighting edges by the number of groups that list both topics.

    Edges are generated once per distinct topic list, so their number depends on the lengths of those lists and not
    on how many messages or groups share one.
    """
    baskets, _ = _build_baskets(records)
    exploded = baskets.select(F.explode("items").alias("source"), "items", "weight")
    # Zero-weight self-loops keep isolated topics in the graph.
    edges = (
        exploded.select("source", F.explode("items").alias("target"), "weight")
        .groupBy("source", "target")
        .agg(
            F.when(F.col("source") != F.col("target"), F.sum("weight"))
            .otherwise(0)
            .alias("weight")
        )
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "topic")


def _build_baskets(records: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct topic sets as ``items``, weighted by group count, and the number of groups with topics."""
    grouped = group_topic_sets(records).groupBy(F.col("topics").alias("items"))
    baskets = materialize(
        repartition_across_cores(grouped.agg(F.count("*").alias("weight")), "items")
    )
    return baskets, baskets.agg(F.sum("weight")).first()[0] or 0
