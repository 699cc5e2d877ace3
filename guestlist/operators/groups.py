"""Group relationships: community detection by shared members and similarity search by topics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.functions.values import is_non_empty
from guestlist.operators.combine import join_skewed
from guestlist.operators.graphs import connected_components
from guestlist.operators.topics import group_topic_sets
from guestlist.session import pairs_per_block

_HASHES_PER_BAND = 5
_FALSE_NEGATIVE_RATE = 0.01


def find_group_communities(records: DataFrame) -> DataFrame:
    """Find communities of groups that are connected, directly or transitively, by shared regulars.

    A regular is a member with two or more RSVPs to a group. Each of a regular's groups is linked to the one with
    the lowest ID, so the number of edges is linear in the number of groups.
    """
    group_records = records.where(is_non_empty("group_id"))
    memberships = group_records.where(is_non_empty("mem_id")).groupBy(
        "group_id", "mem_id"
    )
    regulars = materialize(
        memberships.agg((F.min("id") < F.max("id")).alias("is_regular"))
        .where("is_regular")
        .drop("is_regular")
    )
    anchor_groups = regulars.groupBy("mem_id").agg(F.min("group_id").alias("home"))
    edges = join_skewed(regulars, anchor_groups, "mem_id").where(
        F.col("group_id") != F.col("home")
    )
    components = connected_components(
        edges.selectExpr("group_id AS a", "home AS b").distinct()
    )
    regular_counts = anchor_groups.groupBy(F.col("home").alias("group_id")).agg(
        F.count("*").alias("regulars")
    )
    groups = materialize(
        group_records.select("group_id")
        .distinct()
        .join(regular_counts, "group_id", "left")
        .join(components.withColumnRenamed("node", "group_id"), "group_id", "left")
        .withColumn("component", F.coalesce("component", "group_id"))
    )
    communities = groups.groupBy("component").agg(
        F.min("group_id").alias("community_id"),
        F.count("*").alias("community_groups"),
        F.coalesce(F.sum("regulars"), F.lit(0)).alias("community_regulars"),
    )
    return join_skewed(groups, communities, "component").drop("component", "regulars")


def find_similar_groups(
    records: DataFrame, min_percent: int = 70, min_topics: int = 5
) -> DataFrame:
    """Find pairs of groups whose topic sets have a Jaccard similarity of at least ``min_percent`` percent.

    Groups with identical topics are deduplicated into one set and are never missed. Other candidate pairs come from
    MinHash LSH, with enough bands for a false negative rate of 1% at the threshold and lower above it.
    The exact similarity is then computed for every candidate.
    """
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie between 0 and 100")
    groups = materialize(
        group_topic_sets(records).where(F.size("topics") >= min_topics)
    )
    topic_sets = groups.groupBy("topics").agg(
        F.min("group_id").alias("set_id"), _tile_count(groups).alias("tiles")
    )
    topic_sets = materialize(topic_sets)
    intersection_size = F.size(F.array_intersect("topics_a", "topics_b"))
    union_size = F.size("topics_a") + F.size("topics_b") - F.col("shared_topics")
    candidates = _find_candidate_pairs(topic_sets, min_percent).unionByName(
        topic_sets.selectExpr("set_id AS a", "set_id AS b")
    )
    for side in "ab":
        candidates = candidates.join(
            topic_sets.toDF(f"topics_{side}", side, f"tiles_{side}"), side
        )
    similar_pairs = (
        candidates.withColumn("shared_topics", intersection_size)
        .where(100 * F.col("shared_topics") >= min_percent * union_size)
        .withColumn("similarity", F.col("shared_topics") / union_size)
    )
    groups_by_set = groups.join(topic_sets, "topics").select(
        "set_id", _tile_id("group_id"), "group_id"
    )
    for side in "ab":
        tiled = similar_pairs.withColumn(
            f"tile_{side}", F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        )
        similar_pairs = tiled.join(
            groups_by_set.toDF(side, f"tile_{side}", f"member_{side}"),
            [side, f"tile_{side}"],
        )
    return similar_pairs.where(
        (F.col("a") != F.col("b")) | (F.col("member_a") < F.col("member_b"))
    ).select(
        F.least("member_a", "member_b").alias("group_a"),
        F.greatest("member_a", "member_b").alias("group_b"),
        "shared_topics",
        "similarity",
    )


def _find_candidate_pairs(topic_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the set ID pairs ``a`` < ``b`` that share an LSH bucket. Oversized buckets are split into tiles.

    Each topic sets one bit in its set's ``mask``. The Hamming distance between two masks is a lower bound on the
    number of topics the sets differ in, which prunes most false positives before the shuffle.
    """
    entries = materialize(_assign_lsh_buckets(topic_sets, min_percent / 100))
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("sets"), _tile_count(topic_sets).alias("tiles")
    )
    collisions = join_skewed(entries, bucket_sizes.where(F.col("sets") > 1), "bucket")
    tile_id = _tile_id("set_id")
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    set_summary = F.struct("set_id", "size", "mask")
    left = collisions.select("bucket", tile_id, all_tile_ids, set_summary).toDF(
        "bucket", "tile_a", "tile_b", "a"
    )
    right = collisions.select("bucket", all_tile_ids, tile_id, set_summary).toDF(
        "bucket", "tile_a", "tile_b", "b"
    )
    may_be_similar = f"{100 + min_percent} * bit_count(a.mask ^ b.mask) <= {100 - min_percent} * (a.size + b.size)"
    pairs = left.join(right, ["bucket", "tile_a", "tile_b"]).where(
        f"{may_be_similar} AND a.set_id < b.set_id"
    )
    return pairs.selectExpr("a.set_id AS a", "b.set_id AS b").distinct()


def _assign_lsh_buckets(topic_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and band, with the hash of the band's MinHash values as ``bucket``."""
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    min_hashes = (
        f"array_min(transform(hashes, h -> xxhash64(h, band, {row})))"
        for row in range(_HASHES_PER_BAND)
    )
    return (
        repartition_across_cores(topic_sets, "set_id")
        .selectExpr(
            "set_id",
            "size(topics) AS size",
            "transform(topics, topic -> xxhash64(topic)) AS hashes",
        )
        .selectExpr(
            "*",
            "aggregate(hashes, 0L, (mask, h) -> mask | shiftleft(1L, int(h & 63))) AS mask",
        )
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .selectExpr(
            f"xxhash64({', '.join(min_hashes)}) AS bucket", "set_id", "size", "mask"
        )
    )


def _tile_count(df: DataFrame) -> Column:
    """Return an aggregate for the number of tiles per key, sized so the cross join of two tiles fits in one block."""
    return F.ceil(F.count("*") / math.isqrt(pairs_per_block(df.sparkSession)))


def _tile_id(column_name: str) -> Column:
    return F.pmod(F.xxhash64(column_name), F.col("tiles")).alias("tile")
