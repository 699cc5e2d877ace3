"""Recommends groups to members based on the responses of similar members."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.functions.times import parse_iso_timestamp_ms
from guestlist.functions.values import is_non_empty
from guestlist.models.encoding import epoch_ms
from guestlist.operators.combine import join_skewed
from guestlist.operators.ranking import top_per_group
from guestlist.operators.timeline import Timeline, sum_before
from guestlist.schema import CITY_COLUMNS
from guestlist.session import rows_per_task

# Pseudo-count added to every audience size to shrink the scores of small audiences towards zero.
_SHRINKAGE = 20


def recommend_groups(records: DataFrame, cutoff: datetime, limit: int = 5) -> DataFrame:
    """Return the top groups that each member has not responded to, using only responses before ``cutoff``.

    A member's home group is the one they respond to most. It assigns them to three audiences: members with the
    same home group, members with a home group in the same city, and all members. A group's score is the highest
    fraction of any of these audiences that has responded to it. The best unseen groups therefore rank within the
    top ``limit`` plus the member's group count in an audience's ranking, so only those candidates need scoring.
    """
    memberships = materialize(_memberships(records, cutoff))
    members = materialize(_build_member_profiles(memberships, limit))
    rankings = _build_home_rankings(memberships, members)
    candidates = join_skewed(_explode_ranks(members), rankings, ["home", "rank"])
    unseen = candidates.join(memberships, ["mem_id", "group_id"], "left_anti")
    recommendations = top_per_group(
        unseen, ["mem_id"], [F.desc("score"), "group_id"], limit
    )
    return recommendations.select("mem_id", "place", "group_id", "score")


def _memberships(records: DataFrame, cutoff: datetime) -> DataFrame:
    train_df = records.where(
        is_non_empty("mem_id")
        & is_non_empty("group_id")
        & (parse_iso_timestamp_ms("mtime") < epoch_ms(cutoff))
    )
    city = F.max_by(F.xxhash64(*CITY_COLUMNS), "seq").alias("city")
    return train_df.groupBy("mem_id", "group_id").agg(
        F.count("*").alias("answers"), city
    )


def _build_member_profiles(memberships: DataFrame, limit: int) -> DataFrame:
    """Compute each member's ``home`` group and the ranking ``depth`` needed to cover ``limit`` unseen groups."""
    home = F.max(F.struct("answers", F.struct("group_id", "city").alias("home")))[
        "home"
    ]
    return memberships.groupBy("mem_id").agg(
        home.alias("home"), (limit + F.count("*")).alias("depth")
    )


def _build_home_rankings(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Merge each home group's audience rankings by score, up to the maximum depth its members need."""
    audience = F.expr(
        "explode(array('everyone', 'city ' || home.city, 'group ' || home.group_id))"
    )
    home_groups = members.groupBy("home").agg(
        F.count("*").alias("members"), F.max("depth").alias("depth")
    )
    audiences = home_groups.withColumn("audience", audience)
    sizes = audiences.groupBy("audience").agg(
        (F.sum("members") + _SHRINKAGE).alias("size")
    )
    counts = (
        memberships.join(members, "mem_id")
        .withColumn("audience", audience)
        .groupBy("audience", "group_id")
        .count()
    )
    scores = join_skewed(counts, sizes, "audience").selectExpr(
        "audience", "group_id", "count / size AS score"
    )
    candidates = join_skewed(
        _explode_ranks(audiences),
        _rank_groups(scores, "audience"),
        ["audience", "rank"],
    )
    return _rank_groups(
        candidates.groupBy("home", "group_id").agg(F.max("score").alias("score")),
        "home",
    )


def _rank_groups(scores: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``rank`` within ``key``. Uses `Timeline` for skew: the global audience contains every group."""
    sort_keys = {
        "deficit": (-F.col("score") * 2**62).cast("bigint"),
        "lot": F.xxhash64("group_id"),
    }
    with_sort_keys = materialize(scores.withColumns(sort_keys))
    ranked = Timeline.of(with_sort_keys, key, *sort_keys).scan(
        with_sort_keys, rank=sum_before(F.lit(1))
    )
    return ranked.select(key, "rank", "group_id", "score")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rank`` below its ``depth``, splitting large ranges across tasks."""
    chunk_size = rows_per_task(df.sparkSession)
    chunks = df.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.col("depth") - 1, F.lit(chunk_size)))
    )
    ranks = F.sequence("rank", F.least(F.col("rank") + chunk_size, "depth") - 1)
    return repartition_across_cores(chunks, *chunks.columns).withColumn(
        "rank", F.explode(ranks)
    )
