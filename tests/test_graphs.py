"""Tests comparing graph and set operators with brute-force reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from guestlist.execution import materialize
from guestlist.operators import graphs
from guestlist.operators.graphs import connected_components, page_rank
from guestlist.operators.groups import find_similar_groups
from guestlist.operators.topics import frequent_topic_sets, topic_centrality
from guestlist.plans.expected_sql import with_shared_relations
from guestlist.plans.topics.queries import approx_similar_groups
from tests.builders import make_df, record
from tests.comparing import assert_same_rows, duckdb_rows


def make_group_topics_df(spark, topic_lists):
    rows = (
        record(seq, group_id=f"g{seq}", group_topics=",".join(names))
        for seq, names in enumerate(topic_lists)
    )
    return make_df(spark, "rsvp_archive", rows)


def all_similar_pairs(topic_sets):
    eligible_groups = sorted(
        (group_id, topics)
        for group_id, topics in topic_sets.items()
        if len(topics) >= 5
    )
    return {
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(eligible_groups, 2)
        if 10 * len(a & b) >= 7 * len(a | b)
    }


def assert_high_recall(result_df, expected):
    actual = list(map(tuple, result_df.collect()))
    assert len(actual) == len(set(actual))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected) > 0


@pytest.mark.usefixtures("small_limits")
def test_components_of_long_chain_star_and_isolated_pairs(spark):
    chain = list(range(300))
    star = list(range(1000, 1150))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    components = {}
    for row in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        components.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, components.values())) == [
        chain,
        star,
        [2000, 2001],
        [3000],
    ]


def test_components_do_not_depend_on_partition_count(spark, monkeypatch):
    edges_df = spark.createDataFrame(pairwise(range(200)), "a bigint, b bigint")
    repartition = type(edges_df).repartition
    for method in ("repartition", "repartitionById"):
        monkeypatch.setattr(type(edges_df), method, lambda df, *_: repartition(df, 13))
    rows = connected_components(edges_df).collect()
    assert (len(rows), len({row.component for row in rows})) == (200, 1)


def test_page_rank_redistributes_score_of_isolated_topics(spark):
    weights = {"a": {"b": 2, "c": 1}, "b": {"a": 2}, "c": {"a": 1}, "alone": {}}
    scores = dict.fromkeys(weights, 1 / 4)
    for _ in range(7):
        contributions = {
            topic: sum(
                scores[neighbor] * weight / sum(weights[neighbor].values())
                for neighbor, weight in edges.items()
            )
            for topic, edges in weights.items()
        }
        scores = {
            topic: 0.15 / 4 + 0.85 * (contributions[topic] + scores["alone"] / 4)
            for topic in weights
        }
    result_df = topic_centrality(
        make_group_topics_df(spark, ["ab", "ba", "ac", ["alone"]]), iterations=7
    )
    assert_same_rows(
        result_df,
        [(topic, len(weights[topic]), score) for topic, score in scores.items()],
    )


def test_page_rank_scales_partitions_with_edge_count(spark, monkeypatch):
    checkpoints = []

    def materialize_spy(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    pairs_df = spark.range(400 * 400).selectExpr(
        "id DIV 400 AS source", "id % 400 AS target"
    )
    result_df = page_rank(
        pairs_df.selectExpr("*", "int(source != target) AS weight"), iterations=2
    )
    assert_same_rows(result_df, [(node, 399, 1 / 400) for node in range(400)])
    assert checkpoints[-1].rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )


def test_frequent_itemsets_stay_tractable_when_groups_share_many_topics(spark):
    shared_topics = [f"t{i:02d}" for i in range(30)]
    topic_lists = [
        shared_topics,
        shared_topics,
        [*shared_topics[2:], "zz"],
        shared_topics[:4],
    ]
    counts = Counter(
        itemset
        for names in topic_lists
        for size in (3, 4)
        for itemset in combinations(names, size)
    )
    expected = [
        (",".join(itemset), len(itemset), n, n / 4)
        for itemset, n in counts.items()
        if n >= 3
    ]
    assert_same_rows(
        frequent_topic_sets(make_group_topics_df(spark, topic_lists)), expected
    )


@pytest.mark.usefixtures("small_limits")
def test_similar_groups_when_one_third_have_identical_topics(spark):
    rng = Random(3)
    names = [f"t{i}" for i in range(12)]
    topic_lists = [
        names[:8] if i % 3 == 0 else rng.sample(names, rng.randrange(3, 12))
        for i in range(150)
    ]
    expected = all_similar_pairs(
        {f"g{i}": set(topics) for i, topics in enumerate(topic_lists)}
    )
    assert_high_recall(
        find_similar_groups(make_group_topics_df(spark, topic_lists)), expected
    )


def test_similar_groups_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = with_shared_relations(
        "-- uses: group_listings\nSELECT group_id, list(topic) FROM group_listings GROUP BY 1"
    )
    topic_sets = {
        group_id: set(topics)
        for group_id, topics in map(dict.values, duckdb_rows(data_dir, sql))
    }
    assert_high_recall(
        approx_similar_groups(spark, data_dir), all_similar_pairs(topic_sets)
    )
