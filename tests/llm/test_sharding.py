"""Test shard balance, data movement and slot assignment for the weighted hash tree."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from guestlist.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    expanded,
    build_uniform_tree,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    with_conflicting_columns,
)

NUM_ROWS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    sharded = assign_shards(
        assign_shards(spark.range(NUM_ROWS), old_tree, "id", "old"),
        new_tree,
        "id",
        "new",
    )
    return {
        (old, new): count
        for old, new, count in sharded.where("old != new")
        .groupBy("old", "new")
        .count()
        .collect()
    }


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(spark):
    tree = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 7, 2),
        Shard("west", "a", 3, 4),
    ]
    sharded = assign_shards(
        spark.range(NUM_ROWS), [*tree, Shard("drained", "a", 4, 0)], "id"
    )
    sizes = dict(sharded.groupBy("shard").count().collect())
    assert sizes == pytest.approx(
        {shard.number: NUM_ROWS * shard.weight / 10 for shard in tree}, rel=0.05
    )


@pytest.mark.parametrize(
    "tree",
    [build_uniform_tree(40), expanded(build_uniform_tree(13), 7)],
    ids=["even", "grown before"],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, tree):
    move_counts = count_shard_moves(spark, tree, expanded(tree))
    assert {new for _, new in move_counts} == {len(tree)}
    assert sum(move_counts.values()) == pytest.approx(
        NUM_ROWS / (len(tree) + 1), rel=0.1
    )


def test_data_movement_is_limited_to_reweighted_subtrees(spark):
    tree = build_uniform_tree(40)
    reweighted = [tree[0]._replace(weight=1.5), tree[1]._replace(weight=0.5), *tree[2:]]
    moves_from_downweighted = {(1, new) for new in (0, 2, 3, 4)}
    moves_to_upweighted = {(old, 0) for old in (1, 2, 3, 4)}
    assert (
        set(count_shard_moves(spark, tree, reweighted[::-1]))
        == moves_from_downweighted | moves_to_upweighted
    )
    assert all(
        tree[new].region == tree[0].region
        for _, new in count_shard_moves(spark, tree, [reweighted[0], *tree[1:]])
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        make_corpus_df(
            spark, [*EDGE_CASE_ROWS, *((doc_id, "copy") for doc_id in range(300))]
        )
    )
    sharded = assign_shards(docs, build_uniform_tree(3), key_col="text")
    rows, repartitioned_rows = (
        assign_slots(df, ["doc_id", "text"]).collect()
        for df in (sharded, sharded.repartition(5))
    )
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    assert len({row.shard for row in rows if row.text == "copy"}) == 1
    assert len(rows) == 300 + len(EDGE_CASE_ROWS) and set(rows) == set(
        repartitioned_rows
    )
    assert_conflicting_columns_preserved(rows)


@pytest.mark.usefixtures("small_limits")
def test_slots_are_contiguous_with_skewed_key(spark):
    skewed = spark.range(900, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0 AS shard"
    )
    assert sorted(row.slot for row in assign_slots(skewed).collect()) == list(
        range(900)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_slots(
            assign_shards(spark.range(500).toDF("doc_id"), build_uniform_tree(2))
        ),
        str(tmp_path / "out"),
    )
    slots = [
        pq.read_table(tmp_path / f"out/shard={shard}")["slot"].to_pylist()
        for shard in (0, 1)
    ]
    assert slots == [list(range(len(slots[0]))), list(range(500 - len(slots[0])))]


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, -1)], build_uniform_tree(1) * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(make_corpus_df(spark, []), tree)
