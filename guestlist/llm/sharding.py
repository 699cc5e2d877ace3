"""Assign rows to shards by hierarchical weighted rendezvous hashing, using only Spark expressions.

Each row is routed from the root to a region, a rack and a shard. At each level, every child scores ``ln(u) / weight``,
where ``u`` comes from a hash of the row's key and the child's name, and the highest score is selected (CRUSH straw
buckets; Weil et al., 2006). A child is thus selected in proportion to its weight, and its score is independent of its
siblings. When weights change, a row can therefore only leave a subtree that lost weight or enter one that gained some.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.llm.frames import (
    nest_columns,
    broadcast_if_small,
    column,
    unnest_columns,
)
from guestlist.session import rows_per_task, shuffle_partition_count

_TREE_DEPTH = 3
_SLICES_PER_SHARD = 4096


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum over its shards; a weight of 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``n_shards - 1``, filling racks and regions sequentially."""
    racks = (shard_id // shards_per_rack for shard_id in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def expanded(
    tree: Sequence[Shard], n_shards: int = 1, shards_per_rack: int = 5
) -> list[Shard]:
    """Return ``tree`` plus ``n_shards`` shards of weight 1 in a new region, so rows move only to the new shards."""
    next_id = max(shard.number for shard in tree) + 1
    return [
        *tree,
        *(
            Shard(f"expansion-{next_id}", f"rack-{n // shards_per_rack}", next_id + n)
            for n in range(n_shards)
        ),
    ]


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key_col: str = "doc_id",
    shard_col: str = "shard",
) -> DataFrame:
    """Add each row's shard number, which depends only on the key and the tree. Requires no shuffle.

    Rows with equal keys, including null, share a shard, so keying by text co-locates duplicates. Adding a shard with
    `expanded` moves rows only to that shard. Adding one to an existing rack also moves some rows to the rest of its
    region, but none between the other regions. An existing ``shard_col`` column is overwritten.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )
    routed_df, nodes = nest_columns(
        df, key=F.xxhash64(column(key_col).cast("string")), node=F.lit(0)
    ), [()]
    for level in range(1, _TREE_DEPTH + 1):
        weights = Counter()
        for shard in sorted(tree):
            weights[shard[:level]] += shard.weight
        weights = +weights
        routed_df, nodes = routed_df.withColumn(
            "node", _select_weighted_child(nodes, weights)
        ), list(weights)
    return unnest_columns(
        routed_df,
        **{shard_col: F.lit([shard_id for *_, shard_id in nodes])[F.col("node")]},
    )


def _select_weighted_child(parents: list[tuple], weights: dict[tuple, float]) -> Column:
    """Return the index in ``weights`` of the child of ``parents[node]`` with the highest score for ``key``."""
    children_by_parent = {parent: [] for parent in parents}
    for index, (path, weight) in enumerate(weights.items()):
        fields = {
            "seed": F.xxhash64(*map(F.lit, path)),
            "weight": F.lit(float(weight)),
            "place": F.lit(index),
        }
        children_by_parent[path[:-1]].append(
            F.struct(*(value.alias(name) for name, value in fields.items()))
        )
    children = F.array(
        *(F.array(*siblings) for siblings in children_by_parent.values())
    )[F.col("node")]
    scores = []
    for position in range(max(map(len, children_by_parent.values()))):
        child = F.get(children, position)
        uniform = (
            F.shiftrightunsigned(F.xxhash64("key", child["seed"]), 11) + 1
        ) / float(1 << 53)
        scores.append(
            F.struct(
                (F.log(uniform) / child["weight"]).alias("draw"),
                child["place"].alias("place"),
            )
        )
    # Parents with fewer children get null scores for the missing positions, which sort lowest and are never selected.
    return F.array_max(F.array(*scores))["place"]


def assign_slots(
    df: DataFrame, order_cols: Sequence[str] = ("doc_id",), shard_col: str = "shard"
) -> DataFrame:
    """Add a ``slot`` that numbers each shard's rows consecutively from 0, in a deterministic pseudorandom order.

    Rows are ordered by a hash of ``order_cols``, with ties broken arbitrarily. No task sorts a whole shard: each shard
    is split into thousands of slices, which are numbered independently and offset by the sizes of the preceding slices.
    A slice that exceeds ``spark.guestlist.rowsPerTask``, for example because of many ties, is further split by input
    partition; only then does the order depend on the partitioning.
    """
    sort_key = F.struct(*map(column, order_cols))
    slice_keys = ["shard", "part", "origin"]
    slice_id = F.pmod(F.xxhash64(sort_key), F.lit(_SLICES_PER_SHARD))
    sliced_df = materialize(
        nest_columns(
            df,
            shard=column(shard_col),
            part=slice_id,
            origin=F.spark_partition_id(),
            order=sort_key,
        )
    )
    skewed_slices = (
        sliced_df.groupBy("shard", "part")
        .count()
        .where(F.col("count") > rows_per_task(df.sparkSession))
    )
    sliced_df = sliced_df.join(
        broadcast_if_small(materialize(skewed_slices), 48), ["shard", "part"], "left"
    )
    sliced_df = sliced_df.withColumn(
        "origin", F.when(F.col("count").isNull(), 0).otherwise(F.col("origin"))
    )
    offset_window = (
        Window.partitionBy("shard")
        .orderBy("part", "origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("count").over(offset_window), F.lit(0)).alias("shift")
    offsets = sliced_df.groupBy(*slice_keys).count().select(*slice_keys, offset)
    row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(F.xxhash64("order"), "order")
    )
    return unnest_columns(
        sliced_df.withColumn("number", row_number).join(offsets, slice_keys),
        slot=F.col("shift") + F.col("number") - 1,
    )


def write_shards(df: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write ``df`` to a new Parquet directory, partitioned by shard and sorted by ``slot`` within and across files."""
    sort_cols = [column(shard_col), F.col("slot")]
    sorted_df = df.repartitionByRange(
        shuffle_partition_count(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df.write.partitionBy(shard_col).parquet(path)
