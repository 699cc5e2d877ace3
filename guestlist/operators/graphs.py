"""Connected components and PageRank on DataFrames of edges."""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import cached, materialize
from guestlist.operators.combine import join_skewed
from guestlist.session import overridden, rows_per_task

_ITERATIONS_PER_CHECKPOINT = 5
_LINKS_PER_ROW = 1_000
# Below this edge count, a separate partition is not worth the overhead.
_MIN_EDGES_PER_PARTITION = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Edges are hashed evenly into partitions of
    bounded size, regardless of node degree. Nodes connected within a partition are merged, and the graph is rebuilt
    on the merged nodes. It shrinks by a constant factor per step, even for long chains, until it fits one partition.
    """
    spark, mappings = edges.sparkSession, []
    for step in itertools.count():
        edges = materialize(edges)
        num_edges = edges.count()
        cores = (
            min(
                spark.sparkContext.defaultParallelism,
                num_edges // _MIN_EDGES_PER_PARTITION,
            )
            if step == 0
            else 1
        )
        num_partitions = max(1, cores, math.ceil(num_edges / rows_per_task(spark)))
        mappings.append(
            materialize(_merge_local_components(edges, num_partitions, step))
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, mappings[-1])
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _merge_local_components(
    edges: DataFrame, num_partitions: int, step: int
) -> DataFrame:
    """Map each node to the node with the lowest random rank that it is connected to within any edge partition."""

    def find_roots(partition: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([partition["a"], partition["b"]], ignore_index=True)
        nodes = pd.Index(
            endpoints[
                np.argsort(np.concatenate([partition["rank_a"], partition["rank_b"]]))
            ].unique()
        )
        a, b = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(step)) for endpoint in "ab"}
    )
    partition_id = F.pmod(
        F.xxhash64("a", "b", F.lit(step)), F.lit(num_partitions)
    ).cast("int")
    partitioned = ranked.withColumn("share", partition_id).repartitionById(
        num_partitions, "share"
    )
    roots = partitioned.groupBy("share").applyInPandas(
        find_roots, f"node {node_type}, root {node_type}"
    )
    return roots.groupBy("node").agg(
        F.min_by("root", F.xxhash64("root", F.lit(step))).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, dropping self-loops."""
    for endpoint in "ab":
        edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    cross_edges = edges.where(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    ``links`` must have ``source``, ``target`` and ``weight`` columns, both directions of every link, and a
    zero-weight self-loop on every node. Isolated nodes distribute their score evenly across all nodes. They all
    have the same score, so their contribution is computed analytically, avoiding a global aggregation per iteration.
    """
    spark = links.sparkSession
    links = materialize(links)
    totals = links.groupBy("source").agg(
        F.sum("weight").alias("total"), (F.count("*") - 1).alias("neighbours")
    )
    num_nodes, num_isolated, num_links = totals.selectExpr(
        "count(*)", "count_if(neighbours = 0)", "sum(neighbours)"
    ).first()
    num_rows = num_nodes + (num_links or 0)
    cores = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_EDGES_PER_PARTITION
    )
    num_partitions = max(cores, 1 + num_rows // rows_per_task(spark))
    adjacency = materialize(_build_adjacency_lists(links, totals))
    uniform_score = base_score = 1 / max(num_nodes, 1)
    # The links are cached and partitioned by source, so each iteration only shuffles partial score sums. Disable AQE:
    # all sizes are already known, and replanning after each of these short stages would take longer than running it.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with overridden(spark, static_plan_conf), cached(
        adjacency.repartition(num_partitions, "source")
    ) as adjacency:
        scores = (
            adjacency.select("source")
            .distinct()
            .withColumn("score", F.lit(uniform_score))
        )
        for iteration in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * num_isolated * base_score
            ) * uniform_score
            contributions = adjacency.join(
                scores.hint("shuffle_hash"), "source"
            ).selectExpr("score", "inline(outlets)")
            score = F.expr(f"{base_score!r}D + {damping!r}D * sum(score * share)")
            scores = contributions.groupBy("target").agg(score).toDF("source", "score")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return totals.join(scores, "source").select(
        F.col("source").alias("node"), "neighbours", "score"
    )


def _build_adjacency_lists(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Collect each source's targets and normalized weights, splitting high-degree nodes into rows of bounded size."""
    salt = F.pmod(
        F.xxhash64("target"), 1 + F.floor(F.col("neighbours") / _LINKS_PER_ROW)
    ).alias("row")
    out_link = F.struct(
        "target", F.coalesce(F.try_divide("weight", "total"), F.lit(0.0)).alias("share")
    )
    return (
        join_skewed(links, totals, "source")
        .groupBy("source", salt)
        .agg(F.collect_list(out_link).alias("outlets"))
    )
