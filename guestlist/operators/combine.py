"""Union and join helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_skewed(
    skewed_df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may contain a hot key, with an aggregate that has one row per key.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, which an
    aggregate on the join key does not. The rebalance hint adds that shuffle and also gives Spark the aggregate's
    actual size, so it can decide whether to broadcast it.
    """
    return skewed_df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )
