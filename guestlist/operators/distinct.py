"""Exact distinct counts of multiple ID columns, grouped by overlapping labels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.functions.values import null_if_empty
from guestlist.operators.combine import join_skewed


def reach_id_columns() -> dict[str, Column]:
    """Return the ID columns used for reach metrics, keyed by output column name."""
    return {
        "rsvp_count": F.col("id"),
        "event_count": null_if_empty("event_id"),
        "member_count": null_if_empty("mem_id"),
        "group_count": null_if_empty("group_id"),
    }


def distinct_counts(
    df: DataFrame,
    source: Column,
    get_labels: Callable[[Column], Column],
    id_columns: dict[str, Column],
) -> DataFrame:
    """Count the rows (``messages``) and the distinct non-null values of each of ``id_columns`` per ``label``.

    A row counts towards every label in the array ``get_labels(source)``, such as each topic in its topic list.
    Exploding every row by label would multiply the shuffle size. Most IDs occur with only one source, so they
    are pre-aggregated per source before the explode; only the remaining IDs are exploded individually.
    """
    # The row count is a synthetic ID of kind 0, never treated as shared across sources and weighted by its row count.
    count_names = ["messages", *id_columns]
    is_id = F.col("kind") > 0
    values = F.posexplode(
        F.array(F.hash(source).cast("string"), *id_columns.values())
    ).alias("kind", "value")
    occurrences = (
        df.select(source.alias("source"), values)
        .where(F.col("value").isNotNull())
        .groupBy("kind", "value", "source")
        .agg(F.when(is_id, 1).otherwise(F.count("*")).alias("weight"))
    )
    source_counts = occurrences.groupBy("kind", "value").agg(
        F.sum(F.when(is_id, F.col("weight"))).alias("sources")
    )
    shared_value = F.when(F.col("sources").isNotNull(), F.col("value")).alias(
        "shared_value"
    )
    per_source = (
        join_skewed(
            occurrences,
            source_counts.where(F.col("sources") > 1),
            ["kind", "value"],
            "left",
        )
        .groupBy("kind", shared_value, "source")
        .agg(F.sum("weight").alias("weight"))
    )
    per_label = (
        per_source.select(
            "kind",
            "shared_value",
            "weight",
            F.explode(get_labels(F.col("source"))).alias("label"),
        )
        .groupBy("label", "kind", "shared_value")
        .agg(
            F.when(F.col("shared_value").isNull(), F.sum("weight"))
            .otherwise(1)
            .alias("weight")
        )
    )
    counts = (
        F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)).alias(name)
        for kind, name in enumerate(count_names)
    )
    return per_label.groupBy("label").agg(*counts)
