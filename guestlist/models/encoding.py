"""Target encoding: represents an ID by the smoothed mean label of its training rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.operators.combine import join_skewed


def epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    return round(
        (timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)).timestamp()
        * 1000
    )


def with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, prior: float, strength: float
) -> DataFrame:
    """Add ``<key>_mean``: the mean ``label`` of the key's training rows, smoothed towards ``prior``.

    ``strength`` is the weight of the prior as a number of rows. Null and unseen keys get the prior itself.
    Labeled rows are treated as training rows and excluded from their own mean (leave-one-out) to prevent
    target leakage.
    """
    totals = train_df.groupBy(key).agg(
        F.sum("label").alias("label_sum"), F.count("label").alias("label_count")
    )
    loo_sum = F.col("label_sum") - F.coalesce("label", F.lit(0))
    loo_count = F.col("label_count") - F.col("label").isNotNull().cast("int")
    mean = F.coalesce(
        (loo_sum + strength * prior) / (loo_count + strength), F.lit(prior)
    )
    return join_skewed(df, totals, key, "left").select(
        *df.columns, mean.alias(f"{key}_mean")
    )
