"""Execution helpers for checkpointing, caching, repartitioning and running concurrent actions."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from guestlist.session import overridden, shared_checkpoint_dir, shuffle_partition_count

# Compressing a cache costs more than it saves if it is read only a few times.
_TEMP_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Let each task keep this many bucket files open, to avoid sorting all its rows by bucket first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
# Flush every row and disable dictionaries and statistics, which retain values, so open writers buffer no rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_bucketed(df: DataFrame, bucket_key: str) -> DataFrame:
    """Like `materialize`, but write bucketed files. Intended for large, already compressed rows.

    A subsequent `repartition_across_cores` on ``bucket_key`` needs no shuffle.
    """
    spark = df.sparkSession
    table_name = f"guestlist_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet")
        .options(**_LARGE_ROW_WRITE_OPTIONS)
        .bucketBy(shuffle_partition_count(spark), bucket_key)
    )
    with overridden(spark, _UNSORTED_WRITE_CONF):
        writer.saveAsTable(
            table_name, path=f"{shared_checkpoint_dir(spark)}/{table_name}"
        )
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame has already resolved the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that multiplies the row count.

    Adaptive query execution sizes partitions by bytes, and would otherwise run such a step in only a few tasks.
    """
    return df.repartition(shuffle_partition_count(df.sparkSession), *keys)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with overridden(df.sparkSession, _TEMP_CACHE_CONF):
        try:
            yield df.persist()
        finally:
            df.unpersist()
