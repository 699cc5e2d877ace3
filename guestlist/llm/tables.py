"""Readers for the corpus tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlist.storage import files

_ROW_GROUP_BYTES = 128 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file would be read by one task, so it is repartitioned across all cores. Text processing costs
    more than the shuffle.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    is_small_file = (
        files.is_file(spark, path) and files.size_bytes(spark, path) < _ROW_GROUP_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_small_file
        else docs
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
