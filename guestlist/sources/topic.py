"""Streaming sources for the topic, backed by Kafka or by files.

*Messages* have ``seq``, ``arrived_at`` and ``payload``. The *records* of a partitioned topic have a partition and an
offset instead of ``seq``; a `guestlist.streaming.consumer.Consumer` converts them to messages.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlist.schema import MESSAGE_SCHEMA, RECORD_SCHEMA
from guestlist.storage import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a Parquet file or directory as a batch DataFrame."""
    return _repartition_small_input(
        spark.read.schema(MESSAGE_SCHEMA).parquet(path), path
    )


def stream_file_messages(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet file or a directory of incoming Parquet files, oldest file first."""
    return _repartition_small_input(
        _read_file_stream(spark, path, MESSAGE_SCHEMA, files_per_trigger),
        path,
        files_per_trigger,
    )


def stream_file_records(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files that simulate a partitioned topic. Each partition's records must arrive in offset order."""
    return _read_file_stream(spark, path, RECORD_SCHEMA, files_per_trigger)


def kafka_options(
    brokers: str,
    topic: str,
    messages_per_trigger: int | None = None,
    group_id: str | None = None,
    consumer_options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka source options that read a topic from its earliest offsets. Progress is stored in the workspace.

    ``consumer_options`` are passed to the Kafka client and use its property names, such as ``security.protocol``.
    """
    client_config = {**(consumer_options or {}), "bootstrap.servers": brokers} | (
        {"group.id": group_id} if group_id else {}
    )
    options = {f"kafka.{name}": value for name, value in client_config.items()}
    if messages_per_trigger:
        options["maxOffsetsPerTrigger"] = str(messages_per_trigger)
    return options | {"subscribe": topic, "startingOffsets": "earliest"}


def stream_kafka_records(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath."""
    # With more tasks than topic partitions, Spark splits a busy partition's offset range across several tasks.
    reader = spark.readStream.format("kafka").options(
        minPartitions=spark.sparkContext.defaultParallelism, **options
    )
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to this library's record schema."""
    return records.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    pattern = files.escape_glob(path)
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
        parent, slash, name = pattern.rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
    return reader.parquet(pattern)


def _repartition_small_input(
    messages: DataFrame, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Repartition an input that may have fewer row groups than cores, since parsing costs more than the shuffle."""
    spark = messages.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (files_per_trigger or num_cores) < num_cores or files.size_bytes(
        spark, path
    ) < num_cores * _ROW_GROUP_BYTES
    return messages.repartition(num_cores, "seq") if is_small else messages
