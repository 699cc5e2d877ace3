"""SparkSession creation and library configuration."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.guestlist.rowsPerTask"
PAIRS_PER_BLOCK = "spark.guestlist.pairsPerBlock"
SNAPSHOT_EVERY = "spark.guestlist.snapshotEvery"

# For writes to many directories. Creating one is expensive even for little data, so avoid coalescing small partitions.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    app_name: str = "guestlist",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Settings not specified here are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks. Does not affect results."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def pairs_per_block(spark: SparkSession) -> int:
    """Return the maximum number of comparisons per join key before it is split. Does not affect results."""
    return int(spark.conf.get(PAIRS_PER_BLOCK, "65536"))


def snapshot_interval(spark: SparkSession) -> int:
    """Return the number of deliveries between keyed table compactions. Does not affect results."""
    return max(1, int(spark.conf.get(SNAPSHOT_EVERY, "360")))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not size: the configured value, at least one per core.

    In local mode, Spark's default of 200 is ignored because it is far too high for a single machine.
    """
    config_key = "spark.sql.shuffle.partitions"
    configured = (
        spark.conf.get(config_key, None)
        if _is_local_mode(spark)
        else spark.conf.get(config_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(configured or 0))


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core unless already configured. Spark defaults to one per directory."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor reaches: ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="guestlist-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
