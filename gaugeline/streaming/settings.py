"""Spark SQL settings for streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gaugeline.session import TIMESTAMP_PUSHDOWN_SETTINGS
from gaugeline.storage import Storage

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"

# AQE would coalesce a small batch into one task, which would write every host's files serially.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}

_REQUIRED_SETTINGS = {
    # By default Spark filters late events with the previous batch's watermark to support chained
    # aggregations. No job here chains them, so the watermark can apply without that one-batch lag.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
}
_DEFAULT_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch is cached only briefly, and compressing it costs nearly as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Measured in bytes of compressed input.
_BATCH_BYTES_PER_CORE = 128 << 20


def get_streaming_settings(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return the required streaming settings, plus defaults that the session config can override."""
    local_settings = (
        _LOCAL_DISK_SETTINGS if Storage(spark, checkpoint_path).is_local else {}
    )
    defaults = (_DEFAULT_SETTINGS | local_settings).items()
    return {
        name: spark.conf.get(name, value) for name, value in defaults
    } | _REQUIRED_SETTINGS


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size in bytes that keeps all cores busy but is small enough to cache."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings to a session, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
