"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugeline.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's default timestamp encoding (INT96) has no Parquet statistics for predicate pushdown.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_DEFAULT_SETTINGS = {
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # JSON compresses so well that a few megabytes of a file take seconds to parse.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "gaugeline",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session, in local mode if ``local_cores`` is set, else on the configured master."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "8g")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors must be able to access.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is not None:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back for reuse.

    The files survive executor loss and are deleted when the application exits. Their size is also
    known, so Spark broadcasts the result in a join only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "rows")
    rows.write.parquet(path)
    Storage(spark, path).remove_at_exit(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(materialized: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must not be read again."""
    path = _materialized_paths.pop(materialized)
    Storage(materialized.sparkSession, path).remove(path)


def materialize_and_measure(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
