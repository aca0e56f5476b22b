"""Tables of flattened metric rows, and the layout shared by the lake and the alert archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import HOUR, format_month, parse_time, format_plain_time
from gaugeline.records.metrics import METRIC_RECORD
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable, original

LAKE_PARTITION_COLUMNS = ("hostname", "month")
METRICS_UPSERT_OPTIONS = {"key": ["key"], "order": ["message_id"], "period": HOUR}
"""Keep the last logged message per key. Partitions are hourly because each sample is a row."""

_LAKE_COLUMNS = ("month", *METRIC_RECORD.columns, "ts")


def with_month(rows: DataFrame, timestamp: Column) -> DataFrame:
    """Prepend a ``month`` column and append a ``ts`` column, both formatted from ``timestamp``."""
    return rows.select(
        format_month(timestamp).alias("month"),
        "*",
        format_plain_time(timestamp).alias("ts"),
    )


def to_lake_rows(flat_metrics: DataFrame) -> DataFrame:
    """Convert flattened metric rows to the lake schema."""
    return with_month(flat_metrics.select(*METRIC_RECORD.columns), parse_time("time"))


def open_metrics_lake(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the Parquet metrics lake at ``path``, creating it if it does not exist."""
    columns = [(name, "string") for name in _LAKE_COLUMNS]
    return PartitionedTable.create(spark, path, columns, LAKE_PARTITION_COLUMNS)


def read_lake_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake as an external reader would, using only its root directory and schema."""
    schema = ", ".join(
        f"{name} string" for name in (*_LAKE_COLUMNS, original("hostname"))
    )
    rows = spark.read.schema(schema).parquet(path)
    return rows.withColumn("hostname", F.coalesce(original("hostname"), "hostname"))[
        _LAKE_COLUMNS
    ]


def open_keyed_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed metrics table at ``path``, creating it if it does not exist."""
    string_cols = [(name, "string") for name in (*METRIC_RECORD.columns, "key")]
    return KeyedTable.create(
        spark, path, [*string_cols, ("message_id", "bigint")], **METRICS_UPSERT_OPTIONS
    )
