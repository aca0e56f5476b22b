"""Recorded tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline.records.metrics import REPORTED_MEASURES

_POSITION_SCHEMA = "message_id bigint, poll_no int, received_at timestamp"
_STORED_METRIC_COLUMNS = ("row_key", "hostname", "sample_time", *REPORTED_MEASURES)

SCHEMAS = {
    "metric_messages": f"{_POSITION_SCHEMA}, sender string, payload string",
    "access_messages": f"{_POSITION_SCHEMA}, web_server string, payload string",
    "alert_messages": f"{_POSITION_SCHEMA}, payload string",
    "access_lines": "line_id bigint, web_server string, line string",
    "sensor_lines": "line_id bigint, device string, line string",
    "collector_records": (
        "record_id bigint, record_tag string, emitted_at timestamp, payload string"
    ),
    "stored_metrics": ", ".join(f"{name} string" for name in _STORED_METRIC_COLUMNS),
    "alert_rules": (
        "rule_id bigint, measure_name string, comparison string, threshold double,"
        " window_minutes int, slide_minutes int, host_prefix string"
    ),
    "host_incidents": (
        "incident_id bigint, hostname string, started_at timestamp, ended_at timestamp,"
        " fault string"
    ),
    "visitor_labels": "host string, is_robot boolean, held_out boolean",
}

# Maps recorded column names to the live source and sink names that the jobs expect.
_LIVE_COLUMN_NAMES = {
    "web_server": "sender",
    "device": "sender",
    "row_key": "key",
    "sample_time": "time",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table, renaming its columns to match the live sources."""
    df = spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))
    return df.withColumnsRenamed(_LIVE_COLUMN_NAMES)


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write rows from a live source to a new recorded table."""
    recorded_cols = StructType.fromDDL(SCHEMAS[name]).names
    live_cols = [_LIVE_COLUMN_NAMES.get(column, column) for column in recorded_cols]
    df.select(live_cols).toDF(*recorded_cols).write.parquet(_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a recorded table in a single micro-batch, or ``batch_bytes`` of files per trigger."""
    path = _table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]").withColumnsRenamed(
        _LIVE_COLUMN_NAMES
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
