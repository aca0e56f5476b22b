"""Sensor records: JSON lines with a ``date`` and the sensor state in ``main``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import parse_time
from gaugeline.records.layout import RecordLayout

SENSOR_RECORD = RecordLayout.flat("date", "main")


def parse_sensor_readings(df: DataFrame, source: str = "line") -> DataFrame:
    """Add ``main`` and a nullable ``event_time``, keeping only records with a non-empty ``main``."""
    return (
        SENSOR_RECORD.flatten(df, source=source)
        .filter(F.col("main") != "")
        .select(*df.columns, parse_time("date").alias("event_time"), "main")
    )
