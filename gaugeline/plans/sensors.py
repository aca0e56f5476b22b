"""Analysis of sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.reports.sensors import find_state_runs
from gaugeline.sources.tables import read_table


def sensor_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive readings with the same state into runs."""
    return find_state_runs(read_table(spark, data_dir, "sensor_lines"))
