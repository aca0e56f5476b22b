"""Streaming sources for directories of shipped log files.

Spark picks up new files but not lines appended to files it has read, so ship logs on rotation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.tables import SCHEMAS

# By default Spark would silently skip a file that is shipped a week after it was last modified.
_READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all lines of the text files in ``<folder>/<machine>/``.

    Returns ``line``, the machine name as ``sender``, and a null ``line_id``. IDs are assigned when
    the lines are published to a topic.
    """
    lines_df = spark.readStream.options(**_READ_ALL_FILES_OPTIONS).text(folder)
    parent_dir = F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*\z", 1)
    return lines_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.url_decode(F.replace(parent_dir, F.lit("+"), F.lit("%2B"))).alias("sender"),
        F.col("value").alias("line"),
    )


def stream_tagged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON lines with ``record_id``, ``record_tag``, ``emitted_at`` and ``payload``."""
    reader = spark.readStream.schema(SCHEMAS["collector_records"])
    return reader.options(**_READ_ALL_FILES_OPTIONS).json(folder)
