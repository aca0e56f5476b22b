"""Shared helpers for reading corpus tables and identifying documents."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.streaming.settings import session_settings

IDENTITY_COLUMNS = ["place", "version"]
"""Document sort key: id (nulls last), with a hash of the text as the tiebreaker.

Rows with the same id and text are treated as the same document.
"""

_NULL_ID_SORT_KEY = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def identity_columns() -> list[Column]:
    """Build the column expressions for ``IDENTITY_COLUMNS``."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY))
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return [sort_key.alias("place"), text_hash.alias("version")]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files once a result is materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {conf_key: "true"})


def get_partition_count(total_size: int, partition_size: int) -> int:
    """Return ``ceil(total_size / partition_size)``, with a minimum of one partition."""
    return max(1, -(-total_size // partition_size))
