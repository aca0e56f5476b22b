"""Run options and helpers for starting streaming queries."""

import json
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.session import cached
from gaugeline.sinks.staging import Batch
from gaugeline.sinks.upserts import open_upsert_sink
from gaugeline.storage import Storage
from gaugeline.streaming.settings import (
    AQE_ENABLED_KEY,
    session_settings,
    get_streaming_settings,
)

BatchWriter = Callable[[DataFrame, Batch], None]

# A query gets its settings by cloning the session at startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Options common to all streaming jobs, independent of their sources and sinks.

    Each job runs as a single query, so all its sinks receive the same micro-batches and a
    failure in any sink fails the job.

    Attributes:
        checkpoint: Shared directory for the job's offsets and state; a restart resumes from it.
        once: Process the available input and stop, instead of running continuously.
        every: Trigger interval when running continuously. Each batch adds files.
        console: Print a sample of each batch's output.
        settings: Spark SQL settings for this job only. The value of
            ``spark.sql.shuffle.partitions`` on the first run fixes the number of state partitions.
    """

    checkpoint: str
    once: bool = False
    every: str = "1 minute"
    console: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_defaults(self, defaults: Mapping[str, str]) -> "RunOptions":
        """Return a copy with default settings added; existing settings take precedence."""
        return replace(self, settings={**defaults, **self.settings})

    def for_each_batch(
        self, df: DataFrame, write_batch: BatchWriter, mode: str = "update"
    ) -> StreamingQuery:
        """Start a query that passes each non-empty batch, cached for reuse, to ``write_batch``."""

        def write_cached(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                # The count also forces a state update when ``write_batch`` skips a replayed batch.
                if batch_df.count():
                    write_batch(batch_df, batch)

        return self._start_batches(df, write_cached, mode)

    def to_keyed_table(
        self,
        df: DataFrame,
        table: str,
        key_columns: Sequence[str],
        keep: Column | None = None,
    ) -> StreamingQuery:
        """Start upserting an aggregation's updated rows, deleting those that fail ``keep``."""
        sink = open_upsert_sink(table, df, key_columns)

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            if sink.holds(batch):
                # Spark updates the state store only when the batch's rows are consumed.
                batch_df.count()
            else:
                sink.upsert(batch_df, batch, keep)
            self.echo(batch_df if keep is None else batch_df.filter(keep))

        start_query = self.for_each_batch if self.console else self._start_batches
        return start_query(df, write_batch, "update")

    def to_sink(self, df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start writing a stateless stream to a single sink, without caching."""

        def write_and_echo(batch_df: DataFrame, batch: Batch) -> None:
            write_batch(batch_df, batch)
            self.echo(batch_df)

        return self._start_batches(df, write_and_echo, "append")

    def echo(self, df: DataFrame) -> None:
        """Print the first rows if console output is enabled."""
        if self.console:
            df.show(truncate=False)

    def _start_batches(
        self, df: DataFrame, write_batch: BatchWriter, mode: str
    ) -> StreamingQuery:
        spark = df.sparkSession
        storage = Storage(spark, self.checkpoint)
        aqe_settings = {AQE_ENABLED_KEY: spark.conf.get(AQE_ENABLED_KEY)}

        @cache
        def get_stream_id() -> str:
            return json.loads(storage.read_text(f"{self.checkpoint}/metadata"))["id"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. The stateful part is already planned here,
            # so restore the setting: downstream joins and writes need AQE to handle skewed keys.
            with session_settings(batch_df.sparkSession, aqe_settings):
                write_batch(batch_df, Batch(get_stream_id(), batch_id))

        return self._start(spark, df.writeStream.foreachBatch(process_batch), mode)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        settings = {
            **get_streaming_settings(spark, self.checkpoint),
            # No-data micro-batches are needed only by jobs that emit windows as they close.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                mode == "append"
            ).lower(),
            **self.settings,
        }
        trigger = (
            {"availableNow": True} if self.once else {"processingTime": self.every}
        )
        writer = writer.outputMode(mode).trigger(**trigger)
        with _START_LOCK, session_settings(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)
