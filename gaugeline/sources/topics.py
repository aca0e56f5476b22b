"""Topics: message logs that one job publishes to and others consume.

Kafka and directory-backed topics share the schema ``MESSAGE_COLUMNS``. Publishing only requires
``payload``; an optional string map column named ``notes`` is sent as message headers.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sinks.staging import Batch, deliver, new_staging_path
from gaugeline.storage import Storage

MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "poll_no": "int",
    "received_at": "timestamp",
    "sender": "string",
    "message_key": "string",
    "payload": "string",
}
_MESSAGE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in MESSAGE_COLUMNS.items()
)
_NOTES_SCHEMA = "notes map<string, string>"
# Record schema returned by Spark's Kafka connector.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
    " headers array<struct<key: string, value: binary>>"
)

# A message ID bit-packs either the Kafka offset and partition, or the delivery, task and row index.
_PARTITION_BITS = 14
_ROW_BITS = 26
_DELIVERY_BITS = 63 - _PARTITION_BITS - _ROW_BITS


class Topic(Protocol):
    """An append-only message log."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they are published."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far."""

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Append messages."""


def open_topic(location: str) -> Topic:
    """Open ``kafka://brokers/name`` or a folder that stands for a topic.

    Options for Spark's source may follow either, as in ``?maxOffsetsPerTrigger=100000``.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if not address.startswith("kafka://"):
        return FolderTopic(address.rstrip("/"), options)
    brokers, _, name = address.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://brokers/name, got {address}")
    return KafkaTopic(brokers, name, options)


def stream_broker_records(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw Kafka records from ``kafka://brokers/topic1,topic2`` or a Parquet directory."""
    topic = open_topic(location)
    if isinstance(topic, KafkaTopic):
        return topic.records(spark)
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA).options(**topic.options)
    return reader.parquet(topic.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one subdirectory per delivery (publish call).

    Each delivery is committed by an atomic rename, and already committed batches are skipped.
    Existing ``message_id``, ``poll_no`` and ``received_at`` values are preserved. If two jobs race
    to publish, one fails without data loss.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        Storage(spark, self.path).make_folder(self.path)
        reader = spark.readStream.schema(_MESSAGE_SCHEMA).options(**self.options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self, spark: SparkSession, notes: bool = False) -> DataFrame:
        paths = [self.path] if Storage(spark, self.path).exists(self.path) else []
        schema = f"{_MESSAGE_SCHEMA}, {_NOTES_SCHEMA}" if notes else _MESSAGE_SCHEMA
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        storage = Storage(messages.sparkSession, self.path)

        def stage_files() -> str:
            staging_path = new_staging_path(self.path)
            delivery_id = self._next_delivery(storage)
            defaults = {
                "message_id": _row_offset(delivery_id),
                "poll_no": F.lit(delivery_id),
                "received_at": F.current_timestamp(),
            }
            output_df = _to_messages(messages.coalesce(1 << _PARTITION_BITS), defaults)
            output_df.write.parquet(
                f"{staging_path}/delivery_{delivery_id:09d}_{uuid.uuid4().hex}"
            )
            return staging_path

        deliver(storage, self.path, stage_files, batch)

    def _next_delivery(self, storage: Storage) -> int:
        """Increment the delivery counter, stored in a marker's name to avoid listing deliveries."""
        counter_dir = f"{self.path}/_deliveries"
        if (last_id := storage.last_name(counter_dir)) is None:
            storage.make_folder(f"{counter_dir}/1")
            return 1
        storage.rename(f"{counter_dir}/{last_id}", f"{counter_dir}/{int(last_id) + 1}")
        return int(last_id) + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. Delivery is at-least-once: a batch replayed
    after a crash is published again, so consumers should keep the latest message per key.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(self.records(spark))

    def records(self, spark: SparkSession) -> DataFrame:
        """Stream raw Kafka records; ``name`` may be a comma-separated list of topics."""
        return spark.readStream.format("kafka").options(**self._reading()).load()

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**self._reading()).load()
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        header_map = F.create_map(F.lit("sender"), "sender")
        header_map = (
            F.map_concat(header_map, "notes")
            if "notes" in messages.columns
            else header_map
        )
        headers = F.map_entries(
            F.map_filter(header_map, lambda _, value: value.isNotNull())
        )
        records = _to_messages(messages, {}).select(
            F.col("message_key").alias("key"),
            F.col("payload").alias("value"),
            headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
        )
        writer = records.write.format("kafka").options(
            **self._connection(), topic=self.name
        )
        writer.mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.brokers}

    def _reading(self) -> dict[str, str]:
        return {**self._connection(), "subscribe": self.name, "includeHeaders": "true"}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. They carry no poll number, so ``poll_no`` is null."""
    sender_headers = F.filter("headers", lambda header: header["key"] == "sender")
    columns = {
        "message_id": F.shiftleft("offset", _PARTITION_BITS) + F.col("partition"),
        "received_at": F.col("timestamp"),
        "sender": F.get(sender_headers, 0)["value"],
        "message_key": F.col("key"),
        "payload": F.col("value"),
    }
    return _to_messages(records, columns)


def _row_offset(delivery_id: int) -> Column:
    # Spark stores the row index within each partition in the lower 33 bits.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    id_prefix = (
        F.lit(delivery_id << _PARTITION_BITS).cast("bigint") + F.spark_partition_id()
    )
    in_range = (row_index < 1 << _ROW_BITS) & F.lit(delivery_id < 1 << _DELIVERY_BITS)
    overflow_error = F.raise_error(
        "message ids would repeat: publish smaller batches, or to a new topic"
    )
    return F.when(in_range, F.shiftleft(id_prefix, _ROW_BITS) + row_index).otherwise(
        overflow_error
    )


def _to_messages(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    def build_column(name: str, dtype: str) -> Column:
        input_col = F.col(name) if name in rows.columns else F.lit(None)
        return (
            F.coalesce(input_col, defaults.get(name, F.lit(None)))
            .cast(dtype)
            .alias(name)
        )

    optional_cols = {"notes"}.intersection(rows.columns)
    return rows.select(
        *(build_column(name, dtype) for name, dtype in MESSAGE_COLUMNS.items()),
        *optional_cols,
    )
