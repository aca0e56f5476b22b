"""A bridge that relays messages to legacy topics for consumers that have not migrated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.records.routes import ACCESS_TOPIC, METRICS_TOPIC
from gaugeline.sinks.staging import Batch
from gaugeline.sources.topics import kafka_records_to_messages, open_topic
from gaugeline.storage import Storage
from gaugeline.streaming.run import RunOptions

LEGACY_TOPIC_NAMES = {METRICS_TOPIC: "server-metrics", ACCESS_TOPIC: "httpd-access"}


def start_topic_bridge(
    broker: DataFrame, run: RunOptions, *, topics: str, pairs: dict = LEGACY_TOPIC_NAMES
) -> StreamingQuery:
    """Relay Kafka records unchanged from each source topic in ``pairs`` to its target topic.

    ``topics`` is a location template with a ``{topic}`` placeholder. Each message's ``notes`` hold
    its source topic, partition, offset and timestamp, plus a batch sequence number. Empty batches
    are not numbered.
    """
    if "{topic}" not in topics:
        raise ValueError("the location of the topics must contain {topic}")
    storage = Storage(broker.sparkSession, run.checkpoint)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        headers = {
            "source_topic": F.col("topic"),
            "source_partition": F.col("partition"),
            "source_offset": F.col("offset"),
            "source_micros": F.unix_micros("timestamp"),
            "batch_no": F.lit(
                _get_relay_sequence_number(storage, f"{run.checkpoint}/relayed", batch)
            ),
        }
        values = F.array(*(value.cast("string") for value in headers.values()))
        enriched_df = batch_df.withColumn(
            "notes", F.map_from_arrays(F.lit(list(headers)), values)
        )
        for target in sorted(set(pairs.values())):
            source_topics = [name for name in pairs if pairs[name] == target]
            routed_df = enriched_df.filter(F.col("topic").isin(source_topics))
            open_topic(topics.replace("{topic}", target)).publish(
                kafka_records_to_messages(routed_df), batch
            )
        run.echo(kafka_records_to_messages(enriched_df))

    return run.for_each_batch(
        broker.filter(F.col("topic").isin(*pairs)), write_batch, mode="append"
    )


def with_origin(messages: DataFrame) -> DataFrame:
    """Extract source metadata from the ``notes`` of relayed messages into typed columns."""
    headers = F.col("notes")
    return messages.withColumns(
        {
            "source_topic": headers["source_topic"],
            "source_offset": headers["source_offset"].cast("bigint"),
            "batch_no": headers["batch_no"].cast("bigint"),
            "message_time": F.timestamp_micros(headers["source_micros"].cast("bigint")),
        }
    )


def _get_relay_sequence_number(storage: Storage, counter_dir: str, batch: Batch) -> int:
    """Number non-empty batches sequentially, using a marker directory named ``<batch>_<count>``."""
    marker = storage.last_name(counter_dir)
    if marker is None:
        storage.make_folder(f"{counter_dir}/{batch.number}_1")
        return 1
    last_batch, count = map(int, marker.split("_"))
    if last_batch == batch.number:
        return count
    storage.rename(
        f"{counter_dir}/{marker}", f"{counter_dir}/{batch.number}_{count + 1}"
    )
    return count + 1
