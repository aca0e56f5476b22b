"""Test harness for running streaming jobs on small batches of synthetic messages."""

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.run import RunOptions
from gaugeline.streaming.settings import SHUFFLE_PARTITIONS_KEY
from tests.made_up import make_dataframe


class StreamHarness:
    """Manage a streaming job's input topic, checkpoint and named outputs in one folder."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def paths(self, *names: str) -> dict[str, str]:
        return {name: self.path(name) for name in names}

    def options(self, once: bool = True, checkpoint: str = "checkpoint") -> RunOptions:
        return RunOptions(
            self.path(checkpoint),
            once,
            "0 seconds",
            settings={SHUFFLE_PARTITIONS_KEY: "2"},
        )

    def publish(self, payloads: Sequence[str | None], topic: str = "input") -> None:
        messages_df = make_dataframe(
            self.spark, "sender string, payload string", [("web", p) for p in payloads]
        )
        FolderTopic(self.path(topic)).publish(messages_df.coalesce(1))

    def stream(self, topic: str = "input") -> DataFrame:
        return FolderTopic(self.path(topic)).stream(self.spark)

    def feed(
        self, start_query: Callable[..., StreamingQuery], *batches: Sequence[str | None]
    ) -> StreamingQuery:
        """Publish each batch and restart the job to process it. Return the last query."""
        for payloads in batches:
            self.publish(payloads)
            query = start_query(self.stream(), self.options())
            query.awaitTermination()
        return query

    def write_lines(self, name: str, lines: Sequence[str]) -> None:
        file = self.folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

    def keyed(self, name: str = "table") -> DataFrame:
        return KeyedTable(self.spark, self.path(name)).read()

    def partitioned(self, name: str) -> DataFrame:
        return PartitionedTable(self.spark, self.path(name)).read()

    def topic(self, name: str = "topic") -> DataFrame:
        return FolderTopic(self.path(name)).read(self.spark)

    def payloads(self, topic: str = "topic") -> list[str]:
        """Return a topic's payloads ordered by message ID."""
        return [
            message.payload
            for message in self.topic(topic).sort("message_id").collect()
        ]
