"""Input tables and a scratch output directory for a single plan run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import new_scratch_dir
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sources.replay import PollReplay
from gaugeline.sources.tables import read_table, stream_table
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.run import RunOptions
from gaugeline.streaming.settings import get_target_batch_bytes


class Workspace:
    """Reads the recorded tables in ``data_dir``, and provides a run's output paths and readers."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = new_scratch_dir(spark, "run")

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Stream a recorded table in size-limited micro-batches, for jobs that keep late data."""
        return stream_table(
            self._spark, self._data_dir, name, get_target_batch_bytes(self._spark)
        )

    def backlog(self, name: str) -> DataFrame:
        """Stream a recorded table as a single micro-batch, so no records are treated as late."""
        return stream_table(self._spark, self._data_dir, name)

    def replay(self, name: str, newest_first: bool = False) -> PollReplay:
        """Create a replay that streams a recorded message log one poll at a time."""
        return PollReplay(self.table(name), self.path(f"replay/{name}"), newest_first)

    def once(self, job: str = "job") -> RunOptions:
        """Return run options for a job that processes all available data and then stops."""
        return RunOptions(self.path(f"checkpoints/{job}"), once=True)

    def following(self, job: str = "job") -> RunOptions:
        """Return run options for a job that processes new data as soon as it arrives."""
        return RunOptions(self.path(f"checkpoints/{job}"), every="0 seconds")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def paths(self, *names: str) -> dict[str, str]:
        """Map each of a job's output parameters to a directory of the same name."""
        return {name: self.path(name) for name in names}

    def read_keyed(self, name: str) -> DataFrame:
        return KeyedTable(self._spark, self.path(name)).read()

    def read_partitioned(self, name: str) -> DataFrame:
        return PartitionedTable(self._spark, self.path(name)).read()

    def read_topic(self, name: str) -> DataFrame:
        """Return a topic's messages, with the topic name in the ``topic`` column."""
        return (
            FolderTopic(self.path(name))
            .read(self._spark)
            .withColumn("topic", F.lit(name))
        )

    def follow_topic(self, name: str) -> DataFrame:
        return FolderTopic(self.path(name)).stream(self._spark)
