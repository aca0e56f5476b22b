"""Replay of a recorded message log with its original batch boundaries."""

import json
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.storage import Storage

# One task reads a whole row group. The default 128 MB would leave only a few tasks per poll.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 << 20}


class PollReplay:
    """Replays recorded messages to a streaming query one ``poll_no`` at a time.

    Which rows are late depends on earlier batches, so use this to evaluate a watermark delay. The
    log is partitioned by poll in one parallel pass; delivering a poll then renames its partition
    directory into the inbox that the query reads.
    """

    def __init__(
        self, messages: DataFrame, folder: str, newest_first: bool = False
    ) -> None:
        self._messages = messages
        self._storage = Storage(messages.sparkSession, folder)
        self._waiting_folder = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        self._deliveries = 0

        writer = messages.withColumn("poll", F.col("poll_no")).write.partitionBy("poll")
        writer.options(**_SMALL_ROW_GROUPS).parquet(self._waiting_folder)
        partition_names = self._storage.names(self._waiting_folder, "poll=*")
        poll_numbers = (int(name.removeprefix("poll=")) for name in partition_names)
        self._waiting = deque(sorted(poll_numbers, reverse=newest_first))
        self._storage.make_folder(self.inbox)

    @property
    def polls_left(self) -> int:
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Return the stream of delivered messages."""
        reader = self._messages.sparkSession.readStream.schema(self._messages.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def deliver(self, polls: int = 1) -> None:
        """Move the next polls into the inbox, to be read as the next micro-batch."""
        next_polls = [
            self._waiting.popleft() for _ in range(min(polls, self.polls_left))
        ]
        for poll in next_polls:
            self._storage.rename(
                f"{self._waiting_folder}/poll={poll}", f"{self.inbox}/{poll}"
            )
        self._deliveries += bool(next_polls)

    def feed(self, *queries: StreamingQuery, polls: int | None = None) -> None:
        """Replay the next polls (all by default) as one micro-batch each, then stop the queries."""
        try:
            for remaining in range(self.polls_left if polls is None else polls, -1, -1):
                for query in queries:
                    self._await_deliveries(query)
                if remaining:
                    self.deliver()
        finally:
            for query in queries:
                query.stop()

    def _await_deliveries(self, query: StreamingQuery) -> None:
        # The query can report that it is idle based on an inbox listing taken just before the
        # delivery, so check its source offset as well.
        query.processAllAvailable()
        while _count_consumed_deliveries(query) < self._deliveries:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError("the job was stopped during the replay")


def _count_consumed_deliveries(query: StreamingQuery) -> int:
    progress = query.lastProgress
    end_offset = (
        json.loads(progress.json)["sources"][0]["endOffset"] if progress else None
    )
    return end_offset["logOffset"] + 1 if end_offset else 0
