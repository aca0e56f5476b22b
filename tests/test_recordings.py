"""Tests for replaying recorded tables as streams."""

from pyspark.sql import functions as F

from gaugeline.sources.replay import PollReplay
from gaugeline.sources.tables import stream_table
from tests.made_up import make_message_log


def start_recording_batches(stream_df, run_options, batches):
    def record_batch(batch_df, batch):
        batches.append(sorted(row.payload for row in batch_df.collect()))

    return run_options.to_sink(stream_df, record_batch)


def test_multi_file_table_streams_in_one_batch_unless_rate_limited(rig):
    for payload in "abc":
        make_message_log(rig.spark, [payload]).write.parquet(
            rig.path("metric_messages.parquet"), "append"
        )
    unlimited_batches, limited_batches = [], []
    for name, limit, batches in (
        ("whole", None, unlimited_batches),
        ("bounded", 1, limited_batches),
    ):
        stream_df = stream_table(rig.spark, str(rig.folder), "metric_messages", limit)
        start_recording_batches(
            stream_df, rig.options(checkpoint=name), batches
        ).awaitTermination()
    assert unlimited_batches == [["a", "b", "c"]]
    assert sorted(filter(None, limited_batches)) == [["a"], ["b"], ["c"]]


def test_polls_are_replayed_in_numeric_order(rig):
    poll_number = F.element_at(F.lit([10, -1, 9]), F.col("poll_no"))
    messages_df = make_message_log(rig.spark, ["c", "d"], ["a"], ["b"]).withColumn(
        "poll_no", poll_number
    )
    replay = PollReplay(messages_df, rig.path("replay"))
    batches = []
    replay.feed(
        start_recording_batches(replay.stream(), rig.options(once=False), batches)
    )
    assert batches == [["a"], ["b"], ["c", "d"]]


def test_large_single_file_poll_is_split_across_partitions(rig):
    # Use hashes as synthetic payloads because they compress poorly.
    columns = ("1 AS poll_no", "sha2(string(id), 512) AS payload")
    messages_df = rig.spark.range(100_000, numPartitions=1).selectExpr(*columns)
    replay = PollReplay(messages_df, rig.path("replay"))
    partition_sizes = []

    def record_partition_sizes(batch_df, batch):
        counts_df = batch_df.groupBy(F.spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in counts_df.collect())

    run_options = rig.options(once=False).with_defaults(
        {"spark.sql.files.maxPartitionBytes": "2m"}
    )
    replay.feed(run_options.to_sink(replay.stream(), record_partition_sizes))
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 40_000
