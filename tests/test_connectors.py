"""Tests for folder-backed topics and the Kafka, Kudu and catalog table connectors."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException, UnsupportedOperationException
from pyspark.sql import functions as F

from gaugeline.sinks.staging import Batch
from gaugeline.sinks.upserts import KuduTable, open_upsert_sink
from gaugeline.sources import topics
from gaugeline.sources.topics import (
    KAFKA_RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    open_topic,
)
from gaugeline.streaming.mean_alerts import parse_alert_changes, start_alert_changes
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.made_up import at, make_dataframe, make_metric_payload


class RecordingWriter:
    """Fake ``DataFrame.write`` that records options and rows without requiring a connector."""

    def __init__(self, rows, recorded_writes):
        self._rows = rows
        self._saved = recorded_writes
        self._options = {}

    def format(self, name):
        return self.options(format=name)

    def mode(self, name):
        return self.options(mode=name)

    def option(self, name, value):
        return self.options(**{name: value})

    def options(self, **options):
        self._options |= options
        return self

    def save(self):
        self._saved.append((self._options, collect_sorted_rows(self._rows)))


class FakeMergeWriter:
    """Fake ``DataFrame.mergeInto`` that records which merge action applies to each source row."""

    def __init__(self, source_df, table, condition, actions_by_key):
        target_df = source_df.sparkSession.table(table).withColumn(
            "matched", F.lit(True)
        )
        self._pairs = source_df.join(target_df, condition, "left")
        self._clauses, self._taken = [], actions_by_key

    def whenMatched(self, condition):
        return self._clause(F.isnotnull("matched") & condition)

    def whenNotMatched(self, condition):
        return self._clause(F.isnull("matched") & condition)

    def merge(self):
        self._taken.update(
            self._pairs.select("changes.key", F.coalesce(*self._clauses)).collect()
        )

    def _clause(self, condition):
        def make_action(name):
            return lambda *args: self._clauses.append(F.when(condition, name)) or self

        return Mock(
            **{name: make_action(name) for name in ("update", "delete", "insert")}
        )


@pytest.fixture
def saved(spark, monkeypatch):
    recorded_writes = []
    writer = property(lambda rows: RecordingWriter(rows, recorded_writes))
    monkeypatch.setattr(type(spark.range(0)), "write", writer)
    return recorded_writes


def test_open_topic_parses_kafka_and_folder_uris():
    options = {"startingOffsets": "earliest"}
    kafka_topic = open_topic("kafka://a:1,b:2/t?startingOffsets=earliest")
    assert kafka_topic == KafkaTopic("a:1,b:2", "t", options)
    assert open_topic("hdfs://cluster/topics/t/") == FolderTopic(
        "hdfs://cluster/topics/t"
    )
    with pytest.raises(ValueError, match="brokers/name"):
        open_topic("kafka://a:1")


def test_folder_topic_numbers_messages_in_publish_order(rig):
    assert rig.topic("input").isEmpty()
    rig.publish(["c", "b"])
    rig.publish([None, "a"])
    assert rig.payloads("input") == ["c", "b", None, "a"]
    assert_rows_equal(rig.topic("input").select("poll_no"), zip([1, 1, 2, 2]))


def test_folder_topic_deduplicates_replayed_batches(rig):
    topic = FolderTopic(rig.path("topic"))
    message_df = make_dataframe(rig.spark, "payload string", [("a",)])
    for batch in (Batch("one", 1), Batch("one", 1), Batch("one", 11), Batch("two", 1)):
        topic.publish(message_df, batch)
    assert rig.payloads() == ["a"] * 3


def test_folder_topic_rejects_batch_with_colliding_message_ids(rig, monkeypatch):
    monkeypatch.setattr(topics, "_ROW_BITS", 1)
    with pytest.raises(PySparkException, match="would repeat"):
        single_partition_df = rig.spark.range(3, numPartitions=1).toDF("payload")
        FolderTopic(rig.path("input")).publish(single_partition_df)
    assert rig.topic("input").isEmpty()


def test_job_assigns_batch_numbers_for_kafka_source(rig):
    def start_job(_, run_options):
        mock_spark = Mock()
        records_df = topics.stream_broker_records(rig.spark, rig.path("broker"))
        mock_spark.readStream.format("kafka").options.return_value.load.return_value = (
            records_df
        )
        messages_df = KafkaTopic("a:1", "t").stream(mock_spark)
        return start_alert_changes(
            messages_df, run_options, **rig.paths("table", "topic"), threshold=10
        )

    for offset, writes in enumerate([15, 0]):
        record = (
            None,
            make_metric_payload("a", at(), writes=writes).encode(),
            "t",
            0,
            offset,
            at(),
            None,
        )
        make_dataframe(rig.spark, KAFKA_RECORD_SCHEMA, [record]).write.parquet(
            rig.path(f"broker/{offset}")
        )
        rig.feed(start_job, [])
    changes_df = parse_alert_changes(rig.topic()).select("poll_no", "change")
    assert_rows_equal(changes_df, [(1, "raised"), (2, "cleared")] * 2)


def test_kafka_read_converts_records_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
        " headers array<struct<key: string, value: binary>>"
    )
    headers = [("trace", b"x"), ("sender", b"web")]
    records = [
        (b"k", "監視".encode(), 3, 0, at(), headers),
        (None, None, 0, 1, at(), None),
    ]
    mock_spark = Mock()
    mock_options = mock_spark.read.format("kafka").options
    mock_options.return_value.load.return_value = make_dataframe(spark, schema, records)

    df = KafkaTopic("a:1", "t").read(mock_spark)
    assert_rows_equal(
        df,
        [(3, None, at(), "web", "k", "監視"), (1 << 14, None, at(), None, None, None)],
    )
    expected_options = {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "t",
        "includeHeaders": "true",
    }
    mock_options.assert_called_once_with(**expected_options)


def test_kafka_publish_includes_key_and_sender_header(spark, saved):
    schema = "message_key string, payload string, sender string"
    KafkaTopic("a:1", "t").publish(make_dataframe(spark, schema, [("k", "{}", "web")]))
    options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1",
        "topic": "t",
        "mode": "append",
    }
    assert saved == [(options, [("k", "{}", [{"key": "sender", "value": b"web"}])])]


@pytest.fixture
def stored_and_offered(spark):
    schema = "key string, position int, value string"
    target_rows = [
        ("a", None, "on"),
        ("b", 1, "on"),
        ("newer", 9, "on"),
        ("newer too", 9, "on"),
    ]
    source_rows = [
        ("a", 1, "off"),
        ("a", 2, "on"),
        ("b", 3, "on"),
        ("b", 4, None),
        ("c", 5, "on"),
    ]
    source_rows += [("newer", 6, "on"), ("newer too", 7, "off")]
    return make_dataframe(spark, schema, target_rows), make_dataframe(
        spark, schema, source_rows
    )


def test_kudu_upsert_writes_latest_change_per_key_unless_stale(
    stored_and_offered, saved, monkeypatch
):
    target_df, source_df = stored_and_offered
    monkeypatch.setattr(KuduTable, "read", lambda table, spark: target_df)
    sink = open_upsert_sink("kudu://m1,m2/alerts", source_df, ["key"], ["position"])
    sink.upsert(source_df, keep=F.col("value") == "on")
    options = {
        "format": "kudu",
        "kudu.master": "m1,m2",
        "kudu.table": "alerts",
        "mode": "append",
    }
    assert saved == [
        (options | {"kudu.operation": "delete_ignore"}, [("b",)]),
        (options | {"kudu.operation": "upsert"}, [("a", 2, "on"), ("c", 5, "on")]),
    ]


def test_merge_never_replaces_a_newer_row(stored_and_offered, monkeypatch):
    (target_df, source_df), actions_by_key = stored_and_offered, {}
    target_df.createOrReplaceTempView("stand_in")
    monkeypatch.setattr(
        type(source_df),
        "mergeInto",
        lambda *args: FakeMergeWriter(*args, actions_by_key),
    )
    sink = open_upsert_sink("catalog://stand_in", source_df, ["key"], ["position"])
    sink.upsert(source_df, keep=F.col("value") == "on")
    assert actions_by_key == {
        "a": "update",
        "b": "delete",
        "c": "insert",
        "newer": None,
        "newer too": None,
    }


def test_merge_resolves_catalog_table_but_fails_on_unsupported_format(spark):
    df = spark.range(1).withColumn("count", F.lit(3))
    df.write.saveAsTable("default.alerts")
    sink = open_upsert_sink("catalog://default.alerts", df, ["id"])
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        sink.upsert(df, keep=F.col("count") > 2)
