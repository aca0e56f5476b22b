"""Tests for upserts into the Parquet-backed ``KeyedTable``."""

import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeline.sinks import keyed
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.storage import Storage
from tests.comparison import assert_rows_equal
from tests.made_up import at, make_dataframe

MINUTES_PER_DAY = 24 * 60
COLUMNS = [("key", "string"), ("position", "int"), ("value", "string")]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, ", ".join(map(" ".join, COLUMNS)), values
    )


@pytest.fixture
def table(rig):
    return KeyedTable.create(rig.spark, rig.path("table"), COLUMNS, ["key"])


def test_upsert_overwrites_entire_existing_row(table, rows):
    table.upsert(rows(("a", 2, "old"), (None, 1, "old"), ("", 1, "kept")))
    table.upsert(rows(("a", 1, None), (None, None, "new")))
    assert_rows_equal(
        table.read(), [("a", 1, None), (None, None, "new"), ("", 1, "kept")]
    )


def test_ordering_column_selects_latest_row_within_and_across_batches(rig, rows):
    table = KeyedTable.create(
        rig.spark, rig.path("table"), COLUMNS, ["key"], ["position"]
    )
    table.upsert(rows(("a", 3, "best"), ("a", 1, "worse"), ("b", None, "no position")))
    table.upsert(rows(("a", 2, "late"), ("b", -1, "positioned")))
    assert_rows_equal(table.read(), [("a", 3, "best"), ("b", -1, "positioned")])


def test_replayed_batches_are_deduplicated_per_stream(table, rows):
    table.upsert(rows(("a", 1, "first")), Batch("one", 0))
    table.upsert(rows(("a", 1, "second")), Batch("one", 1))
    table.upsert(rows(("a", 1, "first")), Batch("one", 0))
    table.upsert(rows(("b", 1, "other")), Batch("two", 0))
    assert_rows_equal(table.read(), [("a", 1, "second"), ("b", 1, "other")])


def test_replace_deletes_and_inserts_in_one_operation(table, rows):
    table.upsert(rows(("a", 1, "gone"), ("b", 1, "old"), ("c", 1, "kept")))
    table.replace(table.read().filter("key < 'c'"), rows(("b", 2, "new")))
    assert_rows_equal(table.read(), [("b", 2, "new"), ("c", 1, "kept")])


def test_failed_write_is_not_committed_and_readers_keep_their_snapshot(table, rows):
    table.upsert(rows(("a", 1, "old")))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(rows(("b", 1, "lost")).filter(F.raise_error("disk full").isNull()))
    table.upsert(rows(("a", 1, "new")))
    assert_rows_equal(snapshot_df, [("a", 1, "old")])
    assert_rows_equal(table.read(), [("a", 1, "new")])


def test_repeated_upserts_and_deletes_stay_correct_and_expire_old_versions(
    rig, table, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 1)
    rng, latest_by_key = random.Random(0), {}
    for position in range(8):
        keys = rng.sample("abcdefgh", 3)
        changes = [(key, position, rng.choice(["on", "off", None])) for key in keys]
        table.upsert(rows(*changes), keep=F.col("value") == "on")
        latest_by_key |= {change[0]: change for change in changes}
    expected = [row for row in latest_by_key.values() if row[2] == "on"]
    assert_rows_equal(table.read(), expected)
    assert len(list(rig.folder.glob("table/[!_]*"))) == 3


def test_conflicting_definition_or_missing_table_raises(rig, table):
    with pytest.raises(ValueError, match="defined as"):
        KeyedTable.create(rig.spark, rig.path("table"), COLUMNS, ["value"])
    with pytest.raises(FileNotFoundError):
        KeyedTable(rig.spark, rig.path("nothing"))


@pytest.mark.parametrize(
    ("kind", "key_of"),
    [
        ("timestamp", lambda time: time),
        ("string", lambda time: f"host_{time:%Y/%m/%d %H:%M:%S}"),
    ],
)
def test_upsert_reads_and_writes_only_affected_day_partitions(rig, kind, key_of):
    def make_daily_df(*day_values):
        records = [
            (key_of(at(day * MINUTES_PER_DAY)), value) for day, value in day_values
        ]
        return make_dataframe(rig.spark, f"key {kind}, value int", records)

    table = KeyedTable.create(
        rig.spark, rig.path("table"), make_daily_df().dtypes, ["key"]
    )
    table.upsert(make_daily_df(*((day, 0) for day in range(20))))
    files = sorted(rig.folder.glob("table/*/*/*.parquet"))
    unaffected_files = {file: file.read_bytes() for file in files if file != files[7]}
    for file in unaffected_files:
        # Corrupt the other day partitions so that reading any of them would fail.
        file.write_bytes(b"unreadable")
    table.upsert(make_daily_df((7, 1), (7.5, 2)))
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    assert len(list(rig.folder.glob("table/*/*/*.parquet"))) == 21
    assert_rows_equal(table.read().select("value"), zip([0] * 19 + [1, 2]))


def test_lookup_of_100_days_prunes_other_partitions(rig):
    def make_daily_df(days):
        return make_dataframe(
            rig.spark, "time timestamp", [(at(day * MINUTES_PER_DAY),) for day in days]
        )

    table = KeyedTable.create(
        rig.spark, rig.path("table"), [("time", "timestamp")], ["time"]
    )
    table.upsert(make_daily_df(range(150)))
    pruned_df = table.read_around(make_daily_df(day for day in range(150) if day % 3))
    assert len(pruned_df.inputFiles()) == pruned_df.count() == 100


def test_concurrent_writes_are_either_committed_or_rejected(rig, table, rows):
    def write_rows(key_prefix):
        writer_table = KeyedTable(rig.spark, rig.path("table"))
        committed = []
        for row in ((f"{key_prefix}{i}", i, "x") for i in range(4)):
            try:
                writer_table.upsert(rows(row))
                committed.append(row)
            except RuntimeError as error:
                assert "another job" in str(error)
        return committed

    with ThreadPoolExecutor(2) as pool:
        committed_a, committed_b = pool.map(write_rows, "ab")
    assert len(committed_a + committed_b) >= 4
    assert_rows_equal(table.read(), committed_a + committed_b)


def test_concurrent_file_creation_succeeds_for_exactly_one_thread(rig):
    storage = Storage(rig.spark, rig.path(""))
    barrier = Barrier(4)

    def try_create_file(attempt):
        barrier.wait()
        try:
            storage.create_text(rig.path(str(attempt // 4)), str(attempt))
            return str(attempt)
        except FileExistsError:
            return None

    with ThreadPoolExecutor(4) as pool:
        successful_attempts = list(filter(None, pool.map(try_create_file, range(120))))
    assert successful_attempts == [
        storage.read_text(rig.path(str(i))) for i in range(30)
    ]


def test_exposed_table_is_queryable_by_name(rig, table, rows):
    table.expose("default.exposed")
    assert rig.spark.table("exposed").dtypes == COLUMNS
    records = [("a_2024/03/01 00:00:00", 1, "dated"), ("b", 2, "undated")]
    table.upsert(rows(*records))
    table.expose("default.exposed")
    assert_rows_equal(rig.spark.newSession().table("exposed"), records)
