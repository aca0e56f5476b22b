"""Tests for partitioned table appends and data lake maintenance."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow.dataset
import pytest

from gaugeline.maintenance.backfill import backfill
from gaugeline.maintenance.compaction import compact
from gaugeline.maintenance.retention import read_history, roll_up
from gaugeline.records.metrics import METRIC_RECORD
from gaugeline.sinks import partitioned
from gaugeline.sinks.lake import to_lake_rows, open_metrics_lake
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.storage import Storage
from tests.awkward import EDGE_CASE_NAMES
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.made_up import at, make_dataframe, make_message_log, make_metric_payload

MAINTENANCE_TASKS = {
    "compaction": compact,
    "rollup": lambda lake: roll_up(lake, "202403"),
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash_at(monkeypatch, step):
    """Raise SimulatedCrash on rename/remove call number `step`, not counting draft paths."""
    call_counter = count(1)

    def with_crash(operation):
        def wrapper(storage, path, *args):
            if "_draft-" not in path and next(call_counter) == step:
                raise SimulatedCrash
            operation(storage, path, *args)

        return wrapper

    for name in ("rename", "remove"):
        monkeypatch.setattr(Storage, name, with_crash(getattr(Storage, name)))


def get_data_file_sizes(rig):
    return {file: file.stat().st_size for file in rig.folder.glob("lake*/**/*.parquet")}


@pytest.fixture
def flat(spark):
    return lambda *payloads: METRIC_RECORD.flatten(make_message_log(spark, payloads))


@pytest.fixture
def lake(rig, flat):
    """Return a lake with two files in the February partition and one in the March partition."""
    lake = open_metrics_lake(rig.spark, rig.path("lake"))
    lake.append(
        to_lake_rows(
            flat(
                make_metric_payload("a", at(-2), cpu=10),
                make_metric_payload("a", at(0), cpu=5),
            )
        )
    )
    lake.append(
        to_lake_rows(
            flat(
                make_metric_payload("a", at(-1), cpu=20),
                make_metric_payload("a", at(-1), cpu=None),
            )
        )
    )
    return lake


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partition_values_round_trip_with_empty_string_as_null(rig, file_format):
    timestamp = at(0, 0.000001)
    df = make_dataframe(
        rig.spark,
        "name string, time timestamp",
        [(name, timestamp) for name in EDGE_CASE_NAMES],
    )
    table = PartitionedTable.create(
        rig.spark, rig.path("t"), df.dtypes, ["name"], file_format
    )
    for _ in range(2):
        table.append(df, Batch("stream", 0))
    assert_rows_equal(
        table.read(), [(name or None, timestamp) for name in EDGE_CASE_NAMES]
    )
    assert_rows_equal(
        table.read().filter("name LIKE 'long%'"), [(EDGE_CASE_NAMES[-1], timestamp)]
    )


def test_edge_case_names_get_separate_partitions_and_survive_compaction(rig):
    df = make_dataframe(
        rig.spark, "name string, size int", [(name, 1) for name in EDGE_CASE_NAMES]
    )
    table = PartitionedTable.create(rig.spark, rig.path("t"), df.dtypes, ["name"])
    for _ in range(2):
        table.append(df)
    assert compact(table) == 2 * len(EDGE_CASE_NAMES)
    assert_rows_equal(table.read(), [(name or None, 1) for name in EDGE_CASE_NAMES] * 2)
    assert (rig.folder / "t/name=監視🙂").is_dir()
    assert (rig.folder / "t/name=a%2Fb%3Ac%3Dd").is_dir()


def test_lake_is_hive_partitioned_by_host_and_month(rig, lake, flat):
    lake.append(to_lake_rows(flat()), Batch("stream", 0))
    partition_dirs = sorted(
        str(file.parent.relative_to(rig.folder)) for file in get_data_file_sizes(rig)
    )
    assert partition_dirs == [
        f"lake/hostname=a/month={month}" for month in (202402, 202402, 202403)
    ]
    arrow_dataset = pyarrow.dataset.dataset(rig.path("lake"), partitioning="hive")
    assert arrow_dataset.count_rows() == 4 and set(arrow_dataset.schema.names) == set(
        lake.columns
    )


def test_concurrent_appends_do_not_lose_rows(rig):
    def append_batches(stream_id):
        df = rig.spark.range(3).selectExpr("id", "string(id) AS name")
        table = PartitionedTable.create(rig.spark, rig.path("t"), df.dtypes, ["name"])
        for batch_id in range(8):
            table.append(df, Batch(stream_id, batch_id))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(append_batches, "ab"))
    assert rig.spark.read.parquet(rig.path("t")).count() == 48
    assert len(list(rig.folder.glob("t/_batches/*/*"))) == 2


@pytest.mark.parametrize("step", [1, 2, 4, 6])
def test_batch_replay_completes_interrupted_append(rig, lake, flat, monkeypatch, step):
    df = to_lake_rows(flat(*(make_metric_payload(host, at()) for host in "abc")))
    inject_crash_at(monkeypatch, step)
    with pytest.raises(SimulatedCrash):
        lake.append(df, Batch("stream", 0))
    lake.append(df, Batch("stream", 0))
    assert rig.spark.read.parquet(rig.path("lake")).count() == 7


def test_table_supports_hadoop_only_file_system(rig, flat):
    hadoop_conf = rig.spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./data", rig.folder.as_uri())
    lake = open_metrics_lake(rig.spark, "viewfs://remote/data/lake")
    for batch_id in (0, 1, 1):
        lake.append(
            to_lake_rows(flat(make_metric_payload("a", at()))),
            Batch("stream", batch_id),
        )
    assert (compact(lake), lake.read().count(), len(get_data_file_sizes(rig))) == (
        2,
        2,
        1,
    )


def test_maintenance_is_noop_on_empty_lake(rig):
    lake = open_metrics_lake(rig.spark, rig.path("lake"))
    assert (compact(lake), roll_up(lake, "202403")) == (0, 0)


def test_compaction_rewrites_only_fragmented_partitions(rig, lake):
    rows_before = collect_sorted_rows(lake.read())
    sizes_before = get_data_file_sizes(rig)
    assert (compact(lake), compact(lake)) == (3, 0)
    assert_rows_equal(lake.read(), rows_before)
    assert rig.spark.read.parquet(rig.path("lake")).count() == 4
    assert [file.parent.name for file in sizes_before if file.exists()] == [
        "month=202403"
    ]
    assert len(get_data_file_sizes(rig)) == 2 and sum(
        get_data_file_sizes(rig).values()
    ) < sum(sizes_before.values())


def test_compaction_archives_replaced_files_from_earlier_run(rig, lake, monkeypatch):
    monkeypatch.setattr(partitioned, "_own_writes", set())
    compact(lake)
    assert (
        len(list(rig.folder.glob("lake/_replaced/*/[0-9]")))
        == len(get_data_file_sizes(rig))
        == 2
    )
    assert rig.spark.read.parquet(rig.path("lake")).count() == 4


@pytest.mark.parametrize(
    ("task", "step"),
    [
        *(("compaction", n) for n in (1, 2, 4, 5, 6)),
        *(("rollup", n) for n in (1, 2, 3, 4)),
    ],
)
def test_interrupted_file_swap_does_not_lose_or_duplicate_rows(
    rig, lake, monkeypatch, task, step
):
    inject_crash_at(monkeypatch, step)
    with pytest.raises(SimulatedCrash):
        MAINTENANCE_TASKS[task](lake)
    assert_rows_equal(read_history(lake).groupBy().sum("samples"), [(4,)])
    MAINTENANCE_TASKS[task](lake)
    assert (
        rig.spark.read.parquet(rig.path("lake")).count()
        == {"compaction": 4, "rollup": 1}[task]
    )


def test_compaction_merges_files_to_target_size_in_bounded_batches(rig):
    df = rig.spark.range(1000).selectExpr("'hot' AS name", "'same' AS text")
    table = PartitionedTable.create(rig.spark, rig.path("t"), df.dtypes, ["name"])
    for _ in range(9):
        table.append(df)
    compact(table, target_bytes=3 * table.files().first().length)
    assert (table.read().count(), table.files().count()) == (9000, 3)
    compact(table, files_per_exchange=2)
    assert (table.read().count(), table.files().count()) == (9000, 1)


def make_small_file_table(rig, num_partitions):
    """Return a table with two single-row files per partition, along with its expected rows."""
    df = rig.spark.range(num_partitions).selectExpr("string(id) AS name", "id")
    table = PartitionedTable.create(rig.spark, rig.path("t"), df.dtypes, ["name"])
    for _ in range(2):
        table.append(df)
    return table, collect_sorted_rows(df) * 2


def test_compaction_avoids_one_task_per_small_file_or_partition(rig):
    sc = rig.spark.sparkContext
    num_partitions = 10 * sc.defaultParallelism
    tracker = sc.statusTracker()
    table, expected = make_small_file_table(rig, num_partitions)
    sc.setLocalProperty("spark.jobGroup.id", table.path)
    try:
        assert compact(table) == len(expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(table.read(), expected)
    assert table.files().count() == num_partitions

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(table.path))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < num_partitions


@pytest.mark.parametrize("step", [12, 50])
def test_crash_during_concurrent_file_operations_does_not_lose_or_duplicate_rows(
    rig, monkeypatch, step
):
    table, expected = make_small_file_table(rig, 20)
    inject_crash_at(monkeypatch, step)
    with pytest.raises(SimulatedCrash):
        compact(table)
    assert_rows_equal(table.read(), expected)
    assert table.files().count() == 20


def test_compaction_preserves_concurrently_appended_rows(rig, lake, flat, monkeypatch):
    original_exchange = lake.exchange

    def append_then_exchange(*args, **kwargs):
        open_metrics_lake(rig.spark, rig.path("lake")).append(
            to_lake_rows(flat(make_metric_payload("a", at(-3))))
        )
        original_exchange(*args, **kwargs)

    monkeypatch.setattr(lake, "exchange", append_then_exchange)
    compact(lake)
    assert lake.read().count() == 5


def test_conflicting_concurrent_rewrite_is_rejected(rig, lake, monkeypatch):
    original_exchange = lake.exchange

    def roll_up_then_exchange(*args, **kwargs):
        roll_up(open_metrics_lake(rig.spark, rig.path("lake")), "202403")
        original_exchange(*args, **kwargs)

    monkeypatch.setattr(lake, "exchange", roll_up_then_exchange)
    with pytest.raises(RuntimeError, match="another job"):
        compact(lake)
    assert_rows_equal(read_history(lake).groupBy().sum("samples"), [(4,)])


@pytest.mark.parametrize("task", MAINTENANCE_TASKS.values())
def test_rewrite_aborts_when_staged_rows_are_missing(lake, monkeypatch, task):
    rows_before = collect_sorted_rows(read_history(lake))
    original_stage = PartitionedTable.stage
    monkeypatch.setattr(
        PartitionedTable, "stage", lambda table, df: original_stage(table, df.limit(0))
    )
    with pytest.raises(RuntimeError, match="nothing was"):
        task(lake)
    assert_rows_equal(read_history(lake), rows_before)


def test_rollup_merges_late_arriving_samples_exactly(lake, flat):
    assert (roll_up(lake, "202403"), roll_up(lake, "202403")) == (3, 0)
    lake.append(to_lake_rows(flat(make_metric_payload("a", at(-5), cpu=60))))
    assert roll_up(lake, "202403") == 1
    history_df = read_history(lake).select(
        "resolution", "ts", "samples", "cpu_usage_total"
    )
    assert_rows_equal(history_df, [("5min", at(-5), 4, 30.0), ("raw", at(0), 1, 5.0)])


def test_rollup_rejects_invalid_month_format(lake):
    with pytest.raises(ValueError, match="yyyyMM"):
        roll_up(lake, "March")


def test_backfill_inserts_only_missing_rows_and_is_idempotent(lake, flat):
    invalid_payloads = [
        make_metric_payload("", at(7)),
        make_metric_payload(None, at(7)),
        make_metric_payload("a", "junk"),
    ]
    source_df = flat(
        make_metric_payload("a", at(0), cpu=99),
        make_metric_payload("A", at(0)),
        make_metric_payload("a", at(1)),
        *invalid_payloads,
    )
    inserted_df = backfill(lake, source_df).select("hostname", "ts")
    assert_rows_equal(inserted_df, [("A", str(at(0))), ("a", str(at(1)))])
    assert backfill(lake, source_df).isEmpty()
    assert lake.read().count() == 6


def test_backfill_does_not_reinsert_rolled_up_samples(lake, flat):
    roll_up(lake, "202403")
    inserted_df = backfill(
        lake,
        flat(
            make_metric_payload("a", at(-2)),
            make_metric_payload("a", at(-6)),
            make_metric_payload("b", at(-2)),
        ),
    )
    assert_rows_equal(
        inserted_df.select("hostname", "ts"), [("a", str(at(-6))), ("b", str(at(-2)))]
    )
