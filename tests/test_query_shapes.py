"""Tests for physical plan properties that jobs need in order to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import graphs
from gaugeline.plans.catalog import all_plans
from gaugeline.records.metrics import parse_samples_with_host, typed_metrics
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sources.tables import read_table
from gaugeline.streaming.cleaning import check_metrics
from gaugeline.streaming.settings import AQE_ENABLED_KEY, session_settings

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000

SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def metric_messages(spark, tables):
    return read_table(spark, tables, "metric_messages")


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "approx_heavy_hitters",
        "disk_alert_traffic",
        "ingest_lag_report",
        "not_found_rolling_bursts",
        "request_load_asof",
        "rule_driven_alerts",
        "threshold_backtest",
    ],
)
def test_report_avoids_single_partition_cartesian_forced_broadcast_and_python_udfs(
    spark, tables, explain, name
):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = explain(all_plans()[name](spark, tables))
    assert not re.findall("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_filters_on_parsed_fields_do_not_reparse_json(metric_messages, explain):
    high_cpu_df = (
        parse_samples_with_host(metric_messages)
        .filter("cpu_usage_total > 50")
        .select("hostname")
    )
    plan = explain(high_cpu_df)
    # The second from_json is an extra validation that runs only on potentially malformed payloads.
    assert re.findall(r"from_json\((\w+)", plan) == ["StructField", "MapType"]
    assert "ReadSchema: struct<payload:string>" in plan


@pytest.mark.parametrize("parse", [typed_metrics, check_metrics])
def test_widest_parsers_stay_below_jit_method_size_limit(
    spark, metric_messages, explain, parse
):
    with session_settings(spark, {AQE_ENABLED_KEY: "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(parse(metric_messages), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_table_reads_use_predicate_pushdown_and_partition_pruning(rig, explain):
    df = rig.spark.range(4).selectExpr("string(id) AS host", "id")
    keyed_table = KeyedTable.create(rig.spark, rig.path("keyed"), df.dtypes, ["id"])
    keyed_table.upsert(df)
    keyed_table.upsert(df)
    assert re.search(
        r"PushedFilters:.*GreaterThan\(id,2\)",
        explain(keyed_table.read().filter("id > 2")),
    )

    partitioned_table = PartitionedTable.create(
        rig.spark, rig.path("folders"), df.dtypes, ["host"]
    )
    partitioned_table.append(df)
    single_host_df = partitioned_table.read().filter("host = '2'")
    assert re.search(r"PartitionFilters:.*host#\d+ = 2", explain(single_host_df))


def test_stateful_stream_writes_skewed_partition_with_multiple_tasks(rig):
    def job(messages_df, run_options):
        counts_df = messages_df.groupBy(
            "sender", F.sha2("payload", 256).alias("digest")
        ).count()
        table = PartitionedTable.create(
            rig.spark, rig.path("table"), counts_df.dtypes, ["sender"]
        )
        return run_options.with_defaults(SMALL_PARTITIONS_CONF).for_each_batch(
            counts_df, table.append
        )

    rig.feed(job, list(map(str, range(5000))))
    assert PartitionedTable(rig.spark, rig.path("table")).files().count() > 1


def test_page_rank_does_not_reshuffle_edges_each_iteration(spark, monkeypatch, explain):
    plans = []

    def capture_plan_and_converge(df, aggregate):
        plans.append(explain(df, "simple"))
        return df, 0.0

    monkeypatch.setattr(graphs, "materialize_and_measure", capture_plan_and_converge)
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        graphs.page_rank(
            spark.range(9).selectExpr("string(id) AS source", "'hub' AS target")
        )
    join_to_edge_scan = re.search(
        r"SortMergeJoin(.*?)InMemoryTableScan", plans[0], re.DOTALL
    )
    assert "Exchange" not in join_to_edge_scan[1]
