"""End-to-end tests of job pipelines run through the CLI. All log lines and records are synthetic."""

import json
import os
import shlex

import pytest

from gaugeline.cli import build_parser, jobs, tasks
from gaugeline.plans import sql
from gaugeline.plans.catalog import all_plans
from gaugeline.records.routes import ACCESS_TOPIC, METRICS_TOPIC, SENSOR_TOPIC
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.bridge import with_origin
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import at, make_dataframe, make_metric_payload, make_access_payload

EMITTED_AT = "2024-03-01T09:00:00.9+09:00"
ROUTING_COMMAND = "stream tag-routing --source @records --topics @{topic} --files @files --ledger @ledger"


@pytest.fixture
def command(rig):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run(command_line):
        argv = [arg.replace("@", f"{rig.folder}/") for arg in shlex.split(command_line)]
        if argv[0] == "stream":
            argv += ["--once", "--checkpoint", rig.path(f"checkpoints/{argv[1]}")]
        options = build_parser().parse_args(argv)
        options.run(rig.spark, options)

    return run


def write_tagged_records(rig, records):
    envelopes = (
        {
            "record_id": record_id,
            "record_tag": tag,
            "emitted_at": EMITTED_AT,
            "payload": payload,
        }
        for record_id, (tag, payload) in enumerate(records)
    )
    rig.write_lines("records/a.json", list(map(json.dumps, envelopes)))


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for group, names in {
        "stream": jobs.JOBS,
        "maintain": tasks.TASKS,
        "plan": all_plans(),
    }.items():
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([group, name, "--help"])
            assert f"gaugeline {group} {name}" in capsys.readouterr().out


def test_access_logs_are_ingested_once_and_trigger_alerts(rig, command, capsys):
    log_template = '203.0.113.9 - - [{}] "GET /secret HTTP/1.1" 403 0 "-" "ua"'
    ingest_command = (
        "stream access-log-ingest --source @logs --topic @topic --rejects @rejects"
    )
    rig.write_lines(
        "logs/web 1+/a.log",
        [log_template.format("01/Mar/2024:09:00:00 +0900"), "[notice]"],
    )
    command(ingest_command)
    rig.write_lines(
        "logs/web2/a.log", [log_template.format("29/Feb/2024:19:59:59 -0500")]
    )
    command(ingest_command)
    assert_rows_equal(
        rig.partitioned("rejects").select("sender", "line"), [("web 1+", "[notice]")]
    )
    counts = [
        json.loads(line)["access_log"] for line in capsys.readouterr().err.splitlines()
    ]
    assert counts == [{"lines": 2, "rejected": 1}, {"lines": 1, "rejected": 0}]

    rule_args = "--code 403 --threshold 1 --window '1 hour'"
    command(
        f"stream status-alerts --source @topic --table @table --console {rule_args}"
    )
    assert_rows_equal(rig.keyed().select("window_end", "count"), [(str(at(60)), "2")])
    assert "/secret" in capsys.readouterr().out


def test_sensor_lines_without_a_state_are_dropped(rig, command):
    rig.write_lines(
        "logs/probe/a.log", ['{"main":"dry","topic":"x"}', '{"main":""}', "{}", "{"]
    )
    command("stream sensor-ingest --source @logs --topic @topic")
    assert_rows_equal(
        rig.topic().select("sender", "payload"), [("probe", '{"main":"dry"}')]
    )


def test_late_log_file_with_old_mtime_is_ingested(rig, command):
    rig.write_lines("logs/web/new.log", ["new"])
    command("stream forward-lines --source @logs --topic @topic")
    rig.write_lines("logs/web/old.log", ["old"])
    os.utime(rig.path("logs/web/old.log"), (1e9, 1e9))
    command("stream forward-lines --source @logs --topic @topic")
    assert rig.payloads() == ["new", "old"]


def test_default_routes_timestamp_filter_and_deliver_records(rig, command, capsys):
    tags = [
        "sensor.resource",
        "apache.test",
        "sensor.data",
        "td.a.b",
        "debug.x",
        "other",
    ]
    records = [(tag, '{"main":1,"topic":"x"}') for tag in tags]
    write_tagged_records(rig, [*records, ("sensor.data", "{}"), ("sample", "junk")])
    command(f"{ROUTING_COMMAND} --console")

    timestamp = "2024/03/01 00:00:00"
    assert rig.payloads(METRICS_TOPIC) == [f'{{"main":1,"@timestamp":"{timestamp}"}}']
    assert rig.payloads(ACCESS_TOPIC) == [f'{{"main":1,"timestamp":"{timestamp}"}}']
    assert rig.payloads(SENSOR_TOPIC) == ['{"main":1}']
    assert_rows_equal(
        rig.partitioned("files").select("final_tag", "payload"), [records[3]]
    )
    undelivered_df = (
        rig.partitioned("ledger")
        .filter("record_id > 4")
        .select("record_id", "destination")
    )
    assert_rows_equal(
        undelivered_df, [(5, "unmatched"), (6, "dropped"), (7, "rejected")]
    )
    assert "debug.x" in capsys.readouterr().out


def test_routes_file_applies_in_order_and_rejects_cycles(rig, command):
    grep = {"field": "level", "pattern": "^error$"}
    routes = [
        {"tags": "app.old", "new_tag": "app.new"},
        {"tags": "app.**", "kind": "topic", "destination": "errors", "grep": grep},
        {"tags": "**", "kind": "file", "destination": "rest"},
    ]
    write_tagged_records(
        rig,
        [("app.old", '{"level":"error"}'), ("app", '{"level":"info"}'), ("x", "{}")],
    )
    command_line = f"{ROUTING_COMMAND} --routes @routes.json"

    rig.write_lines("routes.json", [json.dumps([{"tags": "a.*", "new_tag": "a.b"}])])
    with pytest.raises(ValueError, match="circle"):
        command(command_line)
    rig.write_lines("routes.json", [json.dumps(routes)])
    command(command_line)
    ledger_df = rig.partitioned("ledger").select("final_tag", "destination")
    assert_rows_equal(
        ledger_df, [("app.new", "errors"), ("app", "dropped"), ("x", "rest")]
    )


def test_metric_files_are_upserted_and_republished_to_topic(rig, command):
    old_payload = make_metric_payload("a", at(), cpu=1)
    new_payload = make_metric_payload("a", at(), cpu=2)
    rig.write_lines("logs/a/a.json", [old_payload, new_payload])
    command("stream forward-lines --source @logs --topic @input")
    command("stream metrics-upsert --source @input --table @table")
    command("maintain merge-topic --source @input --table @table")
    command("maintain republish-table --table @table --topic @topic")
    assert list(map(json.loads, rig.payloads())) == [json.loads(new_payload)]


def test_lake_is_compacted_backfilled_and_rolled_up(rig, command, capsys):
    for minute in (-2, -1):
        rig.publish([make_metric_payload("a", at(minute))])
    command("stream metrics-lake --source @input?maxFilesPerTrigger=1 --lake @lake")
    rig.publish([make_metric_payload("a", at(0))])
    command("stream metrics-upsert --source @input --table @table")
    command("maintain compact-lake --lake @lake")
    command("maintain backfill-lake --lake @lake --table @table")
    command("maintain roll-up-lake --lake @lake --before-month 202403")
    assert (
        capsys.readouterr().out == "rewrote 2 rows\nadded 1 rows\nrolled up 2 samples\n"
    )
    command("maintain read-lake --lake @lake --folder hostname=a --output @copy")
    assert_rows_equal(
        rig.spark.read.parquet(rig.path("copy")).select("ts"), [(str(at(0)),)]
    )


def test_lake_with_console_output_is_readable_as_plain_parquet(rig, command, capsys):
    for hostname in ("a/b", "c"):
        rig.publish([make_metric_payload(hostname, at(), writes=7)])
        command("stream metrics-lake --source @input --lake @lake --console")
    assert (rig.folder / "lake/hostname=c/month=202403").is_dir()
    assert "a/b" in capsys.readouterr().out
    assert_rows_equal(
        rig.spark.read.parquet(rig.path("lake")).select("hostname"), [("a/b",), ("c",)]
    )
    command("maintain lake-usage --lake @lake --output @usage")
    assert_rows_equal(
        rig.spark.read.parquet(rig.path("usage")).select("bytes_written"), [(70.0,)] * 2
    )


def test_alert_repair_from_lake_is_idempotent(rig, command, capsys):
    for samples in ([(0, 2e6), (10, 0)], [(1, 0), (5, 3e6)]):
        rig.publish(
            [
                make_metric_payload("a", at(minute), writes=writes)
                for minute, writes in samples
            ]
        )
        command("stream mean-alerts --source @input --table @table --typed")
    command("stream metrics-lake --source @input --lake @lake")
    for _ in range(2):
        command("maintain repair-alerts --table @table --lake @lake")
    assert_rows_equal(rig.keyed().select("window_start"), zip(map(at, [-1, 4, 5])))
    assert capsys.readouterr().out.count("withdrawn") == 1


def test_catch_up_table_is_queryable_by_name(rig, command):
    for load in (1, 2):
        rig.publish([make_metric_payload("a", at(), cpu=load)])
        command(
            "stream catch-up --source @input --table @table --name caught_up --log @log"
        )
        assert_rows_equal(
            rig.spark.table("caught_up").select("cpu_usage_usr"), [(str(load),)]
        )
    assert_rows_equal(
        rig.partitioned("log").select("action"), zip(["inserted", "replaced"])
    )


def test_bridge_increments_batch_number_only_for_relayed_batches(rig, command):
    command_line = """stream topic-bridge --source @broker --topics @{topic} --pairs '{"new":"old"}'"""
    for offset, topic in enumerate(["new", "other", "new"]):
        record_df = make_dataframe(
            rig.spark, "topic string, offset bigint", [(topic, offset)]
        )
        record_df.write.parquet(rig.path(f"broker/{offset}"))
        command(command_line)
    relayed_df = with_origin(FolderTopic(rig.path("old")).read(rig.spark, notes=True))
    assert_rows_equal(relayed_df.select("source_offset", "batch_no"), [(0, 1), (2, 2)])


def test_plan_reads_recorded_topic(rig, command):
    rig.publish([make_access_payload("c", at(), "/", 503)])
    command("maintain record-topic --topic @input --data @data --table access_messages")
    command("plan server_status_rates --data @data --output @result")
    rates_df = rig.spark.read.parquet(rig.path("result"))
    assert_rows_equal(rates_df.select("web_server", "error_rate"), [("web", 1.0)])


def test_plan_writes_its_result(rig, command, tables):
    command(f"plan top_missing_pages --data {tables} --output @result")
    result_df = rig.spark.read.parquet(rig.path("result"))
    assert_matches_sql(result_df, tables, sql.get_plan_sql("top_missing_pages"))
