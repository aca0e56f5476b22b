"""Run a streaming job until it is stopped or fails."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial
from inspect import signature
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.cli.arguments import add_subcommands, get_keyword_arguments
from gaugeline.sources.logs import stream_log_lines, stream_tagged_records
from gaugeline.sources.topics import open_topic, stream_broker_records
from gaugeline.streaming import (
    access_alerts,
    bridge,
    catch_up,
    cleaning,
    error_load,
    fan_out,
    hosts,
    hysteresis,
    ingest,
    mean_alerts,
    routing,
    scanners,
    sessions,
    storing,
)
from gaugeline.streaming.progress import watch_progress
from gaugeline.streaming.run import RunOptions

JOBS = {
    "forward-lines": ingest.start_line_forwarding,
    "sensor-ingest": ingest.start_sensor_ingest,
    "access-log-ingest": ingest.start_access_log_ingest,
    "metrics-ingest": ingest.start_metrics_ingest,
    "tag-routing": routing.start_tag_routing,
    "tag-grep": routing.start_tag_grep,
    "tag-tables": routing.start_tag_tables,
    "topic-bridge": bridge.start_topic_bridge,
    "catch-up": catch_up.start_catch_up,
    "metrics-upsert": storing.start_metrics_upsert,
    "metrics-lake": storing.start_metrics_lake,
    "alert-archive": storing.start_alert_archive,
    "fan-out": fan_out.start_fan_out,
    "quarantine": cleaning.start_quarantine,
    "deduplicate": cleaning.start_deduplication,
    "mean-alerts": mean_alerts.start_mean_alerts,
    "alert-changes": mean_alerts.start_alert_changes,
    "closed-windows": mean_alerts.start_closed_windows,
    "hysteresis-alerts": hysteresis.start_hysteresis_alerts,
    "latest-state": hosts.start_latest_state,
    "silence-alerts": hosts.start_silence_alerts,
    "status-alerts": access_alerts.start_status_alerts,
    "status-counts": access_alerts.start_status_counts,
    "scanner-alerts": scanners.start_scanner_alerts,
    "not-found-spread": access_alerts.start_not_found_spread,
    "sessions": sessions.start_sessions,
    "errors-with-load": error_load.start_errors_with_load,
}


class _StreamInput(NamedTuple):
    flag: str
    help: str
    follow: Callable[[SparkSession, str], DataFrame]


def _read_topic_stream(spark: SparkSession, location: str) -> DataFrame:
    return open_topic(location).stream(spark)


# CLI flag and reader for each input stream, keyed by job parameter name.
_INPUTS = {
    "messages": _StreamInput(
        "--source", "kafka://brokers/name, or a topic's folder", _read_topic_stream
    ),
    "access": _StreamInput(
        "--access", "the topic of access messages", _read_topic_stream
    ),
    "metrics": _StreamInput(
        "--metrics", "the topic of metric messages", _read_topic_stream
    ),
    "broker": _StreamInput(
        "--source", "kafka://brokers/one,other, or a folder", stream_broker_records
    ),
    "lines": _StreamInput(
        "--source", "folder with a subfolder of logs per machine", stream_log_lines
    ),
    "records": _StreamInput(
        "--source", "folder of tagged records as JSON lines", stream_tagged_records
    ),
}


def add_commands(group: ArgumentParser) -> None:
    for parser, start in add_subcommands(group, JOBS):
        run_args = parser.add_argument_group("input and progress")
        for name, source in _get_job_inputs(start).items():
            run_args.add_argument(
                source.flag, dest=name, required=True, help=source.help
            )
        run_args.add_argument(
            "--checkpoint", required=True, help="folder to resume from"
        )
        run_args.add_argument(
            "--once", action="store_true", help="stop when the input is used up"
        )
        run_args.add_argument(
            "--every", default=RunOptions.every, help="least time between batches"
        )
        run_args.add_argument(
            "--console", action="store_true", help="print a sample of each batch"
        )
        parser.set_defaults(run=partial(_run_job, start))


def _get_job_inputs(start: Callable[..., StreamingQuery]) -> dict[str, _StreamInput]:
    return {
        name: _INPUTS[name] for name in signature(start).parameters if name in _INPUTS
    }


def _run_job(
    start: Callable[..., StreamingQuery], spark: SparkSession, options: Namespace
) -> None:
    inputs = _get_job_inputs(start).items()
    streams = {
        name: source.follow(spark, getattr(options, name)) for name, source in inputs
    }
    run_options = RunOptions(
        options.checkpoint, options.once, options.every, options.console
    )
    query = start(**streams, run=run_options, **get_keyword_arguments(start, options))
    try:
        for summary in watch_progress(query):
            print(json.dumps(summary), file=sys.stderr)
    finally:
        query.stop()
