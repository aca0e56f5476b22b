"""Test data builders. All hosts, addresses and metric values are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.records.metrics import METRIC_RECORD, REPORTED_MEASURES

SITE_URL = "https://www.site.example"

_BASE_TIME = datetime(2024, 3, 1)
_MESSAGES_SCHEMA = "message_id bigint, poll_no int, received_at timestamp, sender string, payload string"


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a naive UTC datetime at the given offset from 2024-03-01 00:00:00."""
    return _BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def make_metric_payload(
    hostname: object, time: datetime | str | None, **measures: object
) -> str:
    """Return a JSON metric payload. Measures default to 0; ``cpu`` and ``writes`` are aliases."""
    aliases = {"cpu": "cpu_usage_usr", "writes": "dsk_total_writ"}
    values = dict.fromkeys(REPORTED_MEASURES, 0)
    values |= {aliases.get(name, name): value for name, value in measures.items()}
    groups: dict[str, dict] = {}
    for name, value in values.items():
        _, group, field = METRIC_RECORD.paths[name]
        groups.setdefault(group, {})[field] = None if value is None else str(value)
    return json.dumps(
        {"hostname": hostname, "@timestamp": format_timestamp(time), "dstat": groups}
    )


def make_access_payload(
    host: str | None,
    time: datetime | str,
    path: str | None,
    code: object = 404,
    **overrides: object,
) -> str:
    """Return a JSON access log payload."""
    fields = {
        "host": host,
        "method": "GET",
        "path": path,
        "code": code,
        "size": 10,
        "agent": "ua",
    }
    return json.dumps({**fields, "timestamp": format_timestamp(time), **overrides})


def make_alert_payload(
    hostname: str | None, window_start: datetime, writes: object = "2.0E6"
) -> str:
    """Return a JSON alert payload for a two-minute window."""
    bounds = {
        "window_start": str(window_start),
        "window_end": str(window_start + timedelta(minutes=2)),
    }
    return json.dumps({"hostname": hostname, **bounds, "avg_dsk_total_writ": writes})


def format_timestamp(time: datetime | str | None) -> str | None:
    return f"{time:%Y/%m/%d %H:%M:%S}" if isinstance(time, datetime) else time


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, map(_as_utc, row), strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_message_log(
    spark: SparkSession, *polls: Sequence[str | None], sender: str = "web"
) -> DataFrame:
    """Return a message log containing the payloads of each poll in order."""
    payloads = [
        (poll_no, payload) for poll_no, poll in enumerate(polls, 1) for payload in poll
    ]
    rows = [
        (message_id, poll_no, at(), sender, payload)
        for message_id, (poll_no, payload) in enumerate(payloads, 1)
    ]
    return make_dataframe(spark, _MESSAGES_SCHEMA, rows)


def _as_utc(value: object) -> object:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
