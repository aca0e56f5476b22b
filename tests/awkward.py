"""Recorded test tables extended with synthetic edge-case rows, some deliberately malformed."""

import json
from collections.abc import Iterable, Sequence
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gaugeline.sources.tables import SCHEMAS
from tests.made_up import (
    SITE_URL,
    make_alert_payload,
    at,
    make_metric_payload,
    make_access_payload,
    format_timestamp,
)

# Names that a file system, a directory listing or type inference could misinterpret.
EDGE_CASE_NAMES = (
    None,
    "",
    " padded ",
    "007",
    "UPPER",
    "upper",
    "a/b:c=d",
    "a%2Fb",
    "..",
    "_hidden",
    "{a,b}*",
    "~tilde",
    "~sha256-0",
    'quo"te\\',
    "line\nbreak",
    "__HIVE_DEFAULT_PARTITION__",
    "監視🙂",
    "long" * 100,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "junk",
    "null",
    "7",
    '"a"',
    "[]",
    "[{}]",
    '{"a":',
    "{} {}",
    "{},{}",
)
MALFORMED_PAYLOADS += (
    '{"main":1}],"x":[1',
    '{"main":1}],"closed":true} junk',
    '{"main":1}]}',
)
EDGE_CASE_NUMBERS = (
    " 5 ",
    "+.5",
    "5.",
    "1e3",
    "-7",
    "1e39",
    "NaN",
    "Infinity",
    "1f",
    "0x1",
    "1,5",
    "",
    None,
)
INVALID_TIMES = (
    None,
    "",
    "2024/02/30 00:00:00",
    "2024/3/1 00:00:00",
    "2024-03-01 00:00:00",
)
CLOCK_RESET_TIMES = (
    "2000/01/01 00:00:05",
    "1969/12/31 23:59:59",
    "1900/01/01 00:00:00",
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the recorded tables, appending edge-case rows with new IDs."""
    edge_case_rows = {
        "metric_messages": _generate_message_rows(_metric_payloads(), with_sender=True),
        "access_messages": _generate_message_rows(_access_payloads(), with_sender=True),
        "alert_messages": _generate_message_rows(_alert_payloads(), with_sender=False),
        "access_lines": zip(cycle(EDGE_CASE_NAMES[1:]), _access_lines()),
        "sensor_lines": _sensor_lines(),
        "collector_records": _tagged_records(),
        "alert_rules": _rules(),
        "host_incidents": _incidents(),
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in edge_case_rows:
            table = pa.concat_tables([table, _assign_ids(edge_case_rows[name], table)])
        pq.write_table(table, target_dir / f"{name}.parquet")


def _assign_ids(rows: Iterable[Sequence], table: pa.Table) -> pa.Table:
    rows_with_ids = enumerate(rows, pc.max(table.column(0)).as_py() + 1)
    records = [
        dict(zip(table.column_names, (row_id, *row), strict=True))
        for row_id, row in rows_with_ids
    ]
    return pa.Table.from_pylist(records, table.schema)


def _generate_message_rows(
    payloads: Iterable[str | None], with_sender: bool
) -> Iterable[tuple]:
    for payload, poll, sender in zip(
        payloads, cycle([1, 2, 3, 3]), cycle(EDGE_CASE_NAMES)
    ):
        yield (poll, at(1, 0.5), *[sender] * with_sender, payload)


def _metric_payloads() -> Iterable[str | None]:
    yield from MALFORMED_PAYLOADS
    for name in EDGE_CASE_NAMES:
        for second in (-70, 0, 0, 59, 60, 400):
            yield make_metric_payload(
                name, at(0, second), cpu=40 + second % 31, writes=3e6 + second
            )
    for second, number in enumerate(EDGE_CASE_NUMBERS):
        yield make_metric_payload("numbers", at(0, second), cpu=number, writes=number)
    yield from (
        make_metric_payload("clock", time, cpu=60, writes=2e6)
        for time in INVALID_TIMES + CLOCK_RESET_TIMES
    )
    yield make_metric_payload({"nested": [1, True]}, at())
    for body in ("text", "", 5, [], [{}], {"paging": [1], "system": {"int": 2.50}}):
        yield json.dumps(
            {"dstat": body, "hostname": "shapes", "@timestamp": format_timestamp(at())}
        )


def _access_payloads() -> Iterable[str | None]:
    yield from MALFORMED_PAYLOADS
    for name in EDGE_CASE_NAMES:
        for second in (58, 59, 59, 60, 119):
            yield make_access_payload(
                name,
                at(0, second),
                name,
                agent=name,
                referer=f"{SITE_URL}/?from={name}",
            )
    for code in (" 404 ", "+404", "0404", 404.0, "4294967700", "", None, 503):
        for size in ("-5", 2**40, "1.5", " 7 "):
            yield make_access_payload(
                "codes", at(), "/codes?", code, size=size, referer=f"{SITE_URL}.other/"
            )
    yield from (
        make_access_payload("clock", time, "/")
        for time in INVALID_TIMES + CLOCK_RESET_TIMES * 3
    )
    login_attempts = [
        (-601, 401),
        *[(-600, 401)] * 4,
        (0, 401),
        (0, 200),
        (0, 401),
        (1, 204),
    ]
    yield from (
        make_access_payload("guesser", at(0, second), "/in", code)
        for second, code in login_attempts
    )


def _alert_payloads() -> Iterable[str | None]:
    yield from MALFORMED_PAYLOADS
    for name, writes in zip(EDGE_CASE_NAMES, cycle(EDGE_CASE_NUMBERS)):
        yield from (
            make_alert_payload(name, at(0, second), writes)
            for second in (0, 0, 120, 241)
        )


def _access_lines() -> Iterable[str]:
    prefix = "203.0.113.9 - - [01/Mar/2024:09:00:00 +0900]"
    yield from ("", prefix, f'{prefix} "" 404 1', f'{prefix} "GET / HTTP/1.1" 404 1 ')
    yield from [
        f'{prefix} "-" 404 -',
        rf'{prefix} "GET /a\"b\\" 404 1 "" "x \"y\""',
    ] * 3


def _sensor_lines() -> Iterable[tuple]:
    yield from (("broken", line) for line in MALFORMED_PAYLOADS[1:])
    for second, main_value in enumerate(
        (" ", "", None, 5, True, {"a": "1"}, "on", "on", "On")
    ):
        fields = {
            "topic": "other",
            "date": format_timestamp(at(0, second // 2)),
            "main": main_value,
        }
        yield "", json.dumps(
            {**fields, "inner": {"topic": "kept"}, "text": '"topic":"x"'}
        )


def _tagged_records() -> Iterable[tuple]:
    tags = [
        "",
        ".",
        "sample.",
        "td..x",
        "td.a.",
        "sensor.resource.",
        "sensor.data\n",
        "debugs",
    ]
    tags += [
        pattern.format(name)
        for name in EDGE_CASE_NAMES[1:]
        for pattern in ("td.{0}.{0}", "sample.{0}")
    ]
    for tag in (*tags, "sensor.resource", "apache.test", "sensor.data"):
        for payload in (
            '{"message":"a\\nsamples","@timestamp":1,"topic":"x"}',
            " { } ",
            "[]",
        ):
            yield tag, at(0, 0.999999), payload


def _rules() -> Iterable[tuple]:
    yield "cpu_usage_total", "<", 45.0, 1440, 7, "a%"
    yield "dsk_total_writ", ">", float("nan"), 2, 1, None
    yield "dsk_total_writ", ">=", 0.0, 2, 1, None
    yield from (
        ("dsk_total_writ", ">", 0.0, 2, slide, None) for slide in (0, -1, 3, None)
    )


def _incidents() -> Iterable[tuple]:
    yield "007", at(0, 59.5), None, None
    yield "UPPER", at(5), at(-5), "cpu"
    yield "upper", at(-1), at(60 * 24 * 365 * 50), "disk"
    yield "nowhere", at(), at(1), "disk"
