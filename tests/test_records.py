"""Tests for parsing each record format. The malformed payloads and log lines are synthetic."""

import numpy as np
import pytest

from gaugeline.records.access import (
    LOG_RECORD,
    parse_not_found_requests,
    parse_log_lines,
    parse_requests,
)
from gaugeline.records.alerts import format_alerts
from gaugeline.records.layout import RecordLayout
from gaugeline.records.metrics import (
    CPU_TOTAL,
    METRIC_RECORD,
    parse_keyed_metrics,
    typed_metrics,
)
from tests.awkward import MALFORMED_PAYLOADS, EDGE_CASE_NAMES
from tests.comparison import assert_rows_equal
from tests.made_up import (
    at,
    make_dataframe,
    make_message_log,
    make_metric_payload,
    make_access_payload,
)

LAYOUT = RecordLayout({"a": ("a",), "b": ("x/y", "b.c"), "z": ("z",)})


def assert_flattened(spark, cases):
    flattened_df = LAYOUT.flatten(make_dataframe(spark, "payload string", zip(cases)))
    assert_rows_equal(
        flattened_df, [(payload, *fields) for payload, fields in cases.items()]
    )


def test_payload_must_be_a_single_valid_json_object(spark):
    malformed = [
        '{"a":"1"',
        '{"a":"1"}x',
        '{"a":"1"}}',
        '{"a":"1"}]}',
        '{"a":"1",}',
        "{'a':'1'}",
    ]
    malformed += [
        '{"a":"1","x/y":{"b.c":tru}}',
        '{"a":"1","x/y":[1,}',
        '{"z":tru,"a":"1"}',
    ]
    malformed += ['{"a":"1","u":NaN}', '{"a":"1","u":01}']
    malformed += ['{"a":"1","z":"\t"}', r'{"a":"1","u":"\x"}', r'{"z":"\x","a":"1"}']
    assert_flattened(
        spark,
        dict.fromkeys([*MALFORMED_PAYLOADS, *malformed], (False, None, None, None)),
    )


def test_irregular_field_does_not_affect_other_fields(spark):
    cases = {
        " {\n} ": (True, None, None, None),
        '{"a":2.50,"z":false}': (True, "2.5", None, "false"),
        '{"x/y":{"b.c":{"k": [1, "2"]}}}': (True, None, '{"k":[1,"2"]}', None),
        '{"a":"1","x/y":"text","z":"2"}': (True, "1", None, "2"),
        '{"a":"1","x/y":[{"b.c":"3"}],"z":"2"}': (True, "1", None, "2"),
        '{"a":"first","A":"other","a":"last","z":"1","z":null}': (
            True,
            "last",
            None,
            None,
        ),
    }
    assert_flattened(spark, cases)


def test_nest_and_flatten_round_trip(spark):
    columns = METRIC_RECORD.columns
    rows = [
        tuple(np.resize(np.array(EDGE_CASE_NAMES[offset:]), len(columns)).tolist())
        for offset in range(3)
    ]
    rows.append((None,) * len(columns))
    flat_df = make_dataframe(
        spark, ", ".join(f"{name} string" for name in columns), rows
    )
    nested_df = flat_df.select(METRIC_RECORD.nest().alias("payload"))
    assert_rows_equal(METRIC_RECORD.flatten(nested_df).select(columns), rows)


def test_keys_skip_missing_parts(spark):
    messages_df = make_message_log(
        spark,
        [
            make_metric_payload("a", "junk"),
            make_metric_payload(None, at()),
            make_metric_payload("", None),
            "junk",
        ],
    )
    assert_rows_equal(
        parse_keyed_metrics(messages_df).select("key"),
        zip(["a_junk", "2024/03/01 00:00:00", "", ""]),
    )


def test_cpu_total_sums_non_idle_states_as_floats(spark):
    cpu_fields = {
        "cpu": 2**24,
        "cpu_usage_sys": 1,
        "cpu_usage_wai": 1,
        "cpu_usage_idl": 50,
    }
    messages_df = make_message_log(
        spark,
        [
            make_metric_payload("a", at(), **cpu_fields),
            make_metric_payload("b", at(), cpu_usage_hiq=None),
        ],
    )
    totals_df = typed_metrics(messages_df, [CPU_TOTAL]).select("hostname", CPU_TOTAL)
    assert dict(totals_df.collect()) == {"a": 2**24, "b": None}


def test_unknown_measures_are_rejected(spark):
    with pytest.raises(ValueError, match="gpu"):
        typed_metrics(make_message_log(spark), ["gpu"])


def test_requests_require_valid_timestamp(spark):
    valid_payload = make_access_payload("a", at(), "/p?q", " 404", size=2**40)
    messages_df = make_message_log(
        spark, [valid_payload, make_access_payload("b", "junk", "/")]
    )
    requests_df = parse_requests(
        messages_df, "access_path", "access_code", "access_size"
    )
    expected = [(at(), "/p", 404, 2**40)]
    assert_rows_equal(
        requests_df.select("ts", "page", "access_code", "access_size"), expected
    )


def test_404_filter_matches_escaped_and_padded_codes_without_false_positives(spark):
    escaped_payload = make_access_payload("escaped", at(), "/", "CODE").replace(
        "CODE", r"4\u00304"
    )
    other_payloads = [
        make_access_payload("padded", at(), "/", " +0404"),
        make_access_payload("found", at(), "/404", 200),
    ]
    result_df = parse_not_found_requests(
        make_message_log(spark, [escaped_payload, *other_payloads]), "host"
    )
    assert_rows_equal(result_df.select("host"), [("escaped",), ("padded",)])


def test_log_parsing_preserves_raw_fields_and_adds_utc_timestamp(spark):
    time = "01/Mar/2024:05:29:59 +0530"
    cases = {
        r'"GET /\"\\ HTTP/1.1" 404 7 "" "b \" \"c"': (
            "GET",
            r"/\"\\",
            "404",
            "7",
            "",
            r"b \" \"c",
        ),
        '"GET /$1" 200 - "-" "ua "': ("GET", "/$1", "200", "-", "-", "ua "),
        '"-" 408 0': ("-", None, "408", "0", None, None),
    }
    lines_df = make_dataframe(
        spark, "line string", [(f'"h id "u" [{time}] {suffix}',) for suffix in cases]
    )
    expected = [
        ('"h', '"u"', *fields, time, "2024/02/29 23:59:59") for fields in cases.values()
    ]
    assert_rows_equal(parse_log_lines(lines_df).select(LOG_RECORD.columns), expected)


def test_log_lines_must_fully_match_format(spark):
    valid_line = 'h - - [01/Mar/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "ua"'
    edits = [
        ("01/Mar", "30/Feb"),
        ("Mar", "mar"),
        ("+0000", "+0060"),
        ("200", "20"),
        (' "ua"', ""),
    ]
    invalid_lines = [
        "",
        valid_line[:-1],
        valid_line + valid_line,
        valid_line + "\n",
        " " + valid_line,
        *(valid_line.replace(*e) for e in edits),
    ]
    long_line = valid_line.replace("ua", r"x\" " * 50_000)
    parsed_df = parse_log_lines(
        make_dataframe(
            spark, "line string", zip([valid_line, long_line, *invalid_lines])
        )
    )
    assert_rows_equal(
        parsed_df.filter("fits").select("line"), [(valid_line,), (long_line,)]
    )


def test_formatted_alerts_have_utc_timestamps_and_key(spark):
    schema = "hostname string, window_start timestamp, mean double"
    alerts_df = make_dataframe(
        spark, schema, [("a", at(), 12_500_000.0), (None, at(), None)]
    )
    start = "2024-03-01 00:00:00"
    expected = [("a", start, "1.25E7", f"a_{start}"), (None, start, None, start)]
    assert_rows_equal(format_alerts(alerts_df, "hostname"), expected)
