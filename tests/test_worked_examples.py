"""Tests for plans on small synthetic boundary cases with hand-computed expected results."""

import json
from datetime import datetime, timedelta
from itertools import product

import pytest

from gaugeline.plans.catalog import all_plans
from gaugeline.sources.tables import SCHEMAS, write_table
from tests.comparison import assert_rows_equal
from tests.made_up import (
    make_alert_payload,
    at,
    make_dataframe,
    make_message_log,
    make_metric_payload,
    make_access_payload,
    format_timestamp,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a plan runner that accepts payloads for message logs and rows for other tables."""

    def run_plan(name, **tables):
        for table_name, rows in tables.items():
            if table_name.endswith("_messages"):
                write_table(
                    make_message_log(spark, rows).coalesce(1), str(tmp_path), table_name
                )
            else:
                make_dataframe(spark, SCHEMAS[table_name], rows).write.parquet(
                    f"{tmp_path}/{table_name}.parquet"
                )
        return all_plans()[name](spark, str(tmp_path))

    return run_plan


def test_alert_storm_requires_three_hosts_and_a_quarter_of_all_hosts(run):
    start_minutes = {"abc": 0, "d": 1, "abce": 2, "fgh": 10}
    payloads = [
        make_alert_payload(host, at(minute))
        for hosts, minute in start_minutes.items()
        for host in hosts
    ]
    payloads += [
        make_alert_payload(host, at(20 + 5 * i)) for i, host in enumerate("ijklm")
    ]
    assert_rows_equal(
        run("alert_storms", alert_messages=payloads * 2), [(at(1), at(4), 5, 5)]
    )


def test_record_is_late_once_the_watermark_reaches_the_end_of_its_minute(run):
    payloads = [
        make_metric_payload("a", time) for time in (at(3), at(0, 59), at(1), at(2, 30))
    ]
    result_df = run(
        "lateness_limit_tuning", metric_messages=payloads, access_messages=[]
    )
    late_counts = {0: 3, 30: 2, 60: 2, 120: 1} | dict.fromkeys(
        [180, 300, 600, 1800, 3600], 0
    )
    assert_rows_equal(
        result_df,
        [
            ("metrics", limit, 4, count, count / 4)
            for limit, count in late_counts.items()
        ],
    )


def test_lag_percentiles_are_not_interpolated(run):
    metric_payloads = [
        make_metric_payload("a", at(0, -lag)) for lag in (-5, 10, 180, 181)
    ]
    access_payloads = [
        make_access_payload("c", at(0, -lag), "/") for lag in (120, 121, 122)
    ]
    expected = [
        ("metrics", "web", at(), 4, -5, 10, 181, 181, 1),
        ("access", "web", at(), 3, 120, 121, 122, 122, 2),
    ]
    assert_rows_equal(
        run(
            "ingest_lag_report",
            metric_messages=metric_payloads,
            access_messages=access_payloads,
        ),
        expected,
    )


def test_login_guessing_requires_five_failures_within_ten_minutes_and_since_last_success(
    run,
):
    def make_login_attempts(host, *success_times):
        failures = [
            make_access_payload(host, at(), f"/login?{attempt}", 401)
            for attempt in range(5)
        ]
        return failures + [
            make_access_payload(host, time, "/login", 204) for time in success_times
        ]

    payloads = make_login_attempts("quick", at(10), at(10)) + make_login_attempts(
        "slow", at(10, 1)
    )
    expected = [(6, "quick", "/login", at(10), 5, at())]
    assert_rows_equal(run("login_guessing", access_messages=payloads), expected)


def test_backtest_counts_consecutive_alerts_as_one_episode(run):
    payloads = [
        make_metric_payload("a", at(minute), writes=500_000) for minute in (0, 3)
    ]
    counts_by_window = {1: (2, 1, 2), 2: (4, 1, 2), 5: (8, 1, 1), 10: (13, 1, 1)}
    result_df = run("threshold_backtest", metric_messages=payloads).filter("alerts > 0")
    assert_rows_equal(
        result_df,
        [(minutes, 250_000, *counts) for minutes, counts in counts_by_window.items()],
    )


def test_rule_window_means_match_brute_force_for_any_length_and_slide(run):
    loads = {-9: 1.0, -1: 2.0**90, 0: 3.0, 2: 4.0, 6: 5.0, 7: 6.0, 1500: 7.0}
    window_specs = [(1, 1), (7, 3), (6, 6), (1440, 7)]
    rules = [
        (rule_id, "dsk_total_writ", ">", 0.0, *spec, None)
        for rule_id, spec in enumerate(window_specs)
    ]
    expected = []
    for (rule_id, (length, slide)), start in product(
        enumerate(window_specs), range(-1500, 1501)
    ):
        window_loads = [
            load for minute, load in loads.items() if start <= minute < start + length
        ]
        if window_loads and not (at(start) - datetime(1970, 1, 1)) % timedelta(
            minutes=slide
        ):
            mean = sum(window_loads) / len(window_loads)
            expected.append(
                (rule_id, "a", at(start), at(start + length), len(window_loads), mean)
            )
    payloads = [
        make_metric_payload("a", at(minute), writes=load)
        for minute, load in loads.items()
    ]
    assert_rows_equal(
        run("rule_driven_alerts", metric_messages=payloads, alert_rules=rules), expected
    )


def test_invalid_sensor_lines_do_not_split_state_run(run):
    states = [
        (1, 0, "dry"),
        (1, 0, "dry"),
        (2, 1, ""),
        (4, 2, "Dry"),
        (3, 2, "dry"),
        (5, 3, "dry"),
    ]
    lines = [
        (
            line_id,
            "probe",
            json.dumps({"date": format_timestamp(at(minute)), "main": state}),
        )
        for line_id, minute, state in states
    ]
    expected = [
        (1, "dry", at(0), at(2), 2),
        (2, "Dry", at(2), at(3), 1),
        (3, "dry", at(3), None, 1),
    ]
    assert_rows_equal(
        run("sensor_state_runs", sensor_lines=lines).drop("device"), expected
    )


def test_page_is_reported_missing_after_three_404s_since_last_success(run):
    payloads = [
        make_access_payload("a", at(1), page, 200) for page in ("/gone", "/tied")
    ]
    payloads += [
        make_access_payload(host, at(2), "/gone?x") for host in ("a", "a", None)
    ]
    payloads += [
        make_access_payload("a", at(minute), page)
        for minute in (1, 2, 3)
        for page in ("/tied", "/never")
    ]
    assert_rows_equal(
        run("pages_gone_missing", access_messages=payloads),
        [("/gone", at(1), at(2), 3, 1)],
    )


def test_burst_can_cross_minute_boundary_but_must_span_under_sixty_seconds(run):
    seconds_by_host = {"split": (30, 59, 89), "slow": (30, 59, 90), "plain": (5, 5, 5)}
    payloads = [
        make_access_payload(host, at(0, second), "/x")
        for host in seconds_by_host
        for second in seconds_by_host[host]
    ]
    expected = [
        ("split", "/x", "ua", at(0, 89), 3, True),
        ("plain", "/x", "ua", at(0, 5), 3, False),
    ]
    assert_rows_equal(
        run("not_found_rolling_bursts", access_messages=payloads), expected
    )


def test_undelivered_records_are_counted_by_reason(run):
    tagged_payloads = [("typo", "{}")] * 2 + [
        ("sensor.data", "{}"),
        ("sample", "{"),
        ("sample", "{}"),
    ]
    records = [
        (n, tag, at(n), payload) for n, (tag, payload) in enumerate(tagged_payloads)
    ]
    expected = [
        ("typo", "unmatched", 2, at(0), at(1), 1),
        ("sensor.data", "dropped", 1, at(2), at(2), 2),
        ("sample", "rejected", 1, at(3), at(3), 3),
    ]
    assert_rows_equal(
        run("undelivered_tag_report", collector_records=records), expected
    )


def test_collected_metric_alerts_use_emission_time(run):
    payloads = [make_metric_payload("a", at(500), writes=writes) for writes in (2e6, 0)]
    records = [
        (n, "sensor.resource", at(n, 59.9), payload)
        for n, payload in enumerate(payloads)
    ]
    alerts_df = run("collected_metrics_to_alerts", collector_records=records)
    assert_rows_equal(
        alerts_df.select("window_start", "samples", "avg_dsk_total_writ"),
        [(at(-1), 1, 2e6)],
    )


def test_reporting_completeness_includes_hours_without_samples(run):
    times = [at(-125), *[at(-120)] * 3, at(-120, 10), "2000/01/01 00:00:00"]
    payloads = [make_metric_payload("a", time) for time in times]
    result_df = run("host_reporting_completeness", metric_messages=payloads)
    hourly_counts = {
        -180: (30, 1, 0),
        -120: (360, 2, 1),
        -60: (360, 0, 0),
        0: (1, 1, 0),
    }
    assert_rows_equal(
        result_df,
        [
            ("a", at(start), *counts, counts[1] / counts[0])
            for start, counts in hourly_counts.items()
        ],
    )


def test_new_low_traffic_server_uses_available_history_as_baseline(run):
    payloads = [
        make_access_payload("c", at(minute), "/", 200) for minute in (-15, -15, -10)
    ]
    assert_rows_equal(
        run("server_traffic_drops", access_messages=payloads), [("web", at(-5), 0, 1.5)]
    )


def test_monthly_usage_averages_samples_per_reading_and_uses_nearest_rank_p95(run):
    payloads = [
        make_metric_payload("a", at(5 * n), net_total_send=n, dsk_total_read=None)
        for n in range(20)
    ]
    payloads.append(
        make_metric_payload("a", at(), writes=8, net_total_send=-1, dsk_total_read=-1)
    )
    expected = [("a", "202403", 20, 40.0, None, 0.0, 1900.0, 18.0)]
    assert_rows_equal(run("lake_monthly_usage", metric_messages=payloads), expected)
