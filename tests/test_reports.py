"""Tests for reports on boundary cases and on time ranges longer than the recorded tables cover."""

import pytest

from gaugeline.records.layout import RecordLayout
from gaugeline.reports import alert_history, metric_series, rules, traffic
from gaugeline.reports.detection import find_first_alerts
from gaugeline.reports.schema_drift import profile_fields
from gaugeline.sources.tables import SCHEMAS
from tests.comparison import assert_rows_equal
from tests.made_up import (
    make_alert_payload,
    at,
    make_dataframe,
    make_message_log,
    make_metric_payload,
    make_access_payload,
)


@pytest.mark.parametrize("half_life_seconds", [1, 300])
def test_ewma_uses_full_history(spark, half_life_seconds):
    minutes = [-10_000_000, *range(0, 3000, 7), 3001, 3002, 9000]
    loads = {minute: float(minute % 97) for minute in minutes}

    def expected_ewma(now):
        weights = {
            m: 0.5 ** ((now - m) * 60 / half_life_seconds) for m in minutes if m <= now
        }
        return sum(loads[m] * weight for m, weight in weights.items()) / sum(
            weights.values()
        )

    messages_df = make_message_log(
        spark,
        [
            make_metric_payload("a", at(minute), cpu=load)
            for minute, load in loads.items()
        ],
    )
    result_df = metric_series.compute_load_ewma(
        messages_df, half_life_seconds=half_life_seconds
    )
    assert_rows_equal(
        result_df,
        [("a", at(minute), loads[minute], expected_ewma(minute)) for minute in minutes],
    )


def test_interpolates_ten_minute_gap_but_not_eleven(spark):
    messages_df = make_message_log(
        spark,
        [make_metric_payload("a", at(minute), cpu=minute) for minute in (55, 66, 78)],
    )
    expected = [
        ("a", at(minute), float(minute), 55 < minute < 66)
        for minute in (*range(55, 67), 78)
    ]
    assert_rows_equal(metric_series.interpolate_gaps(messages_df), expected)


def test_multi_day_episode_merges_into_one_row(spark):
    messages_df = make_message_log(
        spark, [make_alert_payload("a", at(minute)) for minute in range(0, 10_000, 2)]
    )
    assert_rows_equal(
        alert_history.merge_alert_episodes(messages_df),
        [("a", at(0), at(10_000), 5000, 2e6)],
    )


def test_zero_traffic_is_reported_as_drop_until_feed_ends(spark):
    messages_df = make_message_log(
        spark,
        [make_access_payload("c", at(minute), "/", 200) for minute in range(-70, -10)],
    )
    expected = [("web", at(-10), 0, 5.0), ("web", at(-5), 0, 55 / 12)]
    assert_rows_equal(traffic.detect_traffic_drops(messages_df), expected)


def test_incident_is_detected_only_by_overlapping_window(spark):
    messages_df = make_message_log(
        spark,
        [
            make_metric_payload("a", at(0, 30), cpu=90),
            make_metric_payload("b", at(5), writes=2e6),
        ],
    )
    periods = [(at(-5), None), (at(-5), at(-1)), (at(1), at(3)), (at(2), at(9))]
    incidents = [
        (incident_id, "a", *period, "cpu") for incident_id, period in enumerate(periods)
    ]
    result_df = find_first_alerts(
        messages_df, make_dataframe(spark, SCHEMAS["host_incidents"], incidents)
    )
    expected = [(0, 360), (1, None), (2, 60), (3, None)]
    assert_rows_equal(result_df.select("incident_id", "delay_seconds"), expected)


def test_invalid_rules_are_logged_and_produce_no_alerts(spark, caplog):
    invalid_rules = [
        (1, "gpu", ">", 0.0, 2, 1, None),
        (2, "dsk_total_writ", ">", 0.0, 2, 0, None),
    ]
    messages_df = make_message_log(spark, [make_metric_payload("a", at(), writes=1)])
    assert_rows_equal(
        rules.evaluate_rules(
            messages_df, make_dataframe(spark, SCHEMAS["alert_rules"], invalid_rules)
        ),
        [],
    )
    assert "rule 1 is ignored: unknown measure" in caplog.text
    assert "rule 2 is ignored: slide" in caplog.text


def test_field_profile_distinguishes_json_keys_from_similar_text(spark):
    payload = r'{"a1" : "x\":1", "n":-1.5E+3, "n":true, "o":{"2":[{"hidden":1}],"":null}, "e":0}'
    profile_df = profile_fields(
        make_message_log(spark, [payload, "[]"]), RecordLayout.flat("a1")
    )
    field_types = {
        "a1": "string",
        "n": "boolean",
        "o": "object",
        "o.2": "array",
        "o.": "null",
    }
    expected = [
        (path, json_type, path == "a1")
        for path, json_type in (field_types | {"e": "number"}).items()
    ]
    assert_rows_equal(
        profile_df.select("field_path", "json_type", "declared"), expected
    )
