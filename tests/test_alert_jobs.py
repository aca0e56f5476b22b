"""Tests for the streaming alert jobs. Each batch restarts the job from its checkpoint."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.streaming import access_alerts, mean_alerts
from gaugeline.streaming.error_load import start_errors_with_load
from gaugeline.streaming.hosts import read_silences, start_silence_alerts
from gaugeline.streaming.hysteresis import start_hysteresis_alerts
from gaugeline.streaming.scanners import start_scanner_alerts
from gaugeline.streaming.sessions import start_sessions
from tests.comparison import assert_rows_equal
from tests.made_up import at, make_metric_payload, make_access_payload


def test_mean_alert_is_deleted_from_table_when_no_longer_above_threshold(rig):
    job = partial(mean_alerts.start_mean_alerts, **rig.paths("table", "topic"))
    rig.feed(
        job,
        [make_metric_payload("a", at(0, 30), writes=2e6, cpu=None)],
        [make_metric_payload("a", at(1), writes=0)],
    )
    assert_rows_equal(rig.keyed().select("key"), [("a_2024-02-29 23:59:00",)])
    _, deleted_alert = sorted(rig.payloads())
    assert json.loads(deleted_alert) == {
        "hostname": "a",
        "window_start": "2024-03-01 00:00:00",
        "window_end": "2024-03-01 00:02:00",
        "avg_dsk_total_writ": "2000000.0",
        "avg_dsk_total_read": "0.0",
        "avg_mem_usage_used": "0.0",
        "key": "a_2024-03-01 00:00:00",
    }


def test_late_sample_counts_only_in_windows_that_end_after_the_watermark(rig):
    job = partial(
        mean_alerts.start_mean_alerts, table=rig.path("table"), threshold=1, typed=True
    )
    last_query = rig.feed(
        job,
        [
            make_metric_payload("a", at(0, 30), writes=2),
            make_metric_payload("b", at(10)),
        ],
        [
            make_metric_payload("a", at(0, 40), writes=8),
            make_metric_payload("a", at(6, 30), writes=8),
        ],
    )
    alerts = rig.keyed().select("window_start", "avg_dsk_total_writ")
    assert_rows_equal(alerts, [(at(-1), 2.0), (at(0), 2.0), (at(6), 8.0)])
    assert last_query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_change_events_track_alert_lifecycle(rig):
    job = partial(
        mean_alerts.start_alert_changes, **rig.paths("table", "topic"), threshold=10
    )
    rig.feed(
        job,
        *(
            [make_metric_payload(None, at(), writes=writes)]
            for writes in (15, 15, 0, 0, 70)
        ),
    )
    changes = mean_alerts.parse_alert_changes(rig.topic()).select(
        "poll_no", "change", "samples"
    )
    expected = [
        (1, "raised", 1),
        (2, "updated", 2),
        (3, "cleared", 3),
        (5, "raised", 5),
    ]
    assert_rows_equal(changes, expected * 2)


def test_failing_sink_fails_the_job_and_a_restart_completes_the_batch(rig):
    rig.write_lines("blocked", ["a file where the topic's folder should be"])
    job = partial(mean_alerts.start_mean_alerts, table=rig.path("table"))
    with pytest.raises(StreamingQueryException):
        rig.feed(
            partial(job, topic=rig.path("blocked/topic")),
            [make_metric_payload("a", at(), writes=2e6)],
        )
    rig.feed(partial(job, topic=rig.path("topic")), [])
    assert (rig.keyed().count(), rig.topic().count()) == (2, 2)


def test_mean_alerts_require_a_sink(rig):
    with pytest.raises(ValueError, match="table or a topic"):
        mean_alerts.start_mean_alerts(rig.stream(), rig.options())


def test_404_alerts_with_same_key_are_all_retained(rig):
    job = partial(access_alerts.start_status_alerts, table=rig.path("table"))
    batch = [
        make_access_payload("c", at(0, 59), path) for path in ("/a", None, "/twice")
    ]
    rig.feed(job, batch * 2, [*batch[:2], make_access_payload("c", at(1), "/twice")])
    key = "c_2024-03-01 00:00:00"
    alerts = rig.keyed().select("key", "access_path", "count")
    assert_rows_equal(alerts, [(key, "/a", "3"), (key, None, "3")])


def test_non_404_requests_advance_watermark_without_adding_state(rig):
    job = partial(access_alerts.start_status_alerts, table=rig.path("table"))
    late_requests = [
        make_access_payload("c", at(7, 59), "/late"),
        make_access_payload("c", at(8), "/in-time"),
    ]
    last_query = rig.feed(
        job, [make_access_payload("other", at(10), "/", 200)], late_requests * 3
    )
    assert_rows_equal(rig.keyed().select("access_path"), [("/in-time",)])
    assert last_query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_scanner_alert_counts_distinct_pages_and_is_cleared_by_successful_requests(rig):
    job = partial(start_scanner_alerts, **rig.paths("table", "counts"), min_pages=2)
    probes = [make_access_payload("c", at(), path) for path in ("/a?1", "/a?2", "/b")]
    rig.feed(
        job, probes[:1], [*probes[1:], *[make_access_payload("c", at(), "/", 200)] * 3]
    )
    assert_rows_equal(
        rig.keyed().select("requests", "not_found", "missing_pages"), [(6, 3, 2)] * 5
    )
    rig.feed(job, [make_access_payload("c", at(1), "/", 200)])
    assert_rows_equal(rig.keyed().select("window_start"), [(at(-4),)])


def test_late_probes_count_in_open_scanner_windows(rig):
    job = partial(start_scanner_alerts, **rig.paths("table", "counts"))
    probes = [make_access_payload("c", at(7, 30), f"/{i}") for i in range(6)]
    rig.feed(job, [make_access_payload("other", at(10), "/", 200)], probes)
    assert_rows_equal(rig.keyed().select("window_end"), zip(map(at, [9, 10, 11, 12])))


def test_hysteresis_alert_is_extended_without_reading_old_minute_aggregates(rig):
    job = partial(start_hysteresis_alerts, **rig.paths("table", "minutes"))
    rig.feed(
        job,
        [make_metric_payload("a", at(minute), cpu=90 - minute) for minute in range(3)],
    )
    for file in rig.folder.glob("minutes/*/*/*.parquet"):
        # Corrupt the file so that the job fails if it rereads data from the start of the alert.
        file.write_bytes(b"unreadable")
    rig.feed(job, [make_metric_payload("a", at(5000), cpu=40)])
    assert_rows_equal(rig.keyed(), [("a", at(0), None, 4, 90.0)])


def test_late_sample_can_reopen_hysteresis_alert(rig):
    job = partial(start_hysteresis_alerts, **rig.paths("table", "minutes"))
    loads = [50, 60, 30, 20, 40, 70]
    rig.feed(
        job,
        [
            make_metric_payload("a", at(minute), cpu=load)
            for minute, load in enumerate(loads)
        ],
    )
    assert_rows_equal(
        rig.keyed(), [("a", at(1), at(3), 2, 60.0), ("a", at(5), None, 1, 70.0)]
    )
    rig.feed(
        job,
        [
            make_metric_payload("a", at(3), cpu=40),
            make_metric_payload("a", at(3000), cpu=29),
        ],
    )
    assert_rows_equal(rig.keyed(), [("a", at(1), at(3000), 5, 70.0)])


def test_silence_is_closed_by_a_new_sample_and_split_by_a_late_one(rig):
    job = partial(start_silence_alerts, table=rig.path("table"))
    rig.feed(
        job,
        [
            make_metric_payload("a", at(0)),
            make_metric_payload("b", at(8)),
            make_metric_payload("b", at(10)),
        ],
    )
    assert_rows_equal(
        read_silences(rig.spark, rig.path("table")), [("a", at(0), None, 600)]
    )
    rig.feed(
        job,
        [make_metric_payload("a", at(11))],
        [make_metric_payload("a", at(2)), make_metric_payload("a", at(6))],
    )
    expected = [("a", at(2), at(6), 240), ("a", at(6), at(11), 300)]
    assert_rows_equal(read_silences(rig.spark, rig.path("table")), expected)


def test_late_request_merges_two_sessions(rig):
    def make_requests(*minutes):
        return [
            make_access_payload("c", at(minute), "/", agent=None) for minute in minutes
        ]

    rig.feed(
        partial(start_sessions, table=rig.path("table")),
        make_requests(0, 60, 90.5),
        make_requests(30),
    )
    expected = [
        ("c", None, at(0), at(60), 3, 3, 30),
        ("c", None, at(90.5), at(90.5), 1, 1, 10),
    ]
    assert_rows_equal(rig.keyed(), expected)


def test_server_error_is_written_immediately_and_updated_when_metrics_arrive(rig):
    def start_job(access_stream, options):
        outputs = rig.paths("table", "load")
        return start_errors_with_load(
            access_stream, rig.stream("metrics"), options, **outputs
        )

    rig.feed(
        start_job,
        [
            make_access_payload("c", at(1), "/", 503),
            make_access_payload("c", at(1), "/", 404),
        ],
    )
    assert_rows_equal(
        rig.keyed().drop("message_id"), [("web", at(1), 503, 0, None, None)]
    )
    load_by_second = {-1: 99, 0: 10, 30: None, 60: 30, 61: 99}
    samples = [
        make_metric_payload("web", at(0, second), cpu=load, writes=load)
        for second, load in load_by_second.items()
    ]
    rig.publish([*samples, make_metric_payload("other", at(1), cpu=99)], "metrics")
    rig.feed(start_job, [])
    assert_rows_equal(
        rig.keyed().drop("message_id"), [("web", at(1), 503, 3, 20.0, 30.0)]
    )


def test_backlog_samples_with_pre_epoch_timestamps_are_not_dropped(rig):
    job = partial(mean_alerts.start_mean_alerts, table=rig.path("table"))
    timestamps = ["1900/01/01 00:01:00", "1969/12/31 23:59:59", "1970/01/01 00:05:00"]
    rig.feed(
        job,
        [make_metric_payload("a", timestamp, writes=2e6) for timestamp in timestamps],
    )
    assert rig.keyed().count() == 6
