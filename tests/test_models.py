"""Tests that compare models with brute-force references or evaluate them on held-out data."""

import numpy as np
import pandas as pd
import pytest

from gaugeline.models import cpu_forecast, incidents, path_templates, robots
from gaugeline.plans import learning, pages
from gaugeline.records.metrics import ALERT_MEASURES
from gaugeline.reports.incident_causes import rank_likely_causes
from tests.brute_force import reference_roc_auc, reference_kmeans_cost
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.made_up import (
    at,
    make_dataframe,
    make_message_log,
    make_metric_payload,
    make_access_payload,
)

pytestmark = pytest.mark.slow

MEASURES = list(ALERT_MEASURES)


@pytest.fixture
def large(test_data):
    return str(test_data / "sf0.1")


def standardise(values):
    values = np.asarray(values, dtype=float)
    has_variance = np.ptp(values, axis=0) > 0
    return np.divide(
        values - values.mean(0),
        values.std(0),
        np.zeros_like(values),
        where=has_variance,
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, tables):
    query = "-- uses: named_samples\nSELECT * FROM named_samples"
    expected = []
    for _, host_pdf in (
        run_sql(tables, query).to_pandas().dropna(subset=MEASURES).groupby("hostname")
    ):
        if len(host_pdf) >= 30:
            z = standardise(host_pdf[MEASURES])
            scores = (z @ np.linalg.inv(z.T @ z / len(z) + 0.01 * np.eye(4)) * z).sum(
                axis=1
            )
            expected += zip(
                host_pdf.message_id,
                scores.tolist(),
                (scores > 18.47).tolist(),
                strict=True,
            )
    scored_df = learning.multivariate_anomaly_scores(spark, tables)
    assert_rows_equal(scored_df.select("message_id", "score", "is_anomaly"), expected)


def test_load_profile_clusters_are_near_optimal_and_deterministic(spark, tables):
    query = """-- uses: named_samples
        SELECT hostname, time_bucket(INTERVAL 5 MINUTE, event_time), avg(cpu_usage_total),
               ln(1 + avg(dsk_total_writ)), ln(1 + avg(dsk_total_read)), ln(1 + avg(mem_usage_used))
        FROM named_samples
        WHERE COLUMNS('cpu_usage_total|dsk_total_|mem_usage_used') >= 0 GROUP BY 1, 2"""
    windows = collect_sorted_rows(run_sql(tables, query))
    assignments = collect_sorted_rows(learning.load_profile_clusters(spark, tables))
    assert [row[:2] for row in assignments] == [row[:2] for row in windows]

    points = standardise([row[2:] for row in windows])
    clusters, distances = np.array([row[2:] for row in assignments]).T
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) == {0, 1, 2, 3}
    assert distances == pytest.approx(np.linalg.norm(points - centroids, axis=1))
    assert (distances**2).sum() <= 1.02 * reference_kmeans_cost(points, 4)
    assert_rows_equal(learning.load_profile_clusters(spark, tables), assignments)


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 1.05), ("sf0.1", 0.99)])
def test_forecast_error_relative_to_naive_baseline(spark, test_data, size, ratio):
    data_dir = str(test_data / size)
    query = """-- uses: cpu_minutes
        SELECT now.hostname, now.minute_start, before.minute_mean, now.minute_mean
        FROM cpu_minutes AS now JOIN cpu_minutes AS before
          ON now.hostname = before.hostname
         AND now.minute_start = before.minute_start + INTERVAL 1 MINUTE
        WHERE now.minute_start >= TIMESTAMP '2024-03-01'"""
    result = learning.cpu_load_forecast(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop("forecast"), collect_sorted_rows(run_sql(data_dir, query))
    )
    forecast_pdf = result.to_pandas()
    assert forecast_pdf.forecast.between(0, 100).all()
    errors = (
        np.linalg.norm(forecast_pdf.actual - forecast_pdf[name])
        for name in ("forecast", "previous")
    )
    assert next(errors) <= ratio * next(errors)


def test_features_do_not_leak_future_samples(spark):
    past = [
        make_metric_payload("a", at(0, second), cpu=second % 47)
        for second in range(0, 600, 10)
    ]

    def collect_features(future_load):
        future = [
            make_metric_payload("a", at(minute), cpu=future_load, writes=future_load)
            for minute in (10, 11)
        ]
        messages_df = make_message_log(spark, past, future)
        forecast_features_df = (
            cpu_forecast.build_forecast_examples(messages_df)
            .drop("actual")
            .sort("minute_start")
        )
        incident_features_df = incidents.build_incident_features(messages_df).sort(
            "minute_start"
        )
        return collect_sorted_rows(forecast_features_df.limit(10)), collect_sorted_rows(
            incident_features_df.limit(10)
        )

    assert collect_features(future_load=0) == collect_features(future_load=99)


def test_incident_labels_match_ticket_intervals(spark, tables):
    query = """-- uses: named_samples
        SELECT DISTINCT hostname, minute_start, EXISTS (
            SELECT * FROM host_incidents AS ticket
            WHERE ticket.hostname = named_samples.hostname
              AND epoch(started_at) < epoch(minute_start) + 60
              AND coalesce(epoch(ended_at), epoch(started_at) + 600) > epoch(minute_start))
        FROM named_samples WHERE minute_start >= TIMESTAMP '2024-03-01'"""
    result = learning.incident_classifier(spark, tables).toArrow()
    assert_rows_equal(result.drop("score"), collect_sorted_rows(run_sql(tables, query)))
    assert result["score"].to_pandas().between(0, 1).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_incident_classifier_meets_min_auc_on_held_out_month(spark, test_data, size):
    scored_pdf = learning.incident_classifier(spark, str(test_data / size)).toPandas()
    assert reference_roc_auc(scored_pdf.in_incident, scored_pdf.score) >= 0.8


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.85), ("sf0.1", 0.9)])
def test_robot_classifier_meets_min_auc_on_held_out_clients(
    spark, test_data, size, least
):
    scored_pdf = learning.robot_classifier(spark, str(test_data / size)).toPandas()
    assert scored_pdf.host.is_unique and scored_pdf.score.between(0, 1).all()
    labels_pdf = pd.read_parquet(test_data / size / "visitor_labels.parquet")
    held_out_pdf = labels_pdf[labels_pdf.held_out].merge(scored_pdf, on="host")
    assert reference_roc_auc(held_out_pdf.is_robot, held_out_pdf.score) >= least


def test_robot_model_trains_on_single_class_labels(spark, tmp_path):
    messages_df = make_message_log(
        spark,
        [
            make_access_payload("a", at(), None, agent=None),
            make_access_payload("b", at(), "/", "junk"),
        ],
    )
    features_df = robots.build_client_features(messages_df)
    model_path = str(tmp_path / "model")
    labels_df = make_dataframe(spark, "host string, is_robot boolean", [("a", True)])
    robots.train_robot_model(features_df, labels_df, model_path)
    assert [
        0.5 < row.score <= 1
        for row in robots.score_robots(features_df, model_path).collect()
    ] == [1, 1]


def test_cause_ranking_puts_elevated_metric_first(spark):
    def make_step_series(host, measure, baseline, elevated):
        loads = (elevated if minute >= 20 else baseline for minute in range(25))
        return [
            make_metric_payload(host, at(minute), **{measure: load})
            for minute, load in enumerate(loads)
        ]

    metric_payloads = [
        *make_step_series("db.east", "writes", 1e4, 5e7),
        *make_step_series("web.east", "net_total_send", 1e3, 1e5),
        *make_step_series("web.west", "net_total_send", 1e3, 1e9),
    ]
    access_df = make_message_log(
        spark, [make_access_payload("a", at(20), "/", 500)] * 4, sender="db.east"
    )
    schema = "incident_id bigint, hostname string, started_at timestamp"
    tickets_df = make_dataframe(
        spark, schema, [(1, "db.east", at(21, 10)), (2, "db.east", at(8))]
    )
    causes_df = rank_likely_causes(
        make_message_log(spark, metric_payloads), access_df, tickets_df
    )
    assert_rows_equal(
        causes_df.select("incident_id", "rank", "kind", "cause", "changed_at"),
        [
            (1, 1, "measure", "dsk_total_writ", at(20)),
            (1, 2, "neighbour", "web.east", at(20)),
            (1, 3, "traffic", "requests", at(20)),
            (1, 4, "traffic", "server_errors", at(20)),
        ],
    )


def test_cause_ranking_detects_traffic_dropping_to_zero(spark):
    access_payloads = [
        make_access_payload("c", at(minute), "/", 200) for minute in range(-40, -10)
    ] * 50
    schema = "incident_id bigint, hostname string, started_at timestamp"
    tickets_df = make_dataframe(spark, schema, [(1, "web", at(-10))])
    causes_df = rank_likely_causes(
        make_message_log(spark, []),
        make_message_log(spark, access_payloads),
        tickets_df,
    )
    assert_rows_equal(
        causes_df.select("cause", "direction", "changed_at"),
        [("requests", "fall", at(-10))],
    )


def test_top_ranked_cause_matches_fault_for_most_tickets(spark, large):
    prefixes_by_fault = {
        "disk": ("dsk_", "cpu_usage_wai"),
        "cpu": "cpu_",
        "network": "net_",
    }
    prefixes_by_fault["memory"] = ("mem_", "paging_")
    top_causes_pdf = (
        learning.incident_cause_ranking(spark, large).where("rank = 1").toPandas()
    )
    tickets_pdf = pd.read_parquet(f"{large}/host_incidents.parquet").dropna(
        subset="fault"
    )
    matches = [
        row.kind == "measure" and row.cause.startswith(prefixes_by_fault[row.fault])
        for row in tickets_pdf.merge(top_causes_pdf, on="incident_id").itertuples()
    ]
    assert sum(matches) >= 0.7 * len(tickets_pdf)


def test_templates_replace_only_variable_path_segments(spark):
    expected = {f"/news/item/{number}": "/news/item/{number}" for number in range(80)}
    expected |= {f"/x{number}a/.env": "/{id}/.env" for number in range(5)}
    expected |= {f"/news/by/{name}.html": "/news/by/{word}.html" for name in "abcd"}
    expected["/news/item/7.bak"] = "/news/item/{number}.bak"
    expected |= {page: page for page in ("", "/", "/news/", "/api/v2/a/b/c")}
    page_counts = [(page, 1, 0) for page in expected]
    page_counts_df = make_dataframe(
        spark, "page string, requests bigint, not_found bigint", page_counts
    )
    assert_rows_equal(
        path_templates.with_templates(page_counts_df).select("page", "template"),
        expected.items(),
    )


def test_templates_preserve_totals_and_reduce_cardinality(spark, large):
    templates_pdf = pages.path_template_mining(spark, large).toPandas()
    query = """-- uses: web_requests
        SELECT count(DISTINCT page), count(page), count(page) FILTER (access_code = 404)
        FROM web_requests"""
    totals = templates_pdf[["pages", "requests", "not_found"]].sum()
    assert [tuple(totals)] == collect_sorted_rows(run_sql(large, query))
    assert len(templates_pdf) < totals.pages / 20
