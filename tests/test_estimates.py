"""Tests that approximate plans match exact results within their error bounds."""

import pytest

from gaugeline.plans import access_alerts, pages, traffic
from tests.brute_force import reference_page_rank
from tests.comparison import collect_sorted_rows, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, tables, test_data):
    return tables if request.param == "awkward" else str(test_data / "sf0.1")


def index_by_key(result, num_key_columns):
    rows = collect_sorted_rows(result)
    values_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert rows and len(values_by_key) == len(rows)
    return values_by_key


def close_count(true):
    return pytest.approx(true, rel=0.05, abs=2 if true else 0)


def test_approx_distinct_clients_roll_up_across_servers_and_periods(spark, data_dir):
    query = """-- uses: web_requests
        SELECT grain, date_trunc(grain, ts) AS period, web_server, count(*), count(DISTINCT host)
        FROM web_requests, (VALUES ('hour'), ('day'), ('month')) AS grains(grain)
        WHERE host IS NOT NULL AND web_server IS NOT NULL
        GROUP BY grain, period, ROLLUP (web_server)"""
    exact = index_by_key(run_sql(data_dir, query), 3)
    expected = {
        key: (requests, close_count(hosts)) for key, (requests, hosts) in exact.items()
    }
    assert index_by_key(traffic.approx_distinct_clients(spark, data_dir), 3) == expected


def test_approx_not_found_spread_is_within_tolerance(spark, data_dir):
    query = """-- uses: web_requests
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(5 * back) AS start,
               start + INTERVAL 10 MINUTE, count(*), count(DISTINCT host), count(DISTINCT page)
        FROM web_requests, range(2) AS offsets(back) WHERE access_code = 404 GROUP BY 1"""
    exact = index_by_key(run_sql(data_dir, query), 3)
    expected = {key: tuple(map(close_count, counts)) for key, counts in exact.items()}
    assert (
        index_by_key(access_alerts.approx_not_found_spread(spark, data_dir), 3)
        == expected
    )


def test_heavy_hitters_have_full_recall_and_bounded_count_error(spark, data_dir):
    query = """-- uses: web_requests
        SELECT day, dimension, item, sum(count(*)) OVER (PARTITION BY day, dimension)::BIGINT,
               count(*)
        FROM (SELECT date_trunc('day', ts)::TIMESTAMP AS day, host, page, access_agent AS agent
              FROM web_requests) UNPIVOT (item FOR dimension IN (host, page, agent))
        GROUP BY day, dimension, item"""
    exact = index_by_key(run_sql(data_dir, query), 3)
    estimates = index_by_key(traffic.approx_heavy_hitters(spark, data_dir), 3)
    assert {
        key for key, (total, count) in exact.items() if count >= total / 100
    } <= set(estimates)
    for key, (total, estimate) in estimates.items():
        assert exact[key] == (total, pytest.approx(estimate, abs=total / 400))
        assert exact[key][1] >= total / 200


def test_page_importance_approximates_reference_page_rank(spark, data_dir):
    links = collect_sorted_rows(
        run_sql(data_dir, "-- uses: page_links\nSELECT * FROM page_links")
    )
    query = """-- uses: web_requests
        SELECT page, count(*) FROM web_requests WHERE access_code = 404 GROUP BY page"""
    not_found_counts = dict(collect_sorted_rows(run_sql(data_dir, query)))
    expected = {
        (page,): (pytest.approx(score, rel=1e-3), not_found_counts.get(page, 0))
        for page, score in reference_page_rank(links).items()
    }
    assert index_by_key(pages.page_importance(spark, data_dir), 1) == expected
