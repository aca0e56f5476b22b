"""Compare each plan's output with an independently defined expected result."""

import json

import pyarrow.parquet as pq
import pytest

from gaugeline.plans import sql
from gaugeline.plans.catalog import all_plans
from gaugeline.sources.tables import SCHEMAS
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.overlap import submit_for_selected_tests

pytestmark = pytest.mark.slow

PLANS = all_plans()


@pytest.fixture(scope="module")
def empty_tables(test_data, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, tables):
    yield from submit_for_selected_tests(
        request, lambda name: PLANS[name](spark, tables)
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_tables):
    yield from submit_for_selected_tests(
        request, lambda name: PLANS[name](spark, empty_tables)
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(empty_runs, name):
    result = empty_runs[name].result()
    if name == "threshold_backtest":
        assert_rows_equal(
            result.select("alerts", "hosts", "episodes"), [(0, 0, 0)] * 24
        )
    else:
        assert_rows_equal(result, [])


def test_sensor_messages_preserve_all_fields_except_topic(spark, tables):
    query = """-- uses: sensor_readings
        SELECT line_id, device, 'sensor-data', event_time, main, line FROM sensor_readings"""
    published_rows = collect_sorted_rows(PLANS["sensor_ingest_job"](spark, tables))
    reference_rows = collect_sorted_rows(run_sql(tables, query))
    for (*actual, payload), (*expected, line) in zip(
        published_rows, reference_rows, strict=True
    ):
        expected_fields = json.loads(line)
        expected_fields.pop("topic", None)
        assert (actual, json.loads(payload)) == (expected, expected_fields)


def test_lake_compaction_preserves_rows_in_one_file_per_partition(spark, tables):
    partition_stats = PLANS["lake_compaction"](spark, tables).toArrow()
    query = """-- uses: metric_text
        SELECT nullif(hostname, ''), strftime(event_time, '%Y%m'), count(*), min(event_time),
               max(event_time), count(DISTINCT poll_no) AS files_before, 1 AS files_after
        FROM metric_text GROUP BY 1, 2"""
    assert_rows_equal(partition_stats, collect_sorted_rows(run_sql(tables, query)))
