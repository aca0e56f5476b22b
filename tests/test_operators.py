"""Compare per-key operators with brute-force results on data with skew, null keys and duplicates."""

import random
from datetime import timedelta
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.times import DAY, HOUR, period_index
from gaugeline.operators import groups, pruning
from gaugeline.operators.asof import join_as_of
from gaugeline.operators.sequences import (
    RangeAggregate,
    exact_medians,
    with_balanced_blocks,
    with_range_aggregates,
    with_preceding_aggregates,
)
from gaugeline.operators.spans import sessionize
from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.streaming.settings import AQE_ENABLED_KEY, session_settings
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.made_up import at, make_dataframe

SCHEMA = "id int, key string, time timestamp"


def generate_events(count, max_offset_seconds, seed=0):
    rng = random.Random(seed)
    keys = rng.choices(["hot", "a", "", None], [6, 1, 1, 1], k=count)
    return [
        (n, key, at(0, rng.randrange(-max_offset_seconds, max_offset_seconds)))
        for n, key in enumerate(keys, 1)
    ]


EVENTS = generate_events(400, 2 * HOUR)


@pytest.fixture
def events(spark):
    return make_dataframe(spark, SCHEMA, EVENTS).repartition(3)


def get_events_for_key(key):
    return [(n, time) for n, event_key, time in EVENTS if event_key == key]


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    df = make_dataframe(
        spark, SCHEMA, [(1, None, at()), (2, None, None), (3, "a", at())]
    )
    assert_rows_equal(
        groups.latest_per_key(df, ["key"], "id"), [(2, None, None), (3, "a", at())]
    )
    assert_rows_equal(
        groups.earliest_per_key(df, ["key"], "id"), [(1, None, at()), (3, "a", at())]
    )


def test_group_totals_are_added_without_dropping_or_duplicating_rows(events):
    result_df = groups.with_group_totals(
        events, ["key"], {"size": F.count("*")}, spread_by=["id"]
    )
    assert_rows_equal(
        result_df,
        [(n, key, time, len(get_events_for_key(key))) for n, key, time in EVENTS],
    )


@pytest.mark.parametrize(("start", "end"), [(-600, -1), (0, 300), (-60, 60)])
def test_range_aggregates_cross_block_boundaries(events, start, end):
    def expected_total(key, time):
        ids = [
            n
            for n, other_time in get_events_for_key(key)
            if start <= (other_time - time).total_seconds() <= end
        ]
        return sum(ids) or None

    result_df = with_range_aggregates(
        events, ["key"], "time", {"total": RangeAggregate(F.sum("id"), start, end)}
    )
    assert_rows_equal(
        result_df,
        [(n, key, time, expected_total(key, time)) for n, key, time in EVENTS],
    )


@pytest.mark.parametrize("blocks", ["by time", "even"])
def test_preceding_aggregates_accumulate_across_blocks(events, blocks):
    if blocks == "even":
        events = with_balanced_blocks(events, ["key", "time", "id"])
    block = F.col("block") if blocks == "even" else period_index("time", 600)
    result_df = with_preceding_aggregates(
        events, ["key"], ["time", "id"], block, {"total": (F.sum, F.col("id"))}
    )
    expected = [
        (
            n,
            sum(
                m
                for m, other_time in get_events_for_key(key)
                if (other_time, m) < (time, n)
            )
            or None,
        )
        for n, key, time in EVENTS
    ]
    assert_rows_equal(result_df.select("id", "total"), expected)


def test_medians_are_exact_across_blocks_and_with_ties(spark):
    values_by_key = {
        "hot": [float(n * n) for n in range(500)],
        "tied in the middle": [1.0, 2.0, 2.0, 9.0],
        "tied on both sides": [1.0, 1.0, 4.0, 4.0],
        None: [-3.0, 5.0, 6.0],
    }
    rows = [
        (key, value) for key in values_by_key for value in (*values_by_key[key], None)
    ]
    df = make_dataframe(
        spark, "key string, value double", [*rows, ("without values", None)]
    )
    with session_settings(spark, {AQE_ENABLED_KEY: "false"}):
        medians_df = exact_medians(df, ["key"], F.col("value"))
    assert_rows_equal(
        medians_df,
        [(key, len(values), median(values)) for key, values in values_by_key.items()],
    )


@pytest.mark.parametrize("gap", [1, 3, 600])
def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark, gap):
    dense_events = generate_events(6000, 2000) + [
        (0, "endless", at(0, second)) for second in range(4000)
    ]
    expected = []
    for key, rows in groupby(
        sorted(dense_events, key=lambda e: (repr(e[1]), e[2])), lambda e: e[1]
    ):
        sessions = []
        for n, _, time in rows:
            if not sessions or time - sessions[-1][2] > timedelta(seconds=gap):
                sessions.append([key, time, time, 0])
            sessions[-1][2:] = time, sessions[-1][3] + n
        expected += sessions
    result_df = sessionize(
        make_dataframe(spark, SCHEMA, dense_events), ["key"], "time", gap, {"id": F.sum}
    )
    assert_rows_equal(result_df, expected)


def test_as_of_join_matches_latest_state_within_tolerance(spark):
    event_rows = generate_events(500, 600)
    states = {(key, time) for _, key, time in generate_events(90, 600, seed=1)}

    def expected_state_time(key, time):
        candidates = [
            s for k, s in states if k == key and 0 <= (time - s).total_seconds() <= 30
        ]
        return None if key is None else max(candidates, default=None)

    states_df = make_dataframe(spark, "key string, since timestamp", states)
    joined_df = join_as_of(
        make_dataframe(spark, SCHEMA, event_rows),
        states_df,
        ["key"],
        "time",
        "since",
        30,
    )
    assert_rows_equal(
        joined_df,
        [(n, key, time, expected_state_time(key, time)) for n, key, time in event_rows],
    )


def test_sliding_windows_include_their_start_and_exclude_their_end(spark):
    df = make_dataframe(
        spark, SCHEMA, [(1, "a", at(0, 59)), (2, "a", at(1)), (4, "a", None)]
    )
    sums_df = TimeWindowSpec("2 minutes", "1 minute").aggregate(
        df, "time", [], {"ids": F.sum("id")}
    )
    assert_rows_equal(
        sums_df, [(at(-1), at(1), 1), (at(0), at(2), 3), (at(1), at(3), 2)]
    )


def test_outlier_timestamp_does_not_widen_pruning_range(spark):
    year_minutes = 365 * 24 * 60
    batch_df = make_dataframe(
        spark, "time timestamp", zip([at(-year_minutes), at(0), at(2), None])
    )
    stored_df = make_dataframe(
        spark,
        "time timestamp",
        zip(map(at, [-year_minutes, -year_minutes / 2, -2, -1, 1, 2, 3])),
    )
    spans = pruning.spans_by_period(batch_df, "time", "time", DAY, before=60)
    pruned_df = stored_df.filter(pruning.overlaps_spans(spans, "time", "time"))
    assert_rows_equal(pruned_df, zip(map(at, [-year_minutes, -1, 1, 2])))


def test_salted_join_distributes_hot_key_across_partitions(spark, events):
    lookup_df = make_dataframe(
        spark, "key string, size int", [("hot", 1), ("a", 2), ("a", 3), ("unused", 4)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        AQE_ENABLED_KEY: "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = groups.salted_join(events, lookup_df, ["key"], ["id"], "left")
        assert_rows_equal(
            joined_df, collect_sorted_rows(events.join(lookup_df, "key", "left"))
        )
        hot_partitions_df = (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .filter("key = 'hot'")
        )
        assert hot_partitions_df.count() == 8
