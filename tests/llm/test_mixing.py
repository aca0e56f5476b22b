"""Tests for Pfair source mixing: agreement with a reference scheduler and the lag bound."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from gaugeline.llm.mixing import (
    MAX_RESOLUTION,
    compute_temperature_weights,
    mix_sources,
    schedule_sources,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_from_rows
from tests.made_up import make_dataframe

WEIGHTS_SCHEMA = "source string, weight long"


def make_documents_by_source(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_from_rows(
        spark, [(n, "", source) for n, source in enumerate(sources)]
    )


def earliest_deadline_first(shares, num_slots):
    slot_counts = Counter()
    for slot in range(num_slots):
        released = [
            name for name in shares if floor(slot_counts[name] / shares[name]) <= slot
        ]
        deadlines = {
            name: ceil((slot_counts[name] + 1) / shares[name]) for name in released
        }
        next_source = min(
            released, key=lambda name: (deadlines[name], -shares[name], name)
        )
        slot_counts[next_source] += 1
        yield slot, next_source


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 3},
        {"hot": 30, **dict.fromkeys("abcdefghijk", 1)},
        {"a": 2, "b": 7, "c": 2, "d": 7, "e": 13, "f": 2, "g": 1},
    ],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights):
    period = sum(weights.values())
    shares = {name: Fraction(weight, period) for name, weight in weights.items()}
    df = make_documents_by_source(
        spark, {name: 6 * weight for name, weight in weights.items()}
    )
    result = schedule_sources(
        df, make_dataframe(spark, WEIGHTS_SCHEMA, weights.items()), block_size=2
    ).collect()

    blocks = sorted({(row.slot, row.source) for row in result})
    assert blocks == list(earliest_deadline_first(shares, 3 * period))
    assert sorted(row.position for row in result) == list(range(len(result)))
    assert all(row.release <= row.slot < row.deadline and row.in_mix for row in result)
    slot_counts = Counter()
    for slot, source in blocks:
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_meets_all_deadlines_with_high_source_cardinality(spark):
    source_expr = "CASE WHEN id >= 15000 THEN string(id) END AS source"
    df = spark.range(45_000).selectExpr("id AS doc_id", source_expr)
    result = schedule_sources(
        df, compute_temperature_weights(df), block_size=1
    ).collect()

    weights = {row.source: row.weight for row in result}
    assert weights[None] / weights["15000"] == pytest.approx(15_000**0.5, rel=0.01)
    assert len({row.slot for row in result}) == len(result) == 45_000
    assert all(row.release <= row.slot < row.deadline for row in result)
    assert all(row.in_mix for row in result if row.source)


def test_mixture_ends_on_exhausting_large_source_but_not_tiny_source(spark):
    df = make_documents_by_source(
        spark, {"hot": 900, "plain": 200, "tiny": 1, "unweighted": 7}
    )
    weights = [
        ("hot", 20),
        ("plain", 15),
        ("plain", 5),
        ("tiny", 1),
        ("absent", 90),
        (None, None),
    ]
    mixed_df = mix_sources(
        df, make_dataframe(spark, WEIGHTS_SCHEMA, weights), block_size=1
    )
    sources = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == df.columns
    assert Counter(sources) == {"hot": 201, "plain": 200, "tiny": 1}
    assert sources[:4] == ["hot", "plain", "hot", "plain"]


@pytest.mark.parametrize(("count", "size"), [(60, 1), (60, 9), (3000, 1)])
def test_long_tail_has_little_effect_on_large_source_counts(spark, count, size):
    tail_sizes = {f"tiny {n}": size for n in range(count)}
    df = make_documents_by_source(
        spark, {"hot": 8000, "a": 2000, "b": 2000, **tail_sizes}
    )
    source_counts = Counter(
        row.source for row in mix_sources(df, compute_temperature_weights(df)).collect()
    )
    # A source four times as large gets twice the weight, regardless of the long tail.
    assert source_counts.pop("hot") == pytest.approx(4000, rel=0.02)
    assert source_counts == {"a": 2000, "b": 2000, **tail_sizes}


def test_rounded_up_weights_do_not_truncate_mixture(spark):
    sizes = {f"large {n}": 200 for n in range(50)} | {f"small {n}": 4 for n in range(4)}
    df = make_documents_by_source(spark, sizes)
    assert mix_sources(
        df, compute_temperature_weights(df, resolution=50)
    ).count() == sum(sizes.values())


def test_mixture_ends_on_exhausting_heavily_weighted_tiny_source(spark):
    df = make_documents_by_source(spark, {"a": 2, "b": 1000})
    mixed_df = mix_sources(
        df, make_dataframe(spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 1)]), block_size=1
    )
    assert [row.source for row in mixed_df.collect()] == ["a", "b", "a", "b"]


def test_schedule_does_not_depend_on_partitioning(spark):
    df = make_documents_by_source(spark, {"a": 90, "b": 10})
    weights_df = compute_temperature_weights(df)
    assert_rows_equal(weights_df, [("a", 750), ("b", 250)])
    expected = collect_sorted_rows(schedule_sources(df, weights_df))
    assert_rows_equal(schedule_sources(df.repartition(5), weights_df), expected)


def test_weights_must_be_integers_with_bounded_sum(spark):
    df = make_documents_by_source(spark, {"a": 1})
    with pytest.raises(TypeError, match="whole numbers"):
        schedule_sources(
            df, make_dataframe(spark, "source string, weight double", [("a", 0.5)])
        )
    with pytest.raises(ValueError, match="scale them"):
        schedule_sources(
            df, make_dataframe(spark, WEIGHTS_SCHEMA, [("a", MAX_RESOLUTION + 1)])
        )


def test_edge_case_rows_get_unique_positions(odd, empty):
    result = schedule_sources(odd, compute_temperature_weights(odd)).collect()
    assert len({row.position for row in result} - {None}) == len(EDGE_CASE_ROWS)
    assert {row["with.dot"][1] for row in result} == {"with.dot"}
    assert mix_sources(empty, compute_temperature_weights(empty)).isEmpty()
