"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import duckdb
import pyarrow as pa
import pytest

from gaugeline.llm import plans, sql
from gaugeline.llm.substrings import ShardingSettings, remove_duplicate_substrings
from gaugeline.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_rows,
    generate_text,
)


def brute_force_deduplicate(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed_indices = text.encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = (
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), b" ".join(
            remaining_words
        ).decode()


def test_matching_statistics_count_only_matches_ending_earlier():
    rng = random.Random(0)
    for _ in range(50):
        segments = ["".join(rng.choices("ab", k=15)) for _ in range(3)]
        automaton, text = SuffixAutomaton(
            zip((0, 16, 32), segments, strict=True)
        ), "|".join(segments)
        expected = [
            max(
                size
                for size in range(end - 15)
                if text[end - size : end] in text[: end - 1]
            )
            for end in range(17, 32)
        ]
        assert automaton.matching_statistics(16, segments[1]) == expected


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (20, ShardingSettings()),
        (20, ShardingSettings(12, 40)),
        (6, ShardingSettings(30, 99)),
        (1, ShardingSettings()),
    ],
)
def test_result_matches_brute_force_regardless_of_sharding(spark, length, sharding):
    rng = random.Random(length)
    fragments = [
        generate_text(n, size)
        for n, size in enumerate([1, 2, 3, 9, 10, 11, 19, 20, 21, 45])
    ]
    fragments += ["a " * 21, "a b " * 15, "a b"]
    texts = [
        rng.choice([" ", "\n\x0b"]).join(rng.choices(fragments, k=5)) for _ in range(60)
    ]
    texts += [" ".join(rng.choices("xy", k=400)) for _ in range(5)] + texts[:1] * 30
    deduplicated_df = remove_duplicate_substrings(
        make_documents(spark, texts), length, sharding
    )
    assert_rows_equal(
        deduplicated_df.drop("removed"), brute_force_deduplicate(texts, length)
    )


def test_spans_are_maximal_and_null_id_sorts_last(spark):
    shared_text = generate_text("shared", 30)
    repetitive_text = "z " * 21
    rows = [
        (None, shared_text, None),
        (7, f"x {shared_text} y {shared_text}", None),
        (-1, repetitive_text, None),
    ]
    spans_df = remove_duplicate_substrings(
        make_documents_from_rows(spark, rows)
    ).selectExpr("doc_id", "inline(removed)")
    assert_rows_equal(spans_df, [(None, 0, 30), (7, 32, 62), (-1, 1, 21)])


def test_plan_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(sql.read_statement("substring_dedup")))
    assert_rows_equal(
        plans.substring_dedup(spark, corpus), collect_sorted_rows(expected)
    )


def test_no_words_are_removed_from_edge_case_rows(odd, empty):
    doc_words = [
        (doc_id, (text or "").encode().split()) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(words), 0, b" ".join(words).decode(), [])
        for doc_id, words in doc_words
    ]
    assert_rows_equal(remove_duplicate_substrings(odd), expected)
    assert remove_duplicate_substrings(empty).isEmpty()
