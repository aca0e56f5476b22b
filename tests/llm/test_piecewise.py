"""Tests for piecewise (fuzzy) hashing: a local edit changes only part of the hash."""

import pytest
from pyspark.sql import functions as F

from gaugeline.llm.piecewise import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.comparison import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text
from tests.made_up import make_dataframe

PAIRS_SCHEMA = "one string, other string"


def test_similarity_uses_edit_distance_at_shared_block_size(spark):
    cases = [
        ("6:abcd:xy", "6:abcd:xy", 1.0),
        ("6:abcd:xy", "6:abXd:zz", 0.75),
        ("6:abcd:wxyz", "12:wxy:q", 0.75),
        ("12:wxy:q", "6:abcd:wxyz", 0.75),
        ("6:abcd:xy", "24:abcd:xy", 0.0),
        ("3::", "3::", 1.0),
        ("3::", "3:a:a", 0.0),
        (None, "3::", None),
    ]
    pairs_df = make_dataframe(spark, PAIRS_SCHEMA, [case[:2] for case in cases])
    assert_rows_equal(
        pairs_df.select("*", fingerprint_similarity(F.col("one"), F.col("other"))),
        cases,
    )


def test_similarity_tracks_fraction_of_unchanged_text(spark):
    def compute_scores(edit_fn):
        texts = [generate_text(size, size) for size in (40, 300, 1000, 20_000)]
        pairs_df = make_dataframe(
            spark,
            PAIRS_SCHEMA,
            [(text, edit_fn(text, len(text) // 2)) for text in texts],
        )
        scores_df = pairs_df.select(
            fingerprint_similarity(
                *(fingerprint(F.col(name)) for name in pairs_df.columns)
            )
        )
        return [score for (score,) in scores_df.collect()]

    assert (
        min(compute_scores(lambda text, mid: f"new {text[:mid]} words {text[mid:]}"))
        > 0.8
    )
    half_overlap_scores = compute_scores(lambda text, mid: text[:mid] + text[:mid:-1])
    assert all(0.3 < score < 0.7 for score in half_overlap_scores)
    assert max(compute_scores(lambda text, mid: text[::-1])) < 0.2


def test_repetitive_text_fingerprint_is_short_and_sensitive_to_last_byte():
    fingerprints = {
        piecewise_hash(generate_text(1, 40).encode() * 9000 + bytes([suffix]))
        for suffix in range(5)
    }
    assert len(fingerprints) > 1 and max(map(len, fingerprints)) < 300


@pytest.mark.parametrize("line", ["{words}\n", "{words} {number}\n"])
def test_shared_repetitive_prefix_does_not_mask_different_bodies(spark, line):
    def add_prefix(seed, body):
        prefix = "".join(
            line.format(words=generate_text(seed, 3), number=n) for n in range(150)
        )
        return prefix + body

    # Only some prefixes contain a rolling-hash window that triggers a chunk boundary.
    body_a = generate_text("one", 4000)
    body_b = generate_text("other", 4000)
    pairs_df = make_dataframe(
        spark,
        PAIRS_SCHEMA,
        [(add_prefix(seed, body_a), add_prefix(seed, body_b)) for seed in range(100)],
    )
    scores_df = pairs_df.select(
        fingerprint_similarity(*(fingerprint(F.col(name)) for name in pairs_df.columns))
    )
    assert max(score for (score,) in scores_df.collect()) < 0.5


def test_similarity_reflects_both_halves_of_text_with_near_duplicate_lines(spark):
    def make_lines(seed, numbers):
        words = generate_text(seed, 12)
        return "".join(f"{words} {number}\n" for number in numbers)

    def compute_scores(edited_numbers):
        pairs = [
            (make_lines(seed, range(1000, 1400)), make_lines(seed, edited_numbers))
            for seed in range(30)
        ]
        similarity = fingerprint_similarity(
            fingerprint(F.col("one")), fingerprint(F.col("other"))
        )
        return [
            score
            for (score,) in make_dataframe(spark, PAIRS_SCHEMA, pairs)
            .select(similarity)
            .collect()
        ]

    assert max(compute_scores([*range(1000, 1200), *range(7000, 7200)])) < 0.8
    assert min(compute_scores(range(1001, 1400))) > 0.8


def test_edge_case_fingerprints_match_piecewise_hash(odd, empty):
    expected = [
        (doc_id, piecewise_hash((text or "").encode()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert expected[0] == (1, "3::")
    assert_rows_equal(fingerprint_documents(odd), expected)
    assert fingerprint_documents(empty).isEmpty()
