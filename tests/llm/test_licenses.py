"""Tests for detecting license notices embedded in synthetic text."""

import random

import pytest

from gaugeline.llm import plans
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.license_notices import LICENSE_NOTICES
from gaugeline.llm.licenses import MAX_TEMPLATE_CHARS, find_licenses, rows_per_band
from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    LONG_TEXT,
    make_documents,
    make_documents_from_rows,
    generate_text,
)


def shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


def test_detects_every_notice_at_any_offset_and_suppresses_similar_licenses(spark):
    cases = [
        (name, text, n)
        for name in LICENSE_NOTICES
        for text in LICENSE_NOTICES[name]
        for n in range(5)
    ]
    texts = [
        f"{generate_text(text, n)}\n{text.upper()}. {generate_text(n, n)}"
        for _, text, n in cases
    ]
    matches_df = find_licenses(make_documents(spark, texts)).drop("end_word")
    assert_rows_equal(
        matches_df,
        [(doc_id, name, 1.0, n) for doc_id, (name, _, n) in enumerate(cases)],
    )


def test_detects_notice_when_better_match_for_same_license_is_suppressed(spark):
    lgpl_header = LICENSE_NOTICES["LGPL"][1]
    gpl_notice = LICENSE_NOTICES["GPL-3.0"][0]
    texts, expected = [], []
    for gap in (0, 5, 100):
        for notices in (
            {"LGPL": lgpl_header, "GPL-3.0": gpl_notice},
            {"GPL-3.0": gpl_notice, "LGPL": lgpl_header},
        ):
            (first_license, first_text), (second_license, second_text) = notices.items()
            expected += [
                (len(texts), first_license, 1.0),
                (len(texts), second_license, 1.0),
            ]
            texts.append(f"{first_text}. {generate_text(gap, gap)} {second_text}.")
    assert_rows_equal(
        find_licenses(make_documents(spark, texts)).drop("start_word", "end_word"),
        expected,
    )


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    template = generate_text("terms", 42).split()
    texts, expected = [], []
    for doc_id in range(150):
        words = list(template)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        words = [*generate_text(doc_id, rng.randrange(90)).split(), *words, "end"]
        texts.append(" ".join(words))
        containment = len(shingles(template) & shingles(words)) / len(
            shingles(template)
        )
        expected += [(doc_id, containment)] * (containment >= 0.8)
    matches_df = find_licenses(
        make_documents(spark, texts), {"Made-up": [" ".join(template)]}
    )
    assert 50 < len(expected) < 140
    assert_rows_equal(matches_df.select("doc_id", "containment"), expected)


def test_license_scan_detects_notices_in_recorded_corpus(spark, test_data):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "All-rights-reserved": "All rights reserved.",
    }
    data_dir = str(test_data / "sf0.01")
    rows = read_corpus_table(spark, data_dir, "documents").collect()
    expected = {
        (row.doc_id, name)
        for row in rows
        for name in notices
        if notices[name] in row.text
    }
    actual = {
        (row.doc_id, row.license)
        for row in plans.license_scan(spark, data_dir).collect()
    }
    assert expected and expected <= actual


def test_rows_per_band_is_maximal_within_false_negative_bound():
    assert [rows_per_band(size, 0.8, 1e-4, 96) for size in (1, 5)] == [1, 2]
    with pytest.raises(ValueError, match="cannot keep misses"):
        rows_per_band(1, 0.8, 1e-4, 16)


def test_rejects_templates_too_large_to_broadcast(empty):
    with pytest.raises(ValueError, match="characters"):
        find_licenses(empty, {"Huge": ["a " * MAX_TEMPLATE_CHARS]})


def test_edge_case_rows_produce_no_duplicate_matches(spark, odd, empty):
    notice = "All rights reserved."
    rows = [
        (None, notice, None),
        *[(8, notice * 2, "a")] * 2,
        (9, f"{LONG_TEXT} {notice}", "a"),
    ]
    matches_df = find_licenses(
        odd.unionByName(make_documents_from_rows(spark, rows), allowMissingColumns=True)
    )
    expected = [(None, 0, 3), (8, 0, 3), (9, 250_000, 250_003)]
    assert_rows_equal(matches_df.select("doc_id", "start_word", "end_word"), expected)
    assert find_licenses(empty).isEmpty()
