"""Test the secret scan against a Python regex baseline. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gaugeline.llm import plans
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.secrets import find_secrets, redact_secrets
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_rows,
)

OWN, COPIED, TEAM = (
    hashlib.sha1(name).hexdigest() for name in (b"own", b"copied", b"team")
)
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASELINE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_baseline_spans(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (pattern, group, min_length) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_baseline_spans_match_python_regex(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "secret",
        ": ",
        "=",
        '"',
        " ",
        "🙂",
        "\n",
    ]
    fragments += ["AKIA", "Q7" * 4, "0a1b2c3d", "abcdefghijk", "token = '"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        OWN,
        f"{LONG_TEXT} token={OWN}",
        " ".join([OWN] * 3000),
        f"token: secret: {OWN}",
    ]
    for row in find_secrets(make_documents(spark, texts)).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in BASELINE_RULES
        ]
        assert actual == find_baseline_spans(texts[row.doc_id])


def test_plan_counts_and_hashes_baseline_spans(spark, corpus):
    def build_expected_row(doc_id, text):
        spans = find_baseline_spans(text, whole_match=True)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASELINE_RULES)
        return doc_id, *counts, hashlib.sha256(formatted_spans.encode()).hexdigest()

    rows = (
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    scan_df = plans.secret_scan(spark, corpus)
    assert_rows_equal(
        scan_df.select(scan_df.columns[:5]), [build_expected_row(*row) for row in rows]
    )


def test_plan_starts_assignment_span_at_key_name(spark, tmp_path):
    # Each case is (text, counts per kind, baseline spans, extra spans). The credentials are fake.
    cases = [
        (f'🙂 Token = "{OWN}"', (1, 0, 1), "assign:2:51,hex:11:51", ""),
        ("my_apikey:AKIA" + "Q7" * 7, (1, 1, 0), "assign:3:28,access:10:28", ""),
        ("secret=abcdefghijk passwd=abcdefghijkl", (1, 0, 0), "assign:19:38", ""),
        ("db://me:token=Zq8vLp2xWm4k!@host", (1, 0, 0), "assign:8:26", ",url:8:27"),
        (None, (0, 0, 0), "", ""),
    ]
    make_documents(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(baseline_spans.encode()).hexdigest(),
            baseline_spans + extra_spans,
        )
        for doc_id, (_, counts, baseline_spans, extra_spans) in enumerate(cases)
    ]
    scan_df = plans.secret_scan(spark, str(tmp_path))
    assert_rows_equal(scan_df.select(scan_df.columns[:6]), expected)


@pytest.fixture
def owned(spark):
    rows = [
        (n, f"see {COPIED}", owner)
        for n, owner in enumerate(["a", "a", "b", "b", None])
    ]
    rows += [(n, f"see {TEAM}", "a") for n in range(10, 16)]
    rows += [(20, f'é token = "x{OWN}", then {OWN}.', "b")] * 2
    return make_documents_from_rows(
        spark, [*rows, (21, "password=CHANGE_ME_PLEASE", "b")]
    )


def test_ownership_distinguishes_copied_examples_from_live_credentials(owned):
    spans_df = (
        find_secrets(owned)
        .filter("doc_id IN (0, 10, 20, 21)")
        .selectExpr("inline(spans)")
    )
    expected = [
        ("hex", "example", 5, 3),
        ("hex", "live", 6, 1),
        ("hex", "live", 1, 1),
        ("assign", "live", 1, 1),
        ("assign", "placeholder", 1, 1),
    ]
    assert_rows_equal(
        spans_df.select("kind", "verdict", "n_repositories", "n_owners").distinct(),
        expected,
    )


def test_only_live_secrets_are_redacted(owned):
    expected_text = 'é token = "[REDACTED]", then [REDACTED].'
    changed_df = redact_secrets(owned).exceptAll(owned).select("text", "n_chars")
    assert_rows_equal(
        changed_df,
        [("see [REDACTED]", 14)] * 6 + [(expected_text, len(expected_text))] * 2,
    )


def test_large_credential_dump_is_fully_redacted(spark):
    tokens = [hashlib.sha1(n.to_bytes(4, "big")).hexdigest() for n in range(40_000)]
    dump = "".join(f"🙂 clé {n} token={token}\n" for n, token in enumerate(tokens))
    expected = "".join(f"🙂 clé {n} token=[REDACTED]\n" for n in range(len(tokens)))
    redacted_df = redact_secrets(make_documents(spark, [dump])).select(
        F.sha1("text"), "n_chars"
    )
    assert_rows_equal(
        redacted_df, [(hashlib.sha1(expected.encode()).hexdigest(), len(expected))]
    )


def test_live_verdict_requires_six_distinct_characters_anywhere_in_value(spark):
    texts = ["abcde" * 4, "abcdef" * 4, "abcde" * 400_000, "abcde" * 400_000 + "0"]
    verdicts_df = find_secrets(make_documents(spark, texts)).selectExpr(
        "doc_id", "explode(spans.verdict)"
    )
    assert_rows_equal(verdicts_df, enumerate(["placeholder", "live"] * 2))


def test_extra_secret_kinds_are_reported_only_when_live(spark):
    # Build the tokens at runtime so that secret scanners do not flag this file.
    live_token, copied_token = (
        "ghp" + "_" + digest[:24].upper() for digest in (OWN, COPIED)
    )
    texts = [
        f"use {live_token} at db://me:Zq8!vLp2x@host",
        *[f"use {copied_token}"] * 6,
    ]
    spans_df = find_secrets(make_documents(spark, texts, sources=3)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(
        spans_df.select(spans_df.columns[:4]),
        [(0, "vendor", 4, 32), (0, "url", 44, 53)],
    )


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd, empty):
    assert_rows_equal(find_secrets(odd), [(row[0], []) for row in EDGE_CASE_ROWS])
    assert_rows_equal(redact_secrets(odd), collect_sorted_rows(odd))
    assert find_secrets(empty).isEmpty() and redact_secrets(empty).isEmpty()
