"""Detect credentials in text and use ownership to distinguish live secrets from examples.

Regex rules find candidates. A value that appears in many repositories across several owners is
treated as copied from documentation; a random-looking value that appears in few is probably live.
Only digests of the values are shuffled or stored.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    row_struct,
    sanitized_text,
)
from gaugeline.operators.groups import salted_join
from gaugeline.session import materialize


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` is a secret if it also matches the ``shape`` regex.

    The group must end where the match ends. Every match must contain one of the ``hints``, which
    act as a prefilter: texts without any of them are not searched.
    """

    name: str
    pattern: str
    group: int = 0
    shape: str = ""
    hints: tuple[str, ...] = ("",)


# Documented access token prefixes for code hosting, chat, payment and cloud services.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "AIza",
)

BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shape=".{12}",
        hints=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", hints=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
"""Rules whose matches are reported regardless of verdict."""

EXTENDED_RULES = (
    SecretRule(
        "vendor",
        rf"\b(?:{'|'.join(_TOKEN_PREFIXES)})[\w-]{{20,}}",
        hints=_TOKEN_PREFIXES,
    ),
    SecretRule("bearer", r"Bearer +([\w.~+/=-]{20,})", group=1, hints=("Bearer ",)),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]{8,})(?=@)", group=1, hints=("://",)),
    SecretRule(
        "key",
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]{40,})",
        group=1,
        hints=("PRIVATE KEY",),
    ),
    SecretRule("opaque", "[A-Za-z0-9]{32,}", shape="[0-9][A-Za-z]+[0-9]"),
)
"""Looser rules, reported only if the value is classified as live and no other span covers it."""

_ALL_RULES = (*BASE_RULES, *EXTENDED_RULES)
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6

# Returns a text's length in the unit used for offsets: code points or bytes.
_LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class OwnershipSettings:
    """Ownership column names, and the minimum counts for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def find_secrets(
    documents: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans``, sorted by start offset and then by rule order.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), the value's
    ``digest``, its corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``: ``example``
    if it is widely copied, else ``placeholder`` if it does not look random, else ``live``. The
    offsets delimit the value; ``match_start`` is the start of the full regex match, such as the
    variable name in an assignment.

    Returns one row per input row, with no spans for a null or empty text. Texts are never
    truncated. Duplicate rows count once, and null counts as a distinct repository or owner.
    """
    rule_index, end = F.col("kind"), F.col("end")
    is_base = rule_index < len(BASE_RULES)
    rule_name = F.array(*(F.lit(rule.name) for rule in _ALL_RULES))[rule_index].alias(
        "kind"
    )
    verdict_columns = ("verdict", "n_repositories", "n_owners", "digest")
    span = F.struct(rule_name, "start", "end", *verdict_columns, "match_start")
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", rule_index, span.alias("span")))
    )
    findings = (
        _classify_candidates(documents, ownership, F.length)
        .filter(is_base | (F.col("verdict") == "live"))
        .withColumn("reached", _max_preceding_end())
        .filter(is_base | (end > F.col("reached")))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sorted_spans["span"].alias("spans"))
    )
    joined = documents.select(F.col("doc_id").cast("long"), *identity_columns()).join(
        findings, IDENTITY_COLUMNS, "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace live secrets (see :func:`find_secrets`) with ``marker``, merging overlapping spans.

    All rows and columns are preserved. Only ``text`` and, if present, ``n_chars`` are updated; a
    null text stays null. Each text is copied once, regardless of how many secrets it contains.
    """
    # Use byte offsets, since Spark has to scan from the start of the text to locate a code point.
    redaction_spans = (
        _classify_candidates(documents, ownership, F.octet_length)
        .filter(F.col("verdict") == "live")
        .withColumn("reached", _max_preceding_end())
        .filter(F.col("end") > F.col("reached"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.array_sort(F.collect_list(F.struct("reached", "start", "end"))).alias(
                "cuts"
            )
        )
    )
    joined = documents.select(row_struct(), *identity_columns()).join(
        materialize(redaction_spans), IDENTITY_COLUMNS, "left"
    )
    # Wrap the bytes in a single-element array so they are evaluated once rather than per span.
    encoded = F.when(
        F.isnotnull("cuts"), F.array(F.make_valid_utf8("row.text").cast("binary"))
    )
    redacted = F.transform(
        encoded, lambda text_bytes: _redact_spans(text_bytes, F.col("cuts"), marker)
    )[0]
    updated_row = F.col("row").withField("text", F.col("redacted"))
    if length_type := dict(documents.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length("redacted").cast(length_type)
        )
    row = F.when(F.isnull("redacted"), F.col("row")).otherwise(updated_row)
    return (
        joined.withColumn("redacted", redacted).select(row.alias("row")).select("row.*")
    )


def _redact_spans(text_bytes: Column, spans: Column, marker: str) -> Column:
    def redact_segment(span: Column) -> Column:
        gap_length = span["start"] - span["reached"]
        preceding_text = F.substr(text_bytes, span["reached"] + 1, gap_length).cast(
            "string"
        )
        return F.when(gap_length >= 0, F.concat(preceding_text, F.lit(marker)))

    trailing_text = F.substr(text_bytes, F.element_at(spans, -1)["end"] + 1).cast(
        "string"
    )
    return F.concat(F.array_join(F.transform(spans, redact_segment), ""), trailing_text)


def _classify_candidates(
    documents: DataFrame, ownership: OwnershipSettings, length_fn: _LengthFunction
) -> DataFrame:
    candidates = materialize(_find_candidates(documents, ownership, length_fn))
    digest_repositories = candidates.select("digest", "owner", "repository").distinct()
    digest_counts = (
        digest_repositories.groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = (F.col("n_repositories") >= ownership.example_repositories) & (
        F.col("n_owners") >= ownership.example_owners
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("random"), "live")
        .otherwise("placeholder")
    )
    occurrences = candidates.drop("owner", "repository").distinct()
    with_counts = salted_join(
        occurrences, digest_counts, ["digest"], [*IDENTITY_COLUMNS, "start"]
    )
    return with_counts.withColumn("verdict", verdict)


def _find_candidates(
    documents: DataFrame, ownership: OwnershipSettings, length_fn: _LengthFunction
) -> DataFrame:
    """Return one row per match, with offsets from a cumulative sum of gap and match lengths."""
    key_columns = [*IDENTITY_COLUMNS, "repository", "owner"]
    texts = documents.select(
        *identity_columns(),
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
        sanitized_text().alias("text"),
    )
    with_matches = texts.select(
        "*", *(_extract_full_matches(rule).alias(rule.name) for rule in _ALL_RULES)
    )
    deltas = F.flatten(
        F.array_compact(
            F.array(*(_match_offset_deltas(rule, length_fn) for rule in _ALL_RULES))
        )
    )
    matches = with_matches.select(
        *key_columns, F.posexplode(deltas).alias("number", "step")
    )

    end = F.sum("advance").over(
        Window.partitionBy(*key_columns, "kind").orderBy("number")
    )
    start_columns = {
        "match_start": end - F.col("match_length"),
        "start": end - F.col("length"),
    }
    return (
        matches.select(*key_columns, "number", "step.*")
        .distinct()
        .withColumns({**start_columns, "end": end})
        .filter("fits")
        .select(*key_columns, "kind", *start_columns, "end", "digest", "random")
    )


def _extract_full_matches(rule: SecretRule) -> Column:
    has_hint = reduce(operator.or_, map(F.col("text").contains, rule.hints))
    return F.when(has_hint, F.regexp_extract_all("text", F.lit(rule.pattern), 0))


def _match_offset_deltas(rule: SecretRule, length_fn: _LengthFunction) -> Column:
    """Return a struct per match, including its end offset relative to the previous match's end."""

    def build_delta(match: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(_ALL_RULES.index(rule)).alias("kind"),
            (length_fn(match["gap"]) + length_fn(match["match"])).alias("advance"),
            length_fn(match["match"]).alias("match_length"),
            length_fn(value).alias("length"),
            value.rlike(rule.shape).alias("fits"),
            F.sha2(value, 256).alias("digest"),
            (
                _has_enough_distinct_chars(value) & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("random"),
        )

    num_matches = F.size(rule.name)
    matches = F.arrays_zip(
        F.slice(F.split("text", rule.pattern), 1, num_matches).alias("gap"),
        F.col(rule.name).alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias("value"),
    )
    return F.when(num_matches > 0, F.transform(matches, build_delta))


def _has_enough_distinct_chars(value: Column) -> Column:
    """Check for enough distinct characters without splitting a potentially huge value."""

    def remove_distinct_char(remaining: Column, _: Column) -> Column:
        return F.replace(remaining, F.left(remaining, F.lit(1)))

    iterations = F.sequence(F.lit(1), F.lit(_MIN_DISTINCT_CHARACTERS - 1))
    return F.aggregate(iterations, value, remove_distinct_char) != ""


def _max_preceding_end() -> Column:
    window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "kind")
    return F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
