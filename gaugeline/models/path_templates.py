"""Infer the variable segments of request paths so that pages can be aggregated by template.

``/news/item/942`` becomes ``/news/item/{number}``, and ``/x7a/.env`` becomes ``/{id}/.env``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.web import is_not_found
from gaugeline.records.access import parse_requests
from gaugeline.session import materialize

_EXTENSION_PATTERN = r"(?:\.[A-Za-z][A-Za-z0-9]{0,4}){1,2}\z"


def count_page_requests(messages: DataFrame) -> DataFrame:
    """Count the ``requests`` and ``not_found`` responses for each ``page``."""
    by_page = (
        parse_requests(messages, "access_path", "access_code")
        .dropna(subset="page")
        .groupBy("page")
    )
    return by_page.agg(
        F.count("*").alias("requests"), F.count_if(is_not_found()).alias("not_found")
    )


def with_templates(
    pages: DataFrame, min_share: float = 0.02, min_distinct: int = 3
) -> DataFrame:
    """Add a ``template`` to each page from :func:`count_page_requests`. ``pages`` is read twice.

    A segment is a candidate variable if it contains a digit or is rare: below ``min_share`` of both
    the pages and the requests with a segment at that position. It becomes a variable if its page
    family has at least ``min_distinct`` distinct values there. From the first segment with a digit
    onwards, a family shares a candidate template prefix; before that, the whole template must match.
    """
    parts = F.split("page", "/")
    segment = F.col("segment")
    segments = pages.select("*", F.posexplode(parts).alias("position", "segment"))
    frequent_segments = materialize(
        _find_frequent_segments(segments, min_share, min_distinct)
    )
    placeholder = F.concat(
        _classify_segment(segment), F.regexp_extract(segment, _EXTENSION_PATTERN, 0)
    )
    candidate = F.when(F.col("common"), segment).otherwise(placeholder)

    prefix_has_digit = F.array_join(
        F.slice(parts, 1, F.col("position") + 1), "/"
    ).rlike(r"\d")
    prefix = F.array_append(
        F.slice("drafts", 1, F.col("position")), _classify_segment(segment)
    )
    family_key = F.xxhash64(
        F.when(prefix_has_digit, prefix).otherwise(F.col("drafts")), "position"
    )
    candidates = materialize(
        segments.join(frequent_segments, ["position", "segment"], "left")
        .groupBy(pages.columns)
        .agg(_collect_in_order(candidate).alias("drafts"))
        .select("*", F.posexplode(parts).alias("position", "segment"))
        .withColumns({"draft": F.get("drafts", "position"), "family": family_key})
        .drop("drafts")
    )

    by_family = candidates.filter(segment != F.col("draft")).groupBy("family")
    is_variable = F.count_distinct(_strip_extension(segment)) >= min_distinct
    variable_families = materialize(
        by_family.agg(is_variable.alias("varies")).filter("varies")
    )
    template_segment = F.when(F.col("varies"), F.col("draft")).otherwise(segment)
    template = F.array_join(_collect_in_order(template_segment), "/").alias("template")
    return (
        candidates.join(variable_families, "family", "left")
        .groupBy(pages.columns)
        .agg(template)
    )


def aggregate_by_template(templated_pages: DataFrame) -> DataFrame:
    """Aggregate page, request and 404 counts by template, with one example page for each."""
    return templated_pages.groupBy("template").agg(
        F.count("*").alias("pages"),
        F.sum("requests").alias("requests"),
        F.sum("not_found").alias("not_found"),
        (F.sum("not_found") / F.sum("requests")).alias("not_found_share"),
        F.max_by("page", F.struct("not_found", "requests", "page")).alias(
            "example_page"
        ),
    )


def _find_frequent_segments(
    segments: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Return the frequent digit-free segments at each position, a small set by definition."""
    segment_counts = segments.groupBy("position", "segment").agg(
        F.count("*").alias("pages"), F.sum("requests").alias("requests")
    )
    thresholds = segments.groupBy("position").agg(
        F.greatest(F.count("*") * min_share, F.lit(min_pages)).alias("many_pages"),
        F.greatest(F.sum("requests") * min_share, F.lit(min_pages)).alias(
            "many_requests"
        ),
    )
    is_frequent = F.expr("pages >= many_pages OR requests >= many_requests")
    return (
        segment_counts.filter(~F.col("segment").rlike(r"\d"))
        .join(materialize(thresholds), "position")
        .filter(is_frequent)
        .select("position", "segment", F.lit(True).alias("common"))
    )


def _strip_extension(segment: Column) -> Column:
    return F.regexp_replace(segment, _EXTENSION_PATTERN, "")


def _classify_segment(segment: Column) -> Column:
    """Return the placeholder for a segment's value type, ignoring its file extension."""
    stem = _strip_extension(segment)
    return (
        F.when(stem == "", "")
        .when(stem.rlike(r"\A\d++\z"), "{number}")
        .when(stem.rlike(r"\d"), "{id}")
        .otherwise("{word}")
    )


def _collect_in_order(value: Column) -> Column:
    """Collect a page's segments into an array ordered by position."""
    return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
        "value"
    ]
