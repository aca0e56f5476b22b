"""Reports on the site's internal link graph, derived from request referers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.web import is_not_found, referring_page
from gaugeline.operators.graphs import compute_bfs_depths, page_rank
from gaugeline.records.access import parse_requests
from gaugeline.session import materialize


def find_broken_links(messages: DataFrame, site: str) -> DataFrame:
    """Find the internal links of ``site`` that led to 404 responses."""
    is_404 = is_not_found()
    link_requests = _extract_transitions(messages, site, "host").dropna(
        subset="from_page"
    )
    requests_by_link = link_requests.groupBy("from_page", "to_page")
    return requests_by_link.agg(
        F.count("*").alias("requests"),
        F.count_if(is_404).alias("not_found"),
        F.count_distinct(F.when(is_404, F.col("host"))).alias("distinct_hosts"),
        F.min(F.when(is_404, F.col("ts"))).alias("first_failed"),
        F.max(F.when(is_404, F.col("ts"))).alias("last_failed"),
    ).filter(F.col("not_found") > 0)


def compute_page_importance(messages: DataFrame, site: str) -> DataFrame:
    """Compute each linked page's PageRank and 404 count to help prioritize fixes."""
    transitions = _aggregate_transitions(messages, site)
    ranks = page_rank(_build_link_edges(transitions)).toDF("page", "importance")
    return ranks.join(_count_not_found_by_page(transitions), "page", "left").fillna(
        0, "not_found"
    )


def compute_link_depths(
    messages: DataFrame, site: str, home_page: str = "/"
) -> DataFrame:
    """Compute each requested page's link depth from ``home_page`` and its 404 count."""
    transitions = _aggregate_transitions(messages, site)
    depths = compute_bfs_depths(_build_link_edges(transitions), home_page).toDF(
        "page", "depth"
    )
    pages = _count_not_found_by_page(transitions).join(depths, "page", "left")
    return pages.select("page", "depth", "not_found")


def _extract_transitions(messages: DataFrame, site: str, *fields: str) -> DataFrame:
    """Return requests with ``to_page`` and ``from_page`` (null without an internal referer)."""
    return (
        parse_requests(
            messages, "access_path", "access_code", "access_referer", *fields
        )
        .dropna(subset="page")
        .withColumnRenamed("page", "to_page")
        .withColumn("from_page", referring_page(F.col("access_referer"), site))
    )


def _aggregate_transitions(messages: DataFrame, site: str) -> DataFrame:
    transitions = _extract_transitions(messages, site).groupBy("from_page", "to_page")
    return materialize(transitions.agg(F.count_if(is_not_found()).alias("not_found")))


def _build_link_edges(transitions: DataFrame) -> DataFrame:
    source = F.col("from_page")
    target = F.col("to_page")
    return transitions.filter(source != target).select(
        source.alias("source"), target.alias("target")
    )


def _count_not_found_by_page(transitions: DataFrame) -> DataFrame:
    pages = transitions.groupBy(F.col("to_page").alias("page"))
    return pages.agg(F.sum("not_found").alias("not_found"))
