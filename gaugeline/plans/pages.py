"""Analysis of missing pages, the links to them, and which to fix first."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models import path_templates
from gaugeline.reports import links, missing_pages
from gaugeline.session import materialize
from gaugeline.sources.tables import read_table

SITE = "https://www.site.example"


def top_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most requested missing pages per hour."""
    return missing_pages.rank_missing_pages(_messages(spark, data_dir))


def pages_gone_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that used to respond successfully and now return 404."""
    return missing_pages.find_removed_pages(_messages(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str, *, site: str = SITE) -> DataFrame:
    """Trace 404 responses back to their internal referrer pages."""
    return links.find_broken_links(_messages(spark, data_dir), site)


def page_importance(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Return each page's importance score, based on inbound links, and its 404 count."""
    return links.compute_page_importance(_messages(spark, data_dir), site)


def page_link_depth(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Return each page's link depth from the home page and its 404 count."""
    return links.compute_link_depths(_messages(spark, data_dir), site)


def path_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer templates from the request paths, and count requests and 404s by template."""
    page_counts = materialize(
        path_templates.count_page_requests(_messages(spark, data_dir))
    )
    return path_templates.aggregate_by_template(
        path_templates.with_templates(page_counts)
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_messages")
