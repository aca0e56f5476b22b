"""Detection of brute-force logins and vulnerability scanners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, seconds_between
from gaugeline.functions.web import UNAUTHORIZED, is_not_found, is_success
from gaugeline.operators.graphs import connected_components
from gaugeline.operators.groups import with_group_totals
from gaugeline.operators.sequences import (
    with_balanced_blocks,
    with_preceding_aggregates,
)
from gaugeline.records.access import parse_requests
from gaugeline.session import materialize

_CLIENT_PAGE_KEYS = ["host", "page"]


def detect_brute_force_logins(
    messages: DataFrame, min_failures: int = 5, lookback_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find successful requests that follow repeated 401s for the same client and page.

    A reverse chronological scan matches each failed attempt to the next success. The failure
    counts towards that success if they are at most ``lookback_seconds`` apart.
    """
    is_failure = F.col("access_code") == UNAUTHORIZED
    attempts = _parse_client_requests(messages).filter(is_failure | is_success())
    attempts = materialize(
        attempts.select(*_CLIENT_PAGE_KEYS, "ts", "message_id", "access_code")
    )
    # Most traffic comes from clients with no failed attempts, so filter it out before sorting.
    failure_counts = attempts.filter(is_failure).groupBy(_CLIENT_PAGE_KEYS).count()
    candidate_keys = materialize(
        failure_counts.filter(F.col("count") >= min_failures).drop("count")
    )

    newest_first = [F.desc("ts"), F.desc("message_id")]
    candidate_attempts = attempts.join(candidate_keys, _CLIENT_PAGE_KEYS, "left_semi")
    blocks = with_balanced_blocks(
        candidate_attempts, [*_CLIENT_PAGE_KEYS, *newest_first]
    )
    success_agg = {
        "success": (F.min, F.when(~is_failure, F.struct("ts", "message_id")))
    }
    return (
        with_preceding_aggregates(
            blocks, _CLIENT_PAGE_KEYS, newest_first, F.col("block"), success_agg
        )
        .filter(is_failure & (seconds_between("ts", "success.ts") <= lookback_seconds))
        .groupBy(
            "success.message_id",
            *_CLIENT_PAGE_KEYS,
            F.col("success.ts").alias("succeeded_at")
        )
        .agg(F.count("*").alias("refusals"), F.min("ts").alias("first_refused_at"))
        .filter(F.col("refusals") >= min_failures)
    )


def find_scanner_campaigns(
    messages: DataFrame, min_pages: int = 3, min_percent: int = 80
) -> DataFrame:
    """Group scanners linked, directly or transitively, by probing the same missing pages.

    A scanner is a client with 404s on at least ``min_pages`` pages and at least ``min_percent``
    percent of its requests. Each scanner of a page is linked to that page's minimum ``host``,
    which connects them without generating all pairs.
    """
    missing_page = F.when(is_not_found(), F.col("page")).alias("page")
    request_counts = materialize(
        _parse_client_requests(messages).groupBy("host", missing_page).count()
    )
    not_found_count = F.sum(F.when(F.isnotnull("page"), F.col("count")))
    has_high_404_rate = not_found_count * 100 >= F.sum("count") * min_percent
    scanners = materialize(
        request_counts.groupBy("host")
        .agg(
            F.count("page").alias("missing_pages"),
            has_high_404_rate.alias("mostly_missing"),
        )
        .filter(F.col("mostly_missing") & (F.col("missing_pages") >= min_pages))
        .drop("mostly_missing")
    )

    scanned_pages = request_counts.dropna(subset="page").join(
        scanners, "host", "left_semi"
    )
    edges = with_group_totals(
        scanned_pages, ["page"], {"target": F.min("host")}, spread_by=["host"]
    )
    components = connected_components(
        scanners.withColumnRenamed("host", "node"),
        edges.withColumnRenamed("host", "source"),
    )
    aggregates = {"campaign": F.min("node"), "campaign_size": F.count("*")}
    members = with_group_totals(
        materialize(components), ["component"], aggregates, spread_by=["node"]
    )
    return members.select(F.col("node").alias("host"), "missing_pages", *aggregates)


def _parse_client_requests(messages: DataFrame) -> DataFrame:
    return parse_requests(messages, "host", "access_path", "access_code").dropna(
        subset=_CLIENT_PAGE_KEYS
    )
