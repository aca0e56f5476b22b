"""Detect scanners: clients that probe many distinct missing pages, which per-path rules miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import HOUR
from gaugeline.functions.web import is_not_found
from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.records.access import parse_requests
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.sinks.upserts import open_upsert_sink
from gaugeline.streaming.run import RunOptions
from gaugeline.thresholds import ACCESS_WINDOWS

SCANNER_WINDOWS = TimeWindowSpec("5 minutes", "1 minute", ACCESS_WINDOWS.lateness)

_CLIENT_WINDOW_KEYS = ["window_start", "host"]


def start_scanner_alerts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    counts: str,
    min_pages: int = 5,
    min_share: float = 0.5,
    windows: TimeWindowSpec = SCANNER_WINDOWS,
) -> StreamingQuery:
    """Alert on clients with many distinct missing pages and a high 404 rate in a window.

    Request counts per window, client and missing page are stored at ``counts`` and rolled up for
    the windows each batch affects. This avoids collecting a client's pages into a single row.
    An alert is deleted from ``table`` if its window's 404 rate falls back below ``min_share``.
    """
    requests_df = parse_requests(messages, "host", "access_code", "access_path").dropna(
        subset="host"
    )
    probes_df = requests_df.withColumn("page", F.when(is_not_found(), F.col("page")))
    aggregates = {"requests": F.count("*"), "not_found": F.count_if(is_not_found())}
    page_counts_df = windows.aggregate(probes_df, "ts", ["host", "page"], aggregates)

    key_columns = [*_CLIENT_WINDOW_KEYS, "page"]
    counts_table = KeyedTable.create(
        messages.sparkSession, counts, page_counts_df.dtypes, key_columns, period=HOUR
    )
    alert_table = open_upsert_sink(
        table, _aggregate_per_client(page_counts_df), _CLIENT_WINDOW_KEYS
    )
    is_scanning = F.col("not_found") >= F.col("requests") * min_share

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts_table.upsert(batch_df, batch)
        # The distinct page count only grows, so a window below ``min_pages`` has never alerted.
        candidates_df = (
            _aggregate_per_client(counts_table.read_around(batch_df))
            .filter(F.col("missing_pages") >= min_pages)
            .join(
                batch_df.select(_CLIENT_WINDOW_KEYS).distinct(),
                _CLIENT_WINDOW_KEYS,
                "left_semi",
            )
        )
        alert_table.upsert(candidates_df, batch, keep=is_scanning)
        run.echo(candidates_df.filter(is_scanning))

    return run.for_each_batch(page_counts_df, write_batch)


def _aggregate_per_client(page_counts_df: DataFrame) -> DataFrame:
    return page_counts_df.groupBy("host", "window_start", "window_end").agg(
        F.sum("requests").alias("requests"),
        F.sum("not_found").alias("not_found"),
        F.count("page").alias("missing_pages"),
    )
