"""Sessionization of access logs: group each client's requests by an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import DAY, MINUTE, add_seconds
from gaugeline.functions.web import bytes_sent, is_not_found
from gaugeline.operators.groups import null_safe_join, alias_columns
from gaugeline.operators.pruning import spans_by_period, overlaps_spans
from gaugeline.operators.spans import sessionize, merge_spans
from gaugeline.records.access import parse_requests
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.streaming.run import RunOptions

_CLIENT_KEYS = ["host", "agent"]
_AGGREGATIONS = {"requests": F.sum, "not_found": F.sum, "bytes_sent": F.try_sum}
_BOUNDS = {"start": "session_start", "end": "session_end"}
_COLUMNS = [
    *((name, "string") for name in _CLIENT_KEYS),
    *((name, "timestamp") for name in _BOUNDS.values()),
    *((name, "bigint") for name in _AGGREGATIONS),
]


def start_sessions(
    messages: DataFrame, run: RunOptions, *, table: str, gap_seconds: int = 30 * MINUTE
) -> StreamingQuery:
    """Maintain sessions per host and user agent, including open ones, at the path ``table``.

    Each micro-batch is sessionized on its own, then merged with stored sessions within the
    inactivity gap. A late request can therefore merge two sessions, and a continuously active
    client such as a gateway needs only one row.
    """
    key_columns = ["session_end", "session_start", *_CLIENT_KEYS]
    sessions_table = KeyedTable.create(
        messages.sparkSession, table, _COLUMNS, key_columns
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            sessionize(batch_df, _CLIENT_KEYS, "ts", gap_seconds, _AGGREGATIONS)
        ) as new_df:
            existing_df = _find_mergeable_sessions(sessions_table, new_df, gap_seconds)
            combined_df = new_df.union(existing_df)
            merged_df = merge_spans(
                combined_df, _CLIENT_KEYS, gap_seconds, _AGGREGATIONS
            ).withColumnsRenamed(_BOUNDS)
            sessions_table.replace(existing_df, merged_df, batch)
            run.echo(merged_df)

    derived_columns = {
        "agent": F.col("access_agent"),
        "requests": F.lit(1),
        "not_found": F.when(is_not_found(), 1).otherwise(0),
        "bytes_sent": bytes_sent(),
    }
    requests_df = parse_requests(
        messages, "host", "access_agent", "access_code", "access_size"
    )
    events_df = requests_df.dropna(subset="host").select(
        "host", "ts", *alias_columns(derived_columns)
    )
    return run.for_each_batch(events_df, merge_batch, mode="append")


def _find_mergeable_sessions(
    sessions_table: KeyedTable, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored sessions within ``gap_seconds`` of the time range of a client's new sessions."""
    bounds_df = new_df.groupBy(*_CLIENT_KEYS).agg(
        add_seconds(F.min("start"), -gap_seconds).alias("since"),
        add_seconds(F.max("end"), gap_seconds).alias("until"),
    )
    spans = spans_by_period(new_df, "start", "end", DAY, gap_seconds, gap_seconds)
    candidates_df = sessions_table.read_since(spans[0][0]).filter(
        overlaps_spans(spans, *_BOUNDS.values())
    )
    within_gap = (F.col("session_end") >= F.col("since")) & (
        F.col("session_start") <= F.col("until")
    )
    return null_safe_join(
        candidates_df, bounds_df, _CLIENT_KEYS, "left_semi", within_gap
    )
