"""Progress monitoring for streaming queries."""

from collections.abc import Iterator

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress


def watch_progress(query: StreamingQuery, poll_seconds: float = 5.0) -> Iterator[dict]:
    """Yield a summary of each batch with input until the query terminates; raise if it fails."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                yield _summarize_progress(progress)


def _summarize_progress(progress: StreamingQueryProgress) -> dict:
    summary = {
        "batch": progress.batchId,
        "rows": progress.numInputRows,
        "seconds": progress.batchDuration / 1000,
    }
    if state_operators := progress.stateOperators:
        summary["state_rows"] = sum(op.numRowsTotal for op in state_operators)
        summary["late_groups"] = sum(
            op.numRowsDroppedByWatermark for op in state_operators
        )
        summary["watermark"] = progress.eventTime.get("watermark")
    return summary | {
        name: row.asDict() for name, row in progress.observedMetrics.items()
    }
