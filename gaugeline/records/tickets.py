"""Incident tickets filed by operators: host, start and end time, and fault type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default duration of a ticket that was never closed.
_OPEN_TICKET_MICROS = 10 * 60 * 1_000_000


def ticket_end_time() -> Column:
    """Return ``ended_at``, falling back to ``started_at`` plus the default duration."""
    default_end = F.timestamp_micros(F.unix_micros("started_at") + _OPEN_TICKET_MICROS)
    return F.coalesce("ended_at", default_end)
