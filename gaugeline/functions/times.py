"""Parse, format and truncate timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats for collected records, for alerts and the lake, and for web access logs.
RECORD_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_time(text: Column | str, pattern: str = RECORD_TIME_FORMAT) -> Column:
    """Parse a UTC timestamp with a fixed-width pattern; null on a mismatch or an invalid date."""
    is_valid = (F.length(text) == len(pattern)) & ~F.startswith(text, F.lit("0000"))
    return F.when(
        is_valid, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
    )


def format_plain_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``PLAIN_TIME_FORMAT``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_record_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``RECORD_TIME_FORMAT``, truncating fractional seconds."""
    return F.replace(format_plain_time(timestamp), F.lit("-"), F.lit("/"))


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMM``."""
    return F.date_format(_utc_date(timestamp), "yyyyMM")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    epoch_days = F.unix_date(F.trunc(_utc_date(timestamp), "month"))
    return F.timestamp_seconds(epoch_days.cast("bigint") * DAY)


def calendar_periods(timestamp: Column | str) -> Column:
    """Return a timestamp's hour, day and month as an array of ``(grain, period_start)``."""
    starts = {
        "hour": period_start(timestamp, HOUR),
        "day": period_start(timestamp, DAY),
        "month": month_start(timestamp),
    }
    return F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        )
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to whole seconds and add ``seconds``."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def correct_clock_skew(
    event_time_col: str, received_at_col: str = "received_at"
) -> Column:
    """Return the event time, falling back to the receive time if clock skew exceeds one day."""
    within_tolerance = F.abs(seconds_between(event_time_col, received_at_col)) <= DAY
    return F.when(within_tolerance, F.col(event_time_col)).otherwise(
        F.col(received_at_col)
    )


def _utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
