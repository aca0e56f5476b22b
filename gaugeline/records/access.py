"""Access records: one web request each, as a server log line or a JSON message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.json_text import STRING_CONTENT_PATTERN
from gaugeline.functions.numbers import parse_integer
from gaugeline.functions.times import LOG_TIME_FORMAT, parse_time, format_record_time
from gaugeline.functions.web import NOT_FOUND, is_not_found, strip_query_string
from gaugeline.records.layout import RecordLayout, with_columns_computed_once

# Wire format: maps each flat column name to its JSON path in an access message.
ACCESS_RECORD = RecordLayout(
    {
        "host": ("host",),
        "access_user": ("user",),
        "access_method": ("method",),
        "access_path": ("path",),
        "access_code": ("code",),
        "access_size": ("size",),
        "access_referer": ("referer",),
        "access_agent": ("agent",),
        "time": ("timestamp",),
    }
)
REQUEST_FIELDS = tuple(name for name in ACCESS_RECORD.columns if name != "time")
# Requests with the same values for these keys are grouped as repeated requests.
REQUEST_GROUP_KEYS = ("host", "access_code", "access_path", "access_agent")
_INTEGER_FIELDS = {"access_code": "int", "access_size": "bigint"}

# Schema of a published access message: the log line's fields plus a UTC timestamp.
LOG_RECORD = RecordLayout.flat(
    "host",
    "user",
    "method",
    "path",
    "code",
    "size",
    "referer",
    "agent",
    "time",
    "timestamp",
)

# Patterns for the Common Log Format and the Combined Log Format.
_TOKEN_PATTERN = r'(?:[^ "\\]++|\\.)++'
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_LOG_LINE_PATTERN = (
    r"(?<host>[^ ]++) [^ ]++ (?<user>[^ ]++)"
    rf" \[(?<time>\d\d/(?:{_MONTHS})/(?!0000)\d\d\d\d:\d\d:\d\d:\d\d [+-]\d\d\d\d)\]"
    rf' "(?<method>{_TOKEN_PATTERN})(?: (?<path>{_TOKEN_PATTERN})(?: {_TOKEN_PATTERN})?)?"'
    r" (?<code>\d\d\d) (?<size>\d++|-)"
    rf'(?: "(?<referer>{STRING_CONTENT_PATTERN})" "(?<agent>{STRING_CONTENT_PATTERN})(?<combined>"))?'
)
_LOG_GROUPS = (*LOG_RECORD.columns[:-1], "combined")

# Safe as a delimiter: unquoted fields contain no spaces, and quoted fields no unescaped quotes.
_SEPARATOR = ' "'


def parse_access_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Replace each payload with its timestamp ``ts``, ``well_formed`` and the requested fields.

    The status code is cast to int and the size to bigint. ``sender`` is renamed to ``web_server``.
    """
    field_types = _INTEGER_FIELDS.items()
    int_cols = {
        name: parse_integer(name, dtype)
        for name, dtype in field_types
        if name in fields
    }
    flattened = ACCESS_RECORD.flatten(messages, ["time", *fields])
    parsed = with_columns_computed_once(
        flattened, {"ts": parse_time("time"), **int_cols}
    )
    return parsed.drop("payload", "time").withColumnRenamed("sender", "web_server")


def parse_requests(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse messages with a valid timestamp, adding ``page`` if ``access_path`` is requested."""
    valid_df = (
        parse_access_messages(messages, *fields)
        .filter(F.isnotnull("ts"))
        .drop("well_formed")
    )
    return (
        valid_df.withColumn("page", strip_query_string("access_path"))
        if "access_path" in fields
        else valid_df
    )


def parse_not_found_requests(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the :func:`parse_requests` rows with status 404, including ``access_code``.

    A substring search is much cheaper than parsing, so payloads are prefiltered to those that
    contain a literal 404 or a Unicode-escaped digit.
    """
    payload = F.col("payload")
    candidates = messages.filter(
        payload.contains(str(NOT_FOUND)) | payload.contains(r"\u003")
    )
    return parse_requests(candidates, *dict.fromkeys([*fields, "access_code"])).filter(
        is_not_found()
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the raw fields of each ``line``, its UTC ``timestamp`` and the validity flag ``fits``."""
    # Extract all fields with one regex match. A malformed line matches the second alternative,
    # which leaves every capture group empty.
    replacement = _SEPARATOR.join(f"${{{group}}}" for group in _LOG_GROUPS)
    parts = F.split(
        F.regexp_replace("line", rf"(?s)\A(?:{_LOG_LINE_PATTERN}\z|.*+)", replacement),
        _SEPARATOR,
    )
    captures = {
        group: F.get("_parts", index) for index, group in enumerate(_LOG_GROUPS)
    }
    is_combined_format = captures.pop("combined") != ""
    fields = {
        name: F.when(
            is_combined_format if name in ("referer", "agent") else value != "", value
        )
        for name, value in captures.items()
    }
    fields["timestamp"] = format_record_time(
        F.try_to_timestamp(fields["time"], F.lit(LOG_TIME_FORMAT))
    )
    parsed = with_columns_computed_once(
        with_columns_computed_once(lines, {"_parts": parts}), fields
    )
    return parsed.drop("_parts").withColumn("fits", F.isnotnull("timestamp"))
