"""Tag-based routing of records using an ordered list of routes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.json_text import set_json_field, drop_json_fields
from gaugeline.functions.tags import literal_tag_matches, tag_matches
from gaugeline.functions.times import format_record_time
from gaugeline.records.layout import RecordLayout, with_columns_computed_once

TOPIC, FILE, CONSOLE = "topic", "file", "console"

SENSOR_TOPIC = "sensor-data"
METRICS_TOPIC = "tp-server-metrics"
ACCESS_TOPIC = "tp-apache-access"

# Some producers set a topic in this field. Routing ignores it and strips it from topic messages.
TOPIC_FIELD = "topic"


@dataclass(frozen=True)
class GrepFilter:
    """Keeps records whose ``field`` contains a regex match. ``exclude`` inverts the filter.

    A missing field is treated as an empty string.
    """

    field: str
    pattern: str
    exclude: bool = False

    def passes(self, value: Column) -> Column:
        is_match = F.coalesce(value, F.lit("")).rlike(self.pattern)
        return ~is_match if self.exclude else is_match


@dataclass(frozen=True)
class SendRoute:
    """Sends records whose tag matches ``tags`` to a destination, unless ``grep`` drops them."""

    tags: str
    kind: str
    destination: str
    grep: GrepFilter | None = None

    def __post_init__(self) -> None:
        if self.kind not in (TOPIC, FILE, CONSOLE):
            raise ValueError(f"unknown kind of destination: {self.kind}")


@dataclass(frozen=True)
class RetagRoute:
    """Reroutes matching records under ``new_tag``; ``stamp`` names a timestamp field to add."""

    tags: str
    new_tag: str
    stamp: str | None = None


Route = SendRoute | RetagRoute

# Standard routes for the tags that collectors use, in evaluation order.
METRIC_ROUTES = (
    RetagRoute("sensor.resource", "sensor.resource.full", stamp="@timestamp"),
    SendRoute("sensor.resource.*", TOPIC, METRICS_TOPIC),
)
STANDARD_ROUTES = (
    SendRoute("td.*.*", FILE, "analytics"),
    SendRoute("debug.**", CONSOLE, "console"),
    SendRoute("sample.**", FILE, "sample_file"),
    SendRoute(
        "sensor.data", TOPIC, SENSOR_TOPIC, GrepFilter("main", r"\A\z", exclude=True)
    ),
    *METRIC_ROUTES,
    SendRoute("apache.test.full", FILE, "access_file"),
    RetagRoute("apache.test", "apache.access.full", stamp="timestamp"),
    SendRoute("apache.access.full", TOPIC, ACCESS_TOPIC),
)


def route_from_settings(settings: Mapping) -> Route:
    """Build a route from a dictionary of its attributes, as read from a settings file."""
    if "new_tag" in settings:
        return RetagRoute(**settings)
    grep = settings.get("grep")
    return SendRoute(**{**settings, "grep": GrepFilter(**grep) if grep else None})


def route_records(
    records: DataFrame, routes: Sequence[Route] = STANDARD_ROUTES
) -> DataFrame:
    """Route each record by the first pattern that matches its ``record_tag``.

    Adds ``final_tag``, ``kind``, ``destination`` and ``stamp``, and rewrites ``payload`` for
    delivery. An undelivered record has a null ``kind``; its destination is ``rejected`` if it is
    malformed, ``dropped`` if a grep filter excluded it, and ``unmatched`` otherwise.
    """
    grep_fields = sorted(
        {route.grep.field for route in routes if getattr(route, "grep", None)}
    )
    grep_cols = {field: f"_searched_{index}" for index, field in enumerate(grep_fields)}
    layout = RecordLayout({column: (field,) for field, column in grep_cols.items()})

    tag = F.col("record_tag")
    outcome = F.when(~F.col("well_formed"), _outcome(tag, None, "rejected"))
    for route in routes:
        outcome = outcome.when(
            tag_matches(tag, route.tags), _apply_route(route, routes, grep_cols)
        )
    outcome = outcome.otherwise(_outcome(tag, None, "unmatched"))
    routed_df = with_columns_computed_once(
        layout.flatten(records), {"_outcome": outcome}
    )
    routed_df = routed_df.select(*records.columns, "_outcome.*")

    timestamp = format_record_time("emitted_at")
    payload = F.col("payload")
    for field in sorted(
        {route.stamp for route in routes if getattr(route, "stamp", None)}
    ):
        new_payload = F.when(
            F.array_contains("stamped", field),
            set_json_field(payload, field, timestamp),
        )
        routed_df = routed_df.withColumn("payload", new_payload.otherwise(payload))
    topic_payload = F.when(
        F.col("kind") == TOPIC, drop_json_fields(payload, [TOPIC_FIELD])
    )
    return routed_df.withColumns(
        {
            "payload": topic_payload.otherwise(payload),
            "stamp": F.when(F.size("stamped") > 0, timestamp),
        }
    ).drop("stamped")


def _apply_route(
    route: Route | None, routes: Sequence[Route], grep_cols: Mapping[str, str]
) -> Column:
    """Return a route's outcome. New tags are constants, so retags are resolved on the driver."""
    retags: list[RetagRoute] = []
    while isinstance(route, RetagRoute):
        if route in retags:
            raise ValueError(f"the routes retag {route.tags} in a circle")
        retags.append(route)
        new_tag = route.new_tag
        route = next((r for r in routes if literal_tag_matches(new_tag, r.tags)), None)

    tag = F.lit(retags[-1].new_tag) if retags else F.col("record_tag")
    timestamp_fields = [retag.stamp for retag in retags if retag.stamp]
    if route is None:
        return _outcome(tag, None, "unmatched", timestamp_fields)
    outcome = _outcome(tag, route.kind, route.destination, timestamp_fields)
    if route.grep is None:
        return outcome
    passes_filter = route.grep.passes(F.col(grep_cols[route.grep.field]))
    return F.when(passes_filter, outcome).otherwise(
        _outcome(tag, None, "dropped", timestamp_fields)
    )


def _outcome(
    tag: Column,
    kind: str | None,
    destination: str,
    timestamp_fields: Sequence[str] = (),
) -> Column:
    return F.struct(
        tag.alias("final_tag"),
        F.lit(kind).cast("string").alias("kind"),
        F.lit(destination).alias("destination"),
        F.lit(list(timestamp_fields)).cast("array<string>").alias("stamped"),
    )
