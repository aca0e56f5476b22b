"""Streaming jobs that route tagged records to topics, files and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.tags import tag_matches
from gaugeline.records.layout import RecordLayout
from gaugeline.records.routes import (
    CONSOLE,
    FILE,
    STANDARD_ROUTES,
    TOPIC,
    GrepFilter,
    Route,
    SendRoute,
    route_records,
)
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.sources.topics import open_topic
from gaugeline.streaming.run import RunOptions


def start_tag_routing(
    records: DataFrame,
    run: RunOptions,
    *,
    topics: str,
    files: str,
    ledger: str,
    routes: Sequence[Route] = STANDARD_ROUTES,
) -> StreamingQuery:
    """Route each tagged record using the first matching route.

    ``topics`` is a location template with a ``{topic}`` placeholder. ``files`` receives JSON lines
    partitioned by destination and tag. ``ledger`` logs every record's outcome, sent or not.
    """
    if "{topic}" not in topics:
        raise ValueError("the location of the topics must contain {topic}")
    spark = records.sparkSession
    routed_df = route_records(records, routes)
    topic_names = {
        route.destination
        for route in routes
        if isinstance(route, SendRoute) and route.kind == TOPIC
    }

    file_schema = routed_df.select(
        "record_id", "destination", "final_tag", "emitted_at", "payload"
    ).dtypes
    file_table = PartitionedTable.create(
        spark, files, file_schema, ["destination", "final_tag"], "json"
    )
    ledger_schema = routed_df.select(
        "record_id", "final_tag", "destination", "stamp"
    ).dtypes
    ledger_table = PartitionedTable.create(
        spark, ledger, ledger_schema, ["destination"]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        kind = F.col("kind")
        for name in sorted(topic_names):
            topic_df = batch_df.filter((kind == TOPIC) & (F.col("destination") == name))
            open_topic(topics.replace("{topic}", name)).publish(
                routed_records_to_messages(topic_df), batch
            )
        file_table.append(batch_df.filter(kind == FILE), batch)
        ledger_table.append(batch_df, batch)
        run.echo(
            batch_df.filter(kind == CONSOLE).select(
                "emitted_at", "final_tag", "payload"
            )
        )

    return run.for_each_batch(routed_df, write_batch, mode="append")


def routed_records_to_messages(routed_df: DataFrame) -> DataFrame:
    """Convert routed records to topic messages, preserving arrival order."""
    return routed_df.select(F.col("record_id").alias("message_id"), "payload")


def start_tag_grep(
    records: DataFrame,
    run: RunOptions,
    *,
    folder: str,
    tags: str = "sample.**",
    field: str = "message",
    pattern: str = "sample",
) -> StreamingQuery:
    """Append records whose tag matches ``tags`` and ``field`` matches ``pattern`` to JSON files.

    Output is partitioned by tag, with the field's value stored in a ``message`` column.
    """
    tagged_df = records.filter(tag_matches(F.col("record_tag"), tags))
    matched_df = (
        RecordLayout({"message": (field,)})
        .flatten(tagged_df)
        .filter(
            F.isnotnull("message") & GrepFilter(field, pattern).passes(F.col("message"))
        )
        .select("record_id", "record_tag", "emitted_at", "message", "payload")
    )
    spark = records.sparkSession
    table = PartitionedTable.create(
        spark, folder, matched_df.dtypes, ["record_tag"], "json"
    )
    return run.to_sink(matched_df, table.append)


def start_tag_tables(
    records: DataFrame,
    run: RunOptions,
    *,
    warehouse: str,
    failed: str,
    prefix: str = "td",
) -> StreamingQuery:
    """Append records tagged ``<prefix>.<database>.<table>`` to the table named by their tag.

    Each table is a directory under ``warehouse``, created on first write. Malformed records are
    written to the dead-letter directory ``failed`` instead.
    """
    tag_parts = F.split("record_tag", r"\.")
    target_columns = {
        "target_database": F.element_at(tag_parts, -2),
        "target_table": F.element_at(tag_parts, -1),
    }
    tagged_df = records.filter(tag_matches(F.col("record_tag"), f"{prefix}.*.*"))
    validated_df = (
        RecordLayout.flat()
        .flatten(tagged_df.withColumns(target_columns))
        .select("record_id", *target_columns, "emitted_at", "payload", "well_formed")
    )
    spark = records.sparkSession
    schema = validated_df.drop("well_formed").dtypes
    warehouse_table = PartitionedTable.create(
        spark, warehouse, schema, list(target_columns)
    )
    dead_letter_table = PartitionedTable.create(
        spark, failed, schema, ["target_database"], "json"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse_table.append(batch_df.filter("well_formed"), batch)
        dead_letter_table.append(batch_df.filter(~F.col("well_formed")), batch)
        run.echo(batch_df)

    return run.for_each_batch(validated_df, write_batch, mode="append")
