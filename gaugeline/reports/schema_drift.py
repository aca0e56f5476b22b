"""Schema drift detection: a topic's observed fields and types, and which fields are undeclared."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.json_text import STRING_CONTENT_PATTERN
from gaugeline.records.layout import RecordLayout
from gaugeline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_fields(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count messages per ``field_path`` and ``json_type``, including nested fields.

    Messages are first grouped by shape: the payload with all strings and numbers normalized.
    A topic has few distinct shapes regardless of its volume, and only those are traversed.
    """

    @F.pandas_udf("array<struct<field_path: string, json_type: string>>")
    def extract_fields(shapes: pd.Series) -> pd.Series:
        return shapes.map(lambda shape: sorted(set(_fields(shape))))

    shape_counts = (
        RecordLayout.flat()
        .flatten(messages)
        .where("well_formed")
        .groupBy(_normalize_json_values("payload").alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return (
        shape_counts.select("*", F.inline(extract_fields("shape")))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "declared", F.col("field_path").isin(sorted(layout.declared_paths()))
        )
    )


def _normalize_json_values(json_col: str) -> Column:
    """Replace every string value in valid JSON with an empty string and every number with 0."""
    string_pattern = f'"{STRING_CONTENT_PATTERN}"'
    with_empty_strings = F.regexp_replace(
        json_col, rf'({string_pattern}\s*+:)|("){STRING_CONTENT_PATTERN}"', "$1$2$2"
    )
    next_number_pattern = rf'\G(?<kept>(?:{string_pattern}|[^"\d-]++)*+)[-+.\deE]++'
    return F.regexp_replace(with_empty_strings, next_number_pattern, "${kept}0")


def _fields(shape: str) -> Iterator[tuple[str, str]]:
    try:
        stack = list(json.loads(shape).items())
    except (ValueError, RecursionError):
        # Treat JSON that Spark's parser accepts but Python's rejects as malformed.
        return
    while stack:
        path, value = stack.pop()
        # An escaped lone surrogate is valid JSON, but cannot be returned to Spark as UTF-8.
        yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
