"""Column expressions for parsing and editing JSON strings."""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
"""Regex matching the contents of a double-quoted string with backslash escapes."""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The field name is random so that a payload cannot spoof the end of its envelope.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"
# Safe as a delimiter: valid JSON has no unescaped control characters other than whitespace.
_MEMBER_DELIMITER = "\x01"


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse a string that is exactly one JSON object; return null for anything else.

    ``from_json`` alone ignores content after the object's closing brace and returns the same result
    for malformed input as for an empty object. The text is therefore wrapped in an array and
    followed by a sentinel object, which is the second element only if the text was a single value.
    """
    element_schema = StructType([*schema.fields]).add(_SENTINEL_FIELD, "boolean")
    envelope_schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(element_schema))
        .add("doubtful", "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    parsed = F.from_json(
        wrapped,
        envelope_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "doubtful"},
    )
    # Transform a single-element array so that the text is parsed only once.
    return F.transform(F.array(parsed), _extract_validated_object)[0]


def to_json_record(*fields: Column | str) -> Column:
    """Serialize columns to a compact JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"})


def drop_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Drop top-level fields from a JSON object, preserving the other fields verbatim."""
    may_contain_field = text.contains("\\")
    for name in names:
        may_contain_field |= text.contains(f'"{name}"')

    def should_keep(member: Column) -> Column:
        quoted_key = F.regexp_extract(member, f'"{STRING_CONTENT_PATTERN}"', 0)
        key_array = F.from_json(
            F.concat(F.lit("["), quoted_key, F.lit("]")), "array<string>"
        )
        return ~F.get(key_array, 0).isin(*names)

    body = F.array_join(F.filter(_split_members(text), should_keep), ",")
    return F.when(may_contain_field, F.concat(F.lit("{"), body, F.lit("}"))).otherwise(
        text
    )


def set_json_field(text: Column, name: str, value: Column) -> Column:
    """Set a top-level string field in a JSON object, overwriting any existing value."""
    body = F.regexp_extract(drop_json_fields(text, [name]), r"(?s)\{\s*+(.*)\}", 1)
    field = F.concat(F.lit(f"{json.dumps(name)}:"), _to_json_string(value))
    return F.concat(
        F.lit("{"), F.concat_ws(",", F.nullif(body, F.lit("")), field), F.lit("}")
    )


def _extract_validated_object(parsed: Column) -> Column:
    values = parsed[_SENTINEL_FIELD]
    corrupt_record = parsed["doubtful"]
    is_single_value = (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_FIELD]
    # Spark keeps parsing after a type mismatch, but also after some syntax errors. Reparse corrupt
    # records with a schema that accepts any value type to distinguish the two cases.
    is_valid = (
        corrupt_record.isNull()
        | F.from_json(
            corrupt_record, "map<string,string>", _STRICT_JSON_OPTIONS
        ).isNotNull()
    )
    return F.when(is_single_value & is_valid, F.get(values, 0))


def _split_members(text: Column) -> Column:
    """Split the body of a JSON object on its top-level commas."""
    pattern = rf'[{{}}\[\],]|(?:"{STRING_CONTENT_PATTERN}"|[^"{{}}\[\],]++)++'

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        next_depth = (
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        )
        chunk = (
            F.when(F.least(depth, next_depth) == 0, "")
            .when((depth == 1) & (token == ","), _MEMBER_DELIMITER)
            .otherwise(token)
        )
        return F.struct(
            next_depth.alias("depth"), F.concat(state["inside"], chunk).alias("inside")
        )

    initial = F.struct(F.lit(0).alias("depth"), F.lit("").alias("inside"))
    final_state = F.aggregate(
        F.regexp_extract_all(text, F.lit(pattern), 0), initial, consume_token
    )
    return F.split(final_state["inside"], _MEMBER_DELIMITER)


def _to_json_string(value: Column) -> Column:
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))
