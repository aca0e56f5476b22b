"""Parse numbers from strings. Invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts also accept "NaN", "1f" and hexadecimal floats, which no collector sends.
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def parse_number(column: str, data_type: str = "float") -> Column:
    """Parse a column of decimal strings as a finite ``float`` or ``double``."""
    cast_expr = f"try_cast(`{column}` AS {data_type})"
    is_valid = f"`{column}` RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('infinity')"
    return F.expr(f"CASE WHEN {is_valid} THEN {cast_expr} END")


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse a column of signed integer strings as ``int`` or ``bigint``; null on overflow."""
    cast_expr = f"try_cast(`{column}` AS {data_type})"
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_INTEGER_PATTERN}' THEN {cast_expr} END"
    )


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column | str, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to ``[min_value, max_value]``."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))
