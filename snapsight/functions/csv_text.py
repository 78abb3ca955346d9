"""Strict CSV parsing with built-in expressions.

Spark's CSV reader and casts are permissive: they repair malformed quotes, trim whitespace and
accept ``1e3`` or ``2024-9-8``. Deliveries need line-by-line validation instead, so that errors can
be reported to the data provider.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Quantifiers are possessive so that a field of any length is matched without backtracking.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_VALID_LINE = rf"{_FIELD}(?:,{_FIELD})*+"
_TEXT_UP_TO_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'

_INTEGER = r"-?\d+"
_FRACTION = r"(?:\.\d+)?"
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"

# Accepted formats per type. Doubles are capped at 308 integer digits to avoid overflow to infinity.
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER,
    LongType(): _INTEGER,
    DoubleType(): rf"-?0*\d{{1,308}}{_FRACTION}",
    BooleanType(): r"(?i:true|false|1|0)",
    DateType(): _DATE,
    TimestampNTZType(): rf"{_DATE} \d\d:\d\d:\d\d{_FRACTION}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed.

    Inner quotes stay escaped (doubled) until :func:`parse_value` parses the field as a string.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_TEXT_UP_TO_COMMA), 1)
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(is_full_match(line, _VALID_LINE), fields)


def parse_value(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is malformed, invalid or out of range."""
    if data_type == StringType():
        return replace(field, lit('""'), lit('"'))
    return when(
        is_full_match(field, _TYPE_PATTERNS[data_type]), field.try_cast(data_type)
    )
