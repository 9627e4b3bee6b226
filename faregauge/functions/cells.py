"""Parse string columns into typed values. Invalid input becomes null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from faregauge.functions.clock import ntz_to_utc

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Spark's casts also accept other formats ("7d", "0x1p3", "10:30", "2024"), so values are validated before casting.
INTEGER = r"[+-]?\d+"
DECIMAL_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE = r"\d{4}-\d\d-\d\d"
ISO_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def trim_whitespace(cell: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(cell, F.lit(ASCII_WHITE_SPACE))


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. This does not affect how a value is parsed."""
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("\t")), F.lit("\n"), F.lit("\t")
    )


def matches_pattern(cell: Column, pattern: str) -> Column:
    """Check whether the entire value matches `pattern`, ignoring surrounding whitespace."""
    return cell.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite, using comparisons that allow Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def whole_number(cell: Column) -> Column:
    """Parse a 32-bit integer, allowing padding and leading zeros."""
    return F.when(matches_pattern(cell, INTEGER), cell.try_cast("int"))


def decimal_number(cell: Column) -> Column:
    """Parse a finite double, allowing padding and an exponent but not units or decimal commas."""
    return finite(
        F.when(matches_pattern(cell, DECIMAL_NUMBER), cell.try_cast("double"))
    )


def iso_time(cell: Column) -> Column:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and omitted time fields default to zero."""
    is_naive = matches_pattern(cell, f"{ISO_DATE}(?:{ISO_TIME})?")
    has_offset = matches_pattern(cell, ISO_DATE + ISO_TIME + ISO_ZONE)
    # Spark's cast only accepts a zone offset after the seconds field, so add the seconds if they are missing.
    offset_ts = F.regexp_replace(cell, r"[ T]\d\d:\d\d(?=[Z+-])", "$0:00").try_cast(
        TimestampType()
    )
    return F.when(is_naive, ntz_to_utc(cell.try_cast(TimestampNTZType()))).when(
        has_offset, offset_ts
    )
