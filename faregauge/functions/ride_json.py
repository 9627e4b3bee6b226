"""The feed's wire format: one JSON object per ride."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.functions.cells import finite
from faregauge.functions.clock import format_utc

# The keys of a ride's JSON object, and their types.
RIDE_FIELDS = {
    "trip_id": "string",
    "driver_id": "int",
    "distance_km": "double",
    "fare_amount": "double",
    "timestamp": "string",
}
# Numbers that `from_json` accepts although strict JSON has none such.
NOT_FINITE = r"NaN|\+?(?:Infinity|INF)"


def parse_line(line: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields of a line into `struct<ride, complete>`; all others are skipped unconverted.

    The line was exactly one JSON object if `ride` is not null and `complete` is true. A mistyped field is null and
    leaves the others intact. On its own, `from_json` ignores text after the object and answers alike for `{}` and
    for noise; parsing the line as the first member of an outer object exposes both.

    A line could bring along members of the outer one. So unless it starts with a brace and ends at
    its first closing one, it must also be the only element of an array, which no such line is.
    """
    members = ", ".join(f"{key} {kind}" for key, kind in fields.items())
    wrapped = F.concat(F.lit('{"ride":'), line, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped,
        f"ride struct<{members}>, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    is_flat = line.startswith("{") & (
        F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1
    )
    as_strict_array = F.concat(
        F.lit("["), F.regexp_replace(line, NOT_FINITE, "0"), F.lit("]")
    )
    return F.when(is_flat | (F.json_array_length(as_strict_array) == 1), parsed)


def serialize_ride() -> Column:
    """The JSON line for the current row of a ride table. Null and non-finite values are left out."""
    return F.to_json(
        F.struct(
            "trip_id",
            "driver_id",
            finite(F.col("distance_km")).alias("distance_km"),
            finite(F.col("fare_amount")).alias("fare_amount"),
            format_utc("event_time").alias("timestamp"),
        )
    )
