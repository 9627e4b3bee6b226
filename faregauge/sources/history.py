"""Read, write and parse ride history CSV exports. Columns stay strings until a job needs typed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.cells import (
    decimal_number,
    iso_time,
    replace_line_breaks,
    whole_number,
)
from faregauge.functions.clock import utc_date
from faregauge.functions.rides import first_missing_value, validation_status
from faregauge.operators.frames import with_pushdown_barrier
from faregauge.sources.tables import SCHEMAS

CSV_HEADER = ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp")
TEXT_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "ride_timestamp")
# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Lines long enough to exceed the CSV parser's column limit are truncated after the fifth delimiter.
MAX_CSV_COLUMNS = 20_000
EXTRA_FIELDS_PATTERN = r'\A(?>(?:"[^"]*+")++,|[^,]*+,){5}'


def read_history_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file or directory with all columns as strings.

    Column names come from the header. Inconsistent column order across files raises an error instead of silently
    mixing fares and distances.
    """
    history = spark.read.options(**CSV_DIALECT).csv(
        location, header=True, enforceSchema=False
    )
    return history.withColumnRenamed("timestamp", "ride_timestamp")


def write_history_csv(history: DataFrame, location: str) -> None:
    """Write the five ride columns as CSV with a header. The target directory must not already exist.

    Each record is written on a single line so that the files are splittable.
    """
    fields = [replace_line_breaks(F.col(name).cast("string")) for name in TEXT_COLUMNS]
    history.select(*fields).toDF(*CSV_HEADER).write.options(**CSV_DIALECT).csv(
        location, header=True
    )


def is_record() -> Column:
    """Return a predicate that is true when `line_text` is neither the header nor blank."""
    return (F.col("line_text") != ",".join(CSV_HEADER)) & (F.trim("line_text") != "")


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, wherever they occur, and parse the rest with `parse_csv_fields`."""
    return parse_csv_fields(lines.filter(is_record()))


def parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with five string columns and `well_formed`, which is true if it had exactly five fields.

    Short lines are padded with nulls and any number of extra fields is ignored, so no line fails the load.
    """
    line = F.col("line_text")
    truncated_line = F.when(
        F.octet_length(line) >= MAX_CSV_COLUMNS,
        F.regexp_substr(line, F.lit(EXTRA_FIELDS_PATTERN)),
    )
    options = {
        **CSV_DIALECT,
        "columnNameOfCorruptRecord": "ragged_line",
        "maxColumns": str(MAX_CSV_COLUMNS + 1),
    }
    schema = f"{SCHEMAS['ride_history']}, ragged_line string"
    records = lines.withColumn(
        "record", F.from_csv(F.coalesce(truncated_line, line), schema, options)
    )
    fields = {name: F.col("record")[name] for name in TEXT_COLUMNS}
    well_formed = F.col("record.ragged_line").isNull()
    return records.withColumns({**fields, "well_formed": well_formed}).drop(
        "line_text", "record"
    )


def typed_column_exprs() -> dict[str, Column]:
    """Map each typed ride column to the expression that parses it from the raw history."""
    return {
        "trip_id": F.col("trip_id"),
        "driver_id": whole_number(F.col("driver_id")),
        "distance_km": decimal_number(F.col("distance_km")),
        "fare_amount": decimal_number(F.col("fare_amount")),
        "event_time": iso_time(F.col("ride_timestamp")),
    }


def parse_history(history: DataFrame, *columns: str) -> DataFrame:
    """Read and parse only the requested columns of the raw history. Unparseable values become null."""
    exprs = typed_column_exprs()
    return with_pushdown_barrier(
        history.select(*(exprs[name].alias(name) for name in columns))
    )


def validate_history(history: DataFrame) -> DataFrame:
    """Parse all rows and add `ride_date` and `outcome`. Rejected rows also get `reject_reason` and `raw` values."""
    exprs = [expr.alias(name) for name, expr in typed_column_exprs().items()]
    typed = with_pushdown_barrier(
        history.select(*exprs, F.struct(*TEXT_COLUMNS).alias("raw"))
    )
    validated = typed.withColumns(
        {"ride_date": utc_date("event_time"), "reject_reason": first_missing_value()}
    )
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("raw"))
    return validated.withColumns(
        {"raw": raw, "outcome": validation_status("reject_reason")}
    )
