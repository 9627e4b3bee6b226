"""Read, write and validate the live ride feed (JSON Lines, one ride per line)."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.cells import finite, iso_time
from faregauge.functions.ride_json import RIDE_FIELDS, parse_line, serialize_ride
from faregauge.functions.rides import DISTANCE_RANGE, FARE_RANGE, first_missing_value
from faregauge.sources.tables import STREAM_OPTIONS, stream_parquet

RIDE_COLUMNS = (
    "trip_id",
    "driver_id",
    "distance_km",
    "fare_amount",
    "ride_timestamp",
    "event_time",
)
REJECT_REASONS = ("malformed", "distance", "fare", "time", "range")
FEED_FORMATS = ("text", "parquet")
DEFAULT_PORT = 9999

_JSON_KEY_BY_COLUMN = {"ride_timestamp": "timestamp", "event_time": "timestamp"}
_PARSER_BY_COLUMN = {
    "distance_km": finite,
    "fare_amount": finite,
    "event_time": iso_time,
}


def is_socket(feed: str) -> bool:
    """Return whether the feed location is a TCP address rather than a file system path."""
    return feed.startswith("tcp://")


def stream_lines(
    spark: SparkSession,
    feed: str,
    max_files_per_batch: int | None = None,
    feed_format: str | None = None,
) -> DataFrame:
    """Stream `line_text` from a directory of text files, a Parquet table with that column, or `tcp://host:port`.

    If `feed_format` is omitted, paths ending in `.parquet` are read as Parquet. Only file sources support parallel
    reads and recovery after a restart; lines sent to a socket while the job is down are lost.
    """
    if feed_format not in (None, *FEED_FORMATS):
        raise ValueError(
            f"the feed's format must be one of {FEED_FORMATS}, not {feed_format!r}"
        )
    if is_socket(feed):
        address = urlsplit(feed)
        lines = spark.readStream.format("socket").load(
            host=address.hostname, port=address.port or DEFAULT_PORT
        )
        return lines.toDF("line_text")
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    if feed_format == "parquet" or (
        feed_format is None and feed.rstrip("/").endswith(".parquet")
    ):
        return stream_parquet(spark, feed, "line_text string", **options)
    return (
        spark.readStream.options(**STREAM_OPTIONS, **options)
        .text(feed)
        .toDF("line_text")
    )


def export_rides(rides: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/feed` with one JSON line per ride and read the result back as `line_text`."""
    encode_rides(rides).write.mode("overwrite").text(f"{folder}/feed")
    return rides.sparkSession.read.text(f"{folder}/feed").toDF("line_text")


def encode_rides(rides: DataFrame) -> DataFrame:
    """Serialize each ride in a batch or streaming DataFrame to a JSON `line_text`."""
    return rides.select(serialize_ride().alias("line_text"))


def decode_lines(
    lines: DataFrame, *columns: str, driver_type: str = "int"
) -> DataFrame:
    """Parse batch or streaming lines, adding the requested `RIDE_COLUMNS` (default: all) and a `malformed` flag.

    Invalid lines are retained and never raise. Corrupt, missing, mistyped and non-finite values become null.
    """
    json_keys = {
        name: _JSON_KEY_BY_COLUMN.get(name, name) for name in columns or RIDE_COLUMNS
    }
    field_types = {
        key: driver_type if key == "driver_id" else RIDE_FIELDS[key]
        for key in json_keys.values()
    }
    # Exploding a single-element array blocks predicate pushdown, so downstream filters do not re-parse the line.
    parsed = lines.withColumn(
        "parsed", F.explode(F.array(parse_line(F.col("line_text"), field_types)))
    )
    ride = F.when(F.col("parsed.complete"), F.col("parsed.ride"))
    exprs = {name: ride[key] for name, key in json_keys.items()}
    exprs |= {
        name: parser(exprs[name])
        for name, parser in _PARSER_BY_COLUMN.items()
        if name in exprs
    }
    return parsed.withColumns({**exprs, "malformed": ride.isNull()}).drop("parsed")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Decode the lines and add `reason`: the first failed validation check, or null for a valid ride."""
    in_range = F.col("distance_km").between(*DISTANCE_RANGE) & F.col(
        "fare_amount"
    ).between(*FARE_RANGE)
    reason = F.coalesce(
        F.when(F.col("malformed"), "malformed"),
        first_missing_value(),
        F.when(~in_range, "range"),
    )
    return decode_lines(lines).withColumn("reason", reason).drop("malformed")
