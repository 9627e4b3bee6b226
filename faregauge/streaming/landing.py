"""Ingest the raw feed into typed tables and monitor its data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregauge.functions.rides import ACCEPTED, QUARANTINE, validation_status
from faregauge.operators.windows import TUMBLING, Windowing
from faregauge.sources.feed import (
    REJECT_REASONS,
    RIDE_COLUMNS,
    decode_lines,
    validate_lines,
)
from faregauge.sources.trip_table import FEED_ORIGIN, TripTable, to_trip_records
from faregauge.streaming.sinks import Sink, read_output

ACCEPTED_RIDES_SCHEMA = (
    "line_id bigint, received_at timestamp_ltz, trip_id string, driver_id int, distance_km double, "
    "fare_amount double, ride_timestamp string, event_time timestamp_ltz"
)
REJECTED_LINES_SCHEMA = (
    "line_id bigint, received_at timestamp_ltz, line_text string, reason string"
)


def start_validation(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid, typed rides to the `outcome=accepted` partition and rejected raw lines to `outcome=quarantine`.

    Both partitions are written in one pass and committed atomically, so no line is lost or duplicated.
    """
    is_rejected = F.col("reason").isNotNull()
    routed = validate_lines(lines).select(
        "line_id",
        "received_at",
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in RIDE_COLUMNS),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        "reason",
        validation_status("reason"),
    )
    return sink.append(routed, partition_by="outcome")


def read_accepted_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed rides accepted by `start_validation`."""
    return _read_by_outcome(spark, folder, ACCEPTED, ACCEPTED_RIDES_SCHEMA)


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines quarantined by `start_validation`, with their rejection reasons."""
    return _read_by_outcome(spark, folder, QUARANTINE, REJECTED_LINES_SCHEMA)


def aggregate_feed_health(
    lines: DataFrame, windowing: Windowing = TUMBLING
) -> DataFrame:
    """Count total lines, accepted lines and rejections by reason for each closed `received_at` window.

    Invalid lines never fail a scoring query, so a producer sending corrupt data would otherwise go unnoticed.
    """
    reason = F.col("reason")
    windows = windowing.closing(
        validate_lines(lines).select("received_at", reason), "received_at"
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_accepted"),
        *(
            F.count_if(reason == name).alias(f"n_rejected_{name}")
            for name in REJECT_REASONS
        ),
    )
    return windows.select(*windowing.closed_bounds(), "*").drop("window")


def start_trip_upserts(
    lines: DataFrame, trip_table: TripTable, sink: Sink
) -> StreamingQuery:
    """Upsert new, redelivered and updated trips from the feed into `trip_table` on each micro-batch."""
    return sink.for_each_batch(
        to_trip_records(decode_lines(lines), FEED_ORIGIN, "line_id"), trip_table.upsert
    )


def _read_by_outcome(
    spark: SparkSession, folder: str, outcome: str, schema: str
) -> DataFrame:
    return (
        read_output(spark, folder, f"{schema}, outcome string")
        .filter(F.col("outcome") == outcome)
        .drop("outcome")
    )
