"""Build the training table: valid rides from all sources, deduplicated by trip."""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.rides import has_distance_and_fare, has_trip_id
from faregauge.sources.feed import decode_lines
from faregauge.sources.history import split_csv_lines, parse_history

TRAINING_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "event_time")


@dataclass(frozen=True)
class RideSources:
    """The four ride sources. Each field has the schema of the input table with the same name."""

    history_lines: DataFrame
    ride_history: DataFrame
    rides: DataFrame
    ride_feed: DataFrame


def union_valid_records(sources: RideSources) -> DataFrame:
    """Union all typed records that have a distance, fare and event time. `received_at` is null for history records."""
    history = split_csv_lines(sources.history_lines).unionByName(
        sources.ride_history, allowMissingColumns=True
    )
    source_dfs = (
        parse_history(history, *TRAINING_COLUMNS).withColumn(
            "received_at", F.lit(None)
        ),
        sources.rides,
        decode_lines(sources.ride_feed, *TRAINING_COLUMNS),
    )
    combined = functools.reduce(
        DataFrame.union,
        (df.select(*TRAINING_COLUMNS, "received_at") for df in source_dfs),
    )
    return combined.filter(has_distance_and_fare() & F.col("event_time").isNotNull())


def deduplicate_trips(records: DataFrame) -> DataFrame:
    """Keep the most recently received record for each trip, plus all records without a trip ID.

    Ties are broken by event time, fare and distance, all descending. Each task shuffles only its latest record per
    trip.
    """
    latest_first = map(
        F.desc, ("received_at", "event_time", "fare_amount", "distance_km")
    )
    row_number = F.row_number().over(
        Window.partitionBy("trip_id", "own_number").orderBy(*latest_first)
    )
    keyed_records = records.withColumn(
        "own_number", F.when(~has_trip_id(), F.monotonically_increasing_id())
    )
    return (
        keyed_records.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select(*records.columns)
    )
