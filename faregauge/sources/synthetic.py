"""Synthetic ride data for load tests at any scale."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.clock import format_utc
from faregauge.functions.rides import DISTANCE_RANGE, FARE_RANGE

FIRST_RIDE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Position and length of the five groups of a UUID within 32 hexadecimal digits.
UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def generate_rides(
    spark: SparkSession,
    n_rides: int,
    seed: int = 42,
    start: datetime = FIRST_RIDE_TIME,
    n_drivers: int = 100,
    rides_per_second: int = 1,
) -> DataFrame:
    """Generate rides numbered from 0, with uniformly distributed driver IDs, distances and fares.

    Random values are derived from a hash of the seed and the ride number, so each row is deterministic across task
    retries, clusters and table sizes.
    """

    def seeded_hash(field: str) -> Column:
        return F.md5(
            F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"), F.lit(f":{field}"))
        )

    def sample_int(field: str, low: int, high: int) -> Column:
        return low + F.conv(F.substring(seeded_hash(field), 1, 8), 16, 10).cast(
            "long"
        ) % (high - low + 1)

    def sample_double(field: str, low: int, high: int) -> Column:
        return sample_int(field, 100 * low, 100 * high) / 100

    ride_time = F.timestamp_seconds(
        int(start.timestamp()) + F.floor(F.col("id") / rides_per_second)
    )
    return spark.range(n_rides).select(
        F.col("id").alias("ride_no"),
        F.concat_ws(
            "-", *(F.substring(seeded_hash("trip"), *group) for group in UUID_GROUPS)
        ).alias("trip_id"),
        sample_int("driver", 1, n_drivers).cast("int").alias("driver_id"),
        sample_double("distance", *DISTANCE_RANGE).alias("distance_km"),
        sample_double("fare", *FARE_RANGE).alias("fare_amount"),
        format_utc(ride_time).alias("ride_timestamp"),
    )
