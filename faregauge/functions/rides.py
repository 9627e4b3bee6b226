"""Row-level ride validation rules shared by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.functions.cells import is_finite

# Expected ranges for a ride's distance (km) and fare (USD). Bounds are inclusive.
DISTANCE_RANGE = (1, 50)
FARE_RANGE = (5, 150)

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def has_trip_id() -> Column:
    """Check whether `trip_id` is non-null and non-empty. The result is never null, and IDs are not normalized."""
    return F.col("trip_id").isNotNull() & (F.col("trip_id") != "")


def has_distance() -> Column:
    """Check whether the ride has a finite distance, which a fare model needs to score it."""
    return is_finite(F.col("distance_km"))


def has_fare() -> Column:
    """Check whether the ride has a finite fare and so counts towards an average fare."""
    return is_finite(F.col("fare_amount"))


def has_distance_and_fare() -> Column:
    """Check whether the ride has the finite distance and fare needed to train or evaluate a fare model."""
    return has_distance() & has_fare()


def first_missing_value() -> Column:
    """Return the first of 'distance', 'fare' and 'time' that is null in a parsed ride, or null if all are present."""
    return (
        F.when(F.col("distance_km").isNull(), "distance")
        .when(F.col("fare_amount").isNull(), "fare")
        .when(F.col("event_time").isNull(), "time")
    )


def validation_status(reason_col: str) -> Column:
    """Return a row's validation outcome: `ACCEPTED` if `reason_col` is null, otherwise `QUARANTINE`."""
    return (
        F.when(F.col(reason_col).isNull(), ACCEPTED)
        .otherwise(QUARANTINE)
        .alias("outcome")
    )
