"""Fare models whose rate per kilometre depends on the hour of the day."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.clock import utc_hour_sql
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models.fare import fit_line_from_moments, get_rate_per_km
from faregauge.models.linear import (
    LinearModel,
    NoTrainingData,
    fit_least_squares,
    mean_squared_error,
    with_derived_features,
)
from faregauge.operators.moments import compute_moments_by_key, merge_moments

# Distance breakpoints (km) at which the rate may change: town, suburb and long rides.
RATE_BREAKS = (5, 15, 30)
HOURLY_DISTANCE = {hour: f"km_at_hour_{hour}" for hour in range(24)}


@dataclass(frozen=True)
class HourlyRate:
    """The ride count, fitted rate and RMSE for one hour of the day."""

    n_rides: int
    rate_per_km: float
    rmse: float


@dataclass(frozen=True)
class HourlyFit:
    """An hourly model, its rates for the hours that had rides, and a baseline fare line fitted to the same rides."""

    model: LinearModel
    hours: Mapping[int, HourlyRate]
    line: LinearModel


def fit_hourly_rates(rides: DataFrame, rate_breaks: Sequence[int] = ()) -> HourlyFit:
    """Fit fare = base + rate(UTC hour) × distance by least squares, in one pass.

    Beyond each of `rate_breaks`, the rate changes by an amount that all hours share. An hour without training rides
    falls back to the rate pooled over all hours. The model scores any table with `distance_km` and `event_time`.
    """
    hinge_features = _distance_hinge_features("distance_km", rate_breaks)
    valid_rides = rides.filter(
        has_distance_and_fare() & F.col("event_time").isNotNull()
    )
    moments_by_hour = compute_moments_by_key(
        with_derived_features(
            valid_rides, _serving_features(rate_breaks) | hinge_features
        ),
        F.expr(utc_hour_sql("event_time")),
        ["distance_km", *hinge_features, "fare_amount"],
    )
    if not moments_by_hour:
        raise NoTrainingData("no ride has a distance, a fare and a time")

    # Within an hour, the distance is that hour's feature and the other hours' features are 0.
    features = [*HOURLY_DISTANCE.values(), *hinge_features]
    expanded_moments = {
        hour: replace(
            moments, columns=(HOURLY_DISTANCE[hour], *moments.columns[1:])
        ).select([*features, "fare_amount"])
        for hour, moments in moments_by_hour.items()
    }
    fitted = fit_least_squares(
        merge_moments(expanded_moments.values()), features, "fare_amount"
    ).model
    hourly_rates = {
        hour: HourlyRate(
            moments.n,
            fitted.coefficients[HOURLY_DISTANCE[hour]],
            math.sqrt(mean_squared_error(fitted, moments, "fare_amount")),
        )
        for hour, moments in expanded_moments.items()
    }

    pooled_moments = merge_moments(moments_by_hour.values())
    pooled_rate = get_rate_per_km(
        fit_least_squares(
            pooled_moments, ["distance_km", *hinge_features], "fare_amount"
        ).model
    )
    fallback_rates = {
        feature: pooled_rate
        for hour, feature in HOURLY_DISTANCE.items()
        if hour not in hourly_rates
    }
    model = LinearModel(
        fitted.intercept,
        {**fitted.coefficients, **fallback_rates},
        _serving_features(rate_breaks),
    )
    return HourlyFit(model, hourly_rates, fit_line_from_moments(pooled_moments).model)


def _distance_hinge_features(
    distance: str, rate_breaks: Sequence[int]
) -> dict[str, str]:
    return {
        f"km_beyond_{start}": f"greatest({distance} - {start}, 0D)"
        for start in rate_breaks
    }


def _serving_features(rate_breaks: Sequence[int]) -> dict[str, str]:
    # Clamp the distance so that a corrupt value cannot overflow the fare. The bound is far beyond any real ride.
    distance = "CASE WHEN abs(distance_km) > 1e100 THEN signum(distance_km) * 1e100 ELSE distance_km END"
    hourly_features = {
        feature: f"int({utc_hour_sql('event_time')} = {hour}) * {distance}"
        for hour, feature in HOURLY_DISTANCE.items()
    }
    return hourly_features | _distance_hinge_features(distance, rate_breaks)
