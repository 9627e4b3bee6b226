"""Trend model and its variants, which predict a window's average fare from the time of day."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.clock import utc_hour_sql, utc_minute_sql
from faregauge.functions.rides import has_fare
from faregauge.models.linear import (
    FitResult,
    LinearModel,
    fit_least_squares,
    mean_squared_error,
    with_derived_features,
)
from faregauge.operators.frames import cached
from faregauge.operators.moments import compute_moments, compute_weighted_moments
from faregauge.operators.windows import (
    SLIDING,
    WINDOW_LENGTH,
    Windowing,
    aggregate_sliding_fares,
    aggregate_tumbling_fares,
    with_next_average,
    with_time_of_day,
)

TREND_FEATURES = ("hour_of_day", "minute_of_hour")
TREND_COLUMNS = ("event_time", "fare_amount")


@dataclass(frozen=True)
class BaselineComparison:
    """A fit result and the RMSE of a baseline predictor on the same windows."""

    fit: FitResult
    baseline_rmse: float


def aggregate_fare_windows(
    rides: DataFrame, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Aggregate rides into tumbling windows, using only finite fares so that every window has an average."""
    return aggregate_tumbling_fares(rides.filter(has_fare()), length)


def build_training_windows(
    rides: DataFrame, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Return each non-empty window with its average fare and a `features` array in `TREND_FEATURES` order."""
    windows = with_time_of_day(aggregate_tumbling_fares(rides, length))
    return windows.withColumn(
        "features", F.array(*TREND_FEATURES).cast("array<double>")
    )


def fit_trend_model(rides: DataFrame, length: timedelta = WINDOW_LENGTH) -> FitResult:
    """Regress the average fare on the hour and minute of the window start, weighting all windows equally."""
    windows = with_time_of_day(aggregate_fare_windows(rides, length))
    return fit_least_squares(
        compute_moments(windows, [*TREND_FEATURES, "avg_fare"]),
        TREND_FEATURES,
        "avg_fare",
    )


def score_windows(
    windows: DataFrame,
    model: LinearModel,
    output_col: str = "predicted_next_avg_fare",
    at: str = "window_start",
) -> DataFrame:
    """Add the model's prediction for the time of day in column `at` to a batch or streaming DataFrame.

    Despite its legacy name, the default output column holds the prediction for the same window, not the next one.
    """
    return (
        with_time_of_day(windows, at)
        .withColumn(output_col, model.prediction())
        .drop(*TREND_FEATURES)
    )


def fit_weighted_trend_model(
    rides: DataFrame, window_config: Windowing = SLIDING
) -> tuple[FitResult, int]:
    """Fit the trend model on sliding windows weighted by ride count. Return the fit and the number of windows."""
    columns = [*TREND_FEATURES, "avg_fare"]
    with cached(
        with_time_of_day(
            aggregate_sliding_fares(rides.filter(has_fare()), window_config)
        )
    ) as windows:
        n_windows, *unweighted_means = windows.agg(
            F.count("*"), *map(F.avg, columns)
        ).first()
        moments = compute_weighted_moments(
            windows, columns, "n_rides", near=unweighted_means
        )
    return fit_least_squares(moments, TREND_FEATURES, "avg_fare"), n_windows


def fit_cyclical_trend_model(
    rides: DataFrame, length: timedelta = WINDOW_LENGTH
) -> BaselineComparison:
    """Regress the average fare on sine/cosine encodings of hour and minute, with the basic trend model as baseline."""
    phases = {
        "hour": f"{utc_hour_sql('window_start')} / 24",
        "minute": f"{utc_minute_sql('window_start')} / 60",
    }
    # Round so that sin(pi) is exactly 0 and floating-point noise is not mistaken for feature variance.
    cyclical_features = {
        f"{unit}_{trig_fn}": f"rint({trig_fn}(2 * pi() * {phase}) * 1e13) / 1e13"
        for unit, phase in phases.items()
        for trig_fn in ("sin", "cos")
    }
    windows = with_derived_features(
        with_time_of_day(aggregate_fare_windows(rides, length)), cyclical_features
    )
    moments = compute_moments(
        windows, [*cyclical_features, *TREND_FEATURES, "avg_fare"]
    )
    baseline = fit_least_squares(moments, TREND_FEATURES, "avg_fare")
    return BaselineComparison(
        fit_least_squares(
            moments, list(cyclical_features), "avg_fare", cyclical_features
        ),
        baseline.rmse,
    )


def fit_lagged_trend_model(
    rides: DataFrame, length: timedelta = WINDOW_LENGTH
) -> BaselineComparison:
    """Regress the next window's average fare on the current window's average and time of day.

    The baseline is a naive forecast that carries the current average forward.
    """
    features = ["avg_fare", *TREND_FEATURES]
    window_pairs = with_next_average(aggregate_fare_windows(rides, length)).filter(
        F.col("next_avg_fare").isNotNull()
    )
    moments = compute_moments(
        with_time_of_day(window_pairs), [*features, "next_avg_fare"]
    )
    fit = fit_least_squares(moments, features, "next_avg_fare")
    naive_model = LinearModel(0.0, {"avg_fare": 1.0})
    return BaselineComparison(
        fit, math.sqrt(mean_squared_error(naive_model, moments, "next_avg_fare"))
    )
