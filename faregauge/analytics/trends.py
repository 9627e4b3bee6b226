"""Time series reports on the average fare. Each report first aggregates rides into time windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions import errors
from faregauge.functions.cells import finite
from faregauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    micros,
    shift_time,
    utc_date,
    utc_hour_sql,
)
from faregauge.models.linear import LinearModel
from faregauge.models.trend import aggregate_fare_windows, score_windows
from faregauge.operators.frames import checkpoint_eagerly
from faregauge.operators.ordered import with_preceding_max_time
from faregauge.operators.windows import (
    WINDOW_LENGTH,
    average_fare,
    fare_total_aggs,
    fare_rollup_aggs,
    with_next_average,
)


def rollup_fares(
    rides: DataFrame, grain_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Roll up ride counts and fares per window at each grain. Rides are aggregated once, at the finest grain."""
    finest_grain = min(grain_minutes)
    if any(minutes % finest_grain for minutes in grain_minutes):
        raise ValueError("every grain must be a multiple of the finest")
    fare = finite(F.col("fare_amount"))
    windows = (
        rides.filter(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", finest_grain * MINUTE).alias("start"))
        .agg(
            *fare_total_aggs(),
            F.min(fare).alias("min_fare"),
            F.max(fare).alias("max_fare")
        )
    )
    grains = (
        F.struct(
            F.lit(minutes).alias("grain_minutes"),
            floor_time("start", minutes * MINUTE).alias("window_start"),
        )
        for minutes in grain_minutes
    )
    return (
        windows.select("*", F.inline(F.array(*grains)))
        .groupBy("grain_minutes", "window_start")
        .agg(
            *fare_rollup_aggs(),
            F.min("min_fare").alias("min_fare"),
            F.max("max_fare").alias("max_fare")
        )
        .select(
            "grain_minutes",
            "window_start",
            "n_rides",
            "n_fares",
            average_fare(),
            "min_fare",
            "max_fare",
        )
    )


def forecast_next_window(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Forecast the next window's average fare from the time of day and compare it with a naive last-value baseline."""
    windows = score_windows(
        with_next_average(aggregate_fare_windows(rides)),
        model,
        "forecast_avg_fare",
        at="window_end",
    )
    actual = F.col("next_avg_fare")
    return windows.select(
        "window_start",
        "avg_fare",
        "forecast_avg_fare",
        "next_avg_fare",
        errors.zero_if_negligible(actual - F.col("forecast_avg_fare")).alias(
            "forecast_error"
        ),
        errors.zero_if_negligible(actual - F.col("avg_fare")).alias("naive_error"),
    )


def weekly_trend_error(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the trend model's error per UTC weekday (1 is Monday) and hour. Windows are weighted equally."""
    weekday = F.weekday(utc_date("window_start")) + 1
    return (
        _trend_residuals(rides, model)
        .groupBy(
            weekday.alias("day_of_week"),
            F.expr(utc_hour_sql("window_start")).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("n_windows"),
            F.avg("avg_fare").alias("mean_avg_fare"),
            F.avg("prediction").alias("mean_prediction"),
            errors.bias(),
            errors.rmse(),
        )
    )


def find_surges(
    rides: DataFrame, model: LinearModel, factor: float = 1.25
) -> DataFrame:
    """Find runs of consecutive windows whose average fare exceeds `factor` times the trend model's prediction."""
    surges = checkpoint_eagerly(
        _trend_residuals(rides, model).filter(
            F.col("avg_fare") > factor * F.col("prediction")
        )
    )
    next_windows = surges.select(
        F.col("window_end").alias("window_start"), F.lit(True).alias("continues")
    )
    with_run_starts = surges.join(next_windows, "window_start", "left").withColumn(
        "opening", F.when(F.col("continues").isNull(), F.col("window_start"))
    )
    return (
        with_preceding_max_time(
            with_run_starts, ["window_start"], "opening", "last_opening"
        )
        .groupBy(F.coalesce("opening", "last_opening").alias("episode_start"))
        .agg(
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("n_windows"),
            F.sum("n_rides").alias("n_rides"),
            F.max("residual").alias("peak_excess"),
        )
    )


def smooth_fares(
    rides: DataFrame, span: timedelta = HOUR, half_life: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of the window averages over the trailing `span`.

    Each row also includes the smoothed value from the same time on the previous day.
    """
    age = F.col("age")
    weight = F.pow(0.5, age * (WINDOW_LENGTH / half_life))
    smoothed = (
        aggregate_fare_windows(rides)
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(span // WINDOW_LENGTH, 1) - 1))),
        )
        .groupBy(shift_time("window_start", WINDOW_LENGTH, age).alias("window_start"))
        .agg(
            F.max(F.when(age == 0, F.col("avg_fare"))).alias("avg_fare"),
            F.try_divide(F.sum(weight * F.col("avg_fare")), F.sum(weight)).alias(
                "smoothed_fare"
            ),
        )
        .filter(F.col("avg_fare").isNotNull())
    )
    start = F.unix_micros("window_start")
    day = micros(DAY)
    previous_day_window = (
        Window.partitionBy(F.pmod(start, F.lit(day)))
        .orderBy(start)
        .rangeBetween(-day, -day)
    )
    return smoothed.withColumn(
        "smoothed_day_before", F.max("smoothed_fare").over(previous_day_window)
    )


def _trend_residuals(rides: DataFrame, model: LinearModel) -> DataFrame:
    windows = score_windows(aggregate_fare_windows(rides), model, "prediction")
    return windows.withColumn("residual", F.col("avg_fare") - F.col("prediction"))
