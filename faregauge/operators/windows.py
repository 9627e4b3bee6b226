"""Windowed fare aggregations for batch and streaming DataFrames."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from faregauge.functions.cells import finite
from faregauge.functions.clock import (
    MINUTE,
    floor_time,
    interval,
    micros,
    shift_time,
    utc_hour_sql,
    utc_minute_sql,
)

WINDOW_LENGTH = 5 * MINUTE
# 2,000 years. The initial watermark is the Unix epoch, so streams shift event times forward by this offset.
TIME_SHIFT = timedelta(days=730_485)


@dataclass(frozen=True)
class Windowing:
    """Half-open windows of `length` that start every `slide`, with `delay` as the streaming watermark delay."""

    length: timedelta = WINDOW_LENGTH
    slide: timedelta = MINUTE
    delay: timedelta = MINUTE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")

    def window(self, time_col: Column | str = "event_time") -> Column:
        """Return a `window` column that produces one row per window containing `time_col`."""
        return F.window(time_col, interval(self.length), interval(self.slide))

    @property
    def pane_length(self) -> timedelta:
        """The pane duration: the greatest common divisor of the window length and slide."""
        return timedelta(microseconds=math.gcd(micros(self.length), micros(self.slide)))

    def pane(self) -> Column:
        """Return the start of the pane containing `event_time`."""
        return floor_time("event_time", self.pane_length)

    def closing(
        self, stream: DataFrame, time_col: str = "event_time", by_pane: bool = False
    ) -> GroupedData:
        """Shift event times, apply the watermark and group by window or pane. `closed_bounds` undoes the shift."""
        watermarked = stream.withColumn(
            time_col, shift_time(time_col, self._advance)
        ).withWatermark(time_col, interval(self.delay))
        return watermarked.groupBy(
            F.window(time_col, interval(self.pane_length))
            if by_pane
            else self.window(time_col)
        )

    def closed_bounds(self) -> list[Column]:
        """Return the unshifted `window_start` and `window_end` of the `window` column produced by `closing`."""
        return [
            shift_time(f"window.{bound}", -self._advance).alias(f"window_{bound}")
            for bound in ("start", "end")
        ]

    @property
    def _advance(self) -> timedelta:
        return TIME_SHIFT // self.slide * self.slide


SLIDING = Windowing()
TUMBLING = Windowing(slide=WINDOW_LENGTH)


def window_bounds() -> list[Column]:
    """Flatten the `window` struct into `window_start` and `window_end`."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def fare_total_aggs() -> list[Column]:
    """Return the additive ride aggregates `n_rides`, `n_fares` and `fare_sum`."""
    fare = finite(F.col("fare_amount"))
    return [
        F.count("*").alias("n_rides"),
        F.count(fare).alias("n_fares"),
        F.sum(fare).alias("fare_sum"),
    ]


def fare_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up the partial totals from `fare_total_aggs`."""
    return [F.sum(name).alias(name) for name in ("n_rides", "n_fares", "fare_sum")]


def average_fare() -> Column:
    """Compute `avg_fare` from the `fare_total_aggs` columns; null if there are no fares."""
    return F.try_divide("fare_sum", "n_fares").alias("avg_fare")


def aggregate_tumbling_fares(
    rides: DataFrame, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Return `window_start`, `window_end`, `n_rides` and `avg_fare` for each non-empty tumbling window."""
    start = floor_time("event_time", length).alias("window_start")
    totals = (
        rides.filter(F.col("event_time").isNotNull())
        .groupBy(start)
        .agg(*fare_total_aggs())
    )
    return totals.select(
        "window_start",
        shift_time("window_start", length).alias("window_end"),
        "n_rides",
        average_fare(),
    )


def aggregate_sliding_fares(rides: DataFrame, config: Windowing = SLIDING) -> DataFrame:
    """Return `window_start`, `window_end`, `n_rides` and `avg_fare` for each non-empty sliding window.

    Rides are pre-aggregated by pane, so only pane totals are replicated across overlapping windows.
    """
    panes = (
        rides.filter(F.col("event_time").isNotNull())
        .groupBy(config.pane().alias("pane"))
        .agg(*fare_total_aggs())
    )
    totals = panes.groupBy(config.window("pane")).agg(*fare_rollup_aggs())
    return totals.select(*window_bounds(), "n_rides", average_fare())


def with_time_of_day(windows: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add the trend model's features: the UTC `hour_of_day` and `minute_of_hour` of `time_col`."""
    return windows.withColumns(
        {
            "hour_of_day": F.expr(utc_hour_sql(time_col)),
            "minute_of_hour": F.expr(utc_minute_sql(time_col)),
        }
    )


def with_next_average(windows: DataFrame) -> DataFrame:
    """Add `next_avg_fare`, the average fare of the window starting at each row's `window_end`, or null if none exists."""
    # Explode and group on the window boundaries to pair adjacent windows without computing the input twice.
    exploded = windows.withColumn(
        "boundary", F.explode(F.array("window_start", "window_end"))
    )
    is_window_end = F.col("boundary") == F.col("window_end")
    pairs = exploded.groupBy("boundary").agg(
        *(
            F.max(F.when(is_window_end, F.col(name))).alias(name)
            for name in windows.columns
        ),
        F.max(F.when(~is_window_end, F.col("avg_fare"))).alias("next_avg_fare"),
    )
    return pairs.filter(F.col("window_start").isNotNull()).drop("boundary")
