"""Batch jobs that analyse average fare trends over time."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.analytics import accuracy, trends
from faregauge.models.trend import TREND_COLUMNS, score_windows, build_training_windows
from faregauge.operators.windows import aggregate_sliding_fares
from faregauge.plans.inputs import (
    load_current_trend_model,
    read_ride_history,
    read_rides,
)
from faregauge.sources.tables import read_table, replace_table
from faregauge.sources.window_table import FareWindowTable
from faregauge.storage import unique_folder_path


def trend_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend model's training table: five-minute averages with their time-of-day features."""
    return build_training_windows(read_ride_history(spark, data_dir, *TREND_COLUMNS))


def batch_trend_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill every sliding window's actual and predicted average fare, including late-arriving rides."""
    windows = score_windows(
        aggregate_sliding_fares(read_rides(spark, data_dir)),
        load_current_trend_model(spark, data_dir),
    )
    return replace_table(
        windows, output or unique_folder_path(spark, "backfill"), "trend_scores"
    )


def fare_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ride counts and average fares at five-minute, hourly and daily granularity."""
    return trends.rollup_fares(read_rides(spark, data_dir))


def window_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each daily load into the stored five-minute averages, updating windows affected by late-arriving rides."""
    table = FareWindowTable(spark, output or unique_folder_path(spark, "fare-windows"))
    table.apply_loads(read_rides(spark, data_dir))
    return table.read()


def next_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one window ahead with the trend model, and compare it with a naive last-value baseline."""
    return trends.forecast_next_window(
        read_rides(spark, data_dir), load_current_trend_model(spark, data_dir)
    )


def trend_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly fare seasonality and the trend model's error by hour."""
    return trends.weekly_trend_error(
        read_rides(spark, data_dir), load_current_trend_model(spark, data_dir)
    )


def saved_trend_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank all registered trend models on windows of stored rides to decide which one to serve."""
    return accuracy.rank_trend_models(
        read_rides(spark, data_dir), read_table(spark, data_dir, "trend_models")
    )


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surge periods in which fares stayed well above the time-of-day prediction."""
    return trends.find_surges(
        read_rides(spark, data_dir), load_current_trend_model(spark, data_dir)
    )


def smoothed_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the five-minute average over the trailing hour, and compare it with the same time on the previous day."""
    return trends.smooth_fares(read_rides(spark, data_dir))
