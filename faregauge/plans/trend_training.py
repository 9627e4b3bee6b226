"""Jobs that fit, validate and save trend models."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.jobs import ensure_trend_model
from faregauge.models import trend, validation
from faregauge.models.linear import FitResult
from faregauge.models.store import save_model
from faregauge.operators.frames import create_small_df
from faregauge.plans.inputs import history_files, read_ride_history
from faregauge.storage import unique_folder_path


def train_trend_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model that predicts five-minute average fares from time of day, and report its fit."""
    with history_files(spark, data_dir) as history_dir:
        model, fit = ensure_trend_model(
            spark,
            history_dir,
            output or unique_folder_path(spark, "trend-model"),
            replace=True,
        )
    return create_small_df(
        spark,
        [(fit.n, *model.coefficients.values(), model.intercept, fit.rmse, fit.r2)],
        "n_windows bigint, hour_coef double, minute_coef double, intercept double, rmse double, r2 double",
    )


def cyclical_trend_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a trend model with cyclical (sine/cosine) time features, and compare it with the baseline."""
    result = trend.fit_cyclical_trend_model(
        read_ride_history(spark, data_dir, *trend.TREND_COLUMNS)
    )
    save_model(
        spark,
        result.fit.model,
        output or unique_folder_path(spark, "cyclical-trend-model"),
    )
    return create_small_df(
        spark,
        [(result.fit.n, *_parameters_and_rmse(result.fit), result.baseline_rmse)],
        "n_windows bigint, hour_sin double, hour_cos double, minute_sin double, minute_cos double, intercept double, "
        "rmse double, plain_rmse double",
    )


def sliding_weighted_trend_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the trend model on sliding windows, as used in serving, weighted by ride volume."""
    fit, n_windows = trend.fit_weighted_trend_model(
        read_ride_history(spark, data_dir, *trend.TREND_COLUMNS)
    )
    save_model(
        spark, fit.model, output or unique_folder_path(spark, "weighted-trend-model")
    )
    return create_small_df(
        spark,
        [(n_windows, fit.n, *_parameters_and_rmse(fit))],
        "n_windows bigint, total_weight bigint, hour_coef double, minute_coef double, intercept double, rmse double",
    )


def lagged_trend_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a next-window forecasting model, and compare it with a naive last-value baseline."""
    result = trend.fit_lagged_trend_model(
        read_ride_history(spark, data_dir, *trend.TREND_COLUMNS)
    )
    save_model(
        spark,
        result.fit.model,
        output or unique_folder_path(spark, "lagged-trend-model"),
    )
    return create_small_df(
        spark,
        [(result.fit.n, *_parameters_and_rmse(result.fit), result.baseline_rmse)],
        "n_pairs bigint, avg_fare_coef double, hour_coef double, minute_coef double, intercept double, rmse double, "
        "naive_rmse double",
    )


def trend_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining: fit the trend model on a rolling seven-day window and evaluate on the next day."""
    return validation.backtest_trend_model(
        read_ride_history(spark, data_dir, *trend.TREND_COLUMNS)
    )


def _parameters_and_rmse(fit: FitResult) -> list[float]:
    return [*fit.model.coefficients.values(), fit.model.intercept, fit.rmse]
