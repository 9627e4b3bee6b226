"""Retraining jobs for both models: change point detection, training on all sources, and MLlib export."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.analytics.price_change import find_change_point, hourly_price_index
from faregauge.functions.rides import has_distance
from faregauge.jobs import retrain_models
from faregauge.models.fare import FARE_COLUMNS, fit_fare_model
from faregauge.models.linear import FitResult
from faregauge.models.store import save_model
from faregauge.models.trend import TREND_COLUMNS, fit_trend_model
from faregauge.operators.frames import create_small_df
from faregauge.operators.windows import aggregate_sliding_fares, with_time_of_day
from faregauge.plans.inputs import (
    load_current_fare_model,
    read_ride_history,
    read_rides,
)
from faregauge.sources.tables import read_table
from faregauge.sources.training_table import RideSources
from faregauge.storage import unique_folder_path


def price_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hour a permanent price shift began, to determine which rides are still valid for training."""
    history = read_ride_history(spark, data_dir, *FARE_COLUMNS, "event_time")
    model = load_current_fare_model(spark, data_dir)
    return find_change_point(
        hourly_price_index(history, read_rides(spark, data_dir), model)
    )


def retraining_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine all four ride tables into a deduplicated training table, and retrain both models on it."""
    output_dir = output or unique_folder_path(spark, "retraining")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("history_lines", "ride_history", "rides", "ride_feed")
    )
    result = retrain_models(
        RideSources(*tables),
        output_dir,
        f"{output_dir}/fare_model",
        f"{output_dir}/trend_model",
    )
    return create_small_df(
        spark,
        [
            (
                result.n_usable,
                result.fare.n,
                result.trend.n,
                *_parameters_and_rmse(result.fare),
                *_parameters_and_rmse(result.trend),
            )
        ],
        "n_usable bigint, n_kept bigint, n_windows bigint, distance_coef double, fare_intercept double, "
        "fare_rmse double, hour_coef double, minute_coef double, trend_intercept double, trend_rmse double",
    )


def model_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and export both models for MLlib-only consumers, then reload them with MLlib and score stored rides."""
    output_dir = output or unique_folder_path(spark, "handover")
    rides = read_rides(spark, data_dir)
    rows = []
    for name, fit, scoring_df in (
        (
            "fare",
            fit_fare_model(read_ride_history(spark, data_dir, *FARE_COLUMNS)),
            rides.filter(has_distance()),
        ),
        (
            "trend",
            fit_trend_model(read_ride_history(spark, data_dir, *TREND_COLUMNS)),
            with_time_of_day(aggregate_sliding_fares(rides)),
        ),
    ):
        save_model(spark, fit.model, f"{output_dir}/{name}_model", for_mllib=True)
        mllib_model = LinearRegressionModel.load(f"{output_dir}/{name}_model")
        features_df = VectorAssembler(
            inputCols=list(fit.model.coefficients), outputCol="features"
        ).transform(scoring_df)
        score_summary = (
            mllib_model.transform(features_df)
            .agg(F.count("*"), F.avg("prediction"))
            .first()
        )
        rows.append(
            (
                name,
                mllib_model.intercept,
                *[*mllib_model.coefficients, None][:2],
                *score_summary,
            )
        )
    return create_small_df(
        spark,
        rows,
        "model_name string, intercept double, first_coef double, second_coef double, n_scored bigint, "
        "mean_prediction double",
    )


def _parameters_and_rmse(fit: FitResult) -> tuple[float, ...]:
    return *fit.model.coefficients.values(), fit.model.intercept, fit.rmse
