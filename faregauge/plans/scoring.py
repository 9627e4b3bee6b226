"""Batch jobs that apply fare models to stored rides."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.analytics import accuracy, anomalies
from faregauge.functions.cells import finite
from faregauge.functions.rides import has_distance
from faregauge.models.fare import FARE_COLUMNS, fit_fare_model, score_fares
from faregauge.models.markup import fit_driver_markups
from faregauge.models.mllib import export_model
from faregauge.models.quantile_lines import fit_quantile_lines
from faregauge.plans.inputs import (
    load_current_fare_model,
    read_ride_history,
    read_rides,
)
from faregauge.sources.feed import decode_lines
from faregauge.sources.tables import read_table, replace_table
from faregauge.sources.trip_table import FEED_ORIGIN, to_trip_records
from faregauge.storage import unique_folder_path


def batch_fare_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on historical rides, and backfill predicted fares and deviations for stored rides."""
    model = fit_fare_model(read_ride_history(spark, data_dir, *FARE_COLUMNS)).model
    scores = score_fares(read_rides(spark, data_dir), model).select(
        "record_id",
        "trip_id",
        "driver_id",
        *FARE_COLUMNS,
        "predicted_fare",
        "deviation"
    )
    return replace_table(
        scores, output or unique_folder_path(spark, "backfill"), "fare_scores"
    )


def mllib_fare_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on historical rides, export the model as a standard MLlib pipeline, and score stored rides with it."""
    model_path = output or unique_folder_path(spark, "mllib-fare-model")
    export_model(
        spark,
        fit_fare_model(read_ride_history(spark, data_dir, *FARE_COLUMNS)).model,
        model_path,
    )
    scored = PipelineModel.load(model_path).transform(
        read_rides(spark, data_dir).filter(has_distance())
    )
    deviation = F.abs(finite(F.col("fare_amount")) - F.col("prediction")).alias(
        "deviation"
    )
    return scored.select(
        "record_id", "trip_id", F.col("prediction").alias("predicted_fare"), deviation
    )


def fare_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical rides, and flag stored rides whose deviation exceeds three times the training RMSE."""
    fit = fit_fare_model(read_ride_history(spark, data_dir, *FARE_COLUMNS))
    flagged = anomalies.flag_deviations(
        read_rides(spark, data_dir), fit.model, threshold=3 * fit.rmse
    )
    return flagged.select(
        "record_id", *anomalies.SCORED_RIDE_COLUMNS, "threshold", "direction"
    )


def amended_fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trips whose fare was amended in the feed, and the alerts raised or retracted as a result."""
    stored_trips = to_trip_records(read_rides(spark, data_dir), "rides", "record_id")
    feed_trips = to_trip_records(
        decode_lines(read_table(spark, data_dir, "ride_feed")), FEED_ORIGIN, "line_id"
    )
    return anomalies.find_amended_fares(
        stored_trips, feed_trips, load_current_fare_model(spark, data_dir)
    )


def top_deviation_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top 20 rides by deviation for manual review."""
    return anomalies.largest_deviations(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def driver_deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fare deviations by driver to identify consistent overcharging."""
    return anomalies.deviations_by_driver(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def driver_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers within each driver's rides using a robust statistic."""
    return anomalies.outliers_by_driver(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def driver_markup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's markup, controlling for price levels at the times they drive."""
    return fit_driver_markups(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def surge_adjusted_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ride against its window's price level, so surge pricing is not mistaken for overcharging."""
    return anomalies.score_against_peers(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily deviation quantiles for setting alert thresholds."""
    return anomalies.daily_deviation_quantiles(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def daily_fare_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fare model's daily error to detect when it needs retraining."""
    return accuracy.error_by_day(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def fare_error_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fare model's bias and typical deviation per distance bucket to check for nonlinearity."""
    return accuracy.error_by_distance(
        read_rides(spark, data_dir), load_current_fare_model(spark, data_dir)
    )


def fare_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 90% prediction interval on historical fares, and track how many fares fall outside it each day."""
    lower_fit, upper_fit = fit_quantile_lines(
        read_ride_history(spark, data_dir, *FARE_COLUMNS), [0.05, 0.95]
    )
    return accuracy.band_coverage(
        read_rides(spark, data_dir), lower_fit.model, upper_fit.model
    )


def saved_fare_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank all registered fare models on stored rides to decide which one to serve."""
    return accuracy.rank_fare_models(
        read_rides(spark, data_dir), read_table(spark, data_dir, "fare_models")
    )


def fare_scores_as_of_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce point-in-time scores using the model that was active when each ride arrived."""
    return accuracy.score_as_of_arrival(
        read_rides(spark, data_dir), read_table(spark, data_dir, "fare_models")
    )
