"""Jobs that audit data quality and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.analytics import arrivals, quality
from faregauge.models.fare import FARE_COLUMNS
from faregauge.operators.frames import cached
from faregauge.plans.inputs import read_ride_history, read_rides
from faregauge.sources.feed import decode_lines
from faregauge.sources.tables import read_table, stream_table
from faregauge.storage import unique_folder_path
from faregauge.streaming.landing import aggregate_feed_health
from faregauge.streaming.sinks import append_available_now
from faregauge.streaming.state import window_state_settings


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values in each column of the ride history."""
    return quality.cell_quality(read_table(spark, data_dir, "ride_history"))


def history_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid training records in each CSV export to identify depots that send bad files."""
    return quality.export_quality(read_table(spark, data_dir, "history_lines"))


def repeated_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and distinguish redeliveries from amendments."""
    return quality.find_duplicate_trips(read_rides(spark, data_dir))


def repeated_trip_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double-counting redelivered and amended trips affects each five-minute average fare."""
    return quality.measure_duplicate_impact(read_rides(spark, data_dir))


def ride_drift_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distance and fare drift between historical and recent rides, by decile."""
    with cached(read_ride_history(spark, data_dir, *FARE_COLUMNS)) as history:
        return quality.population_drift(history, read_rides(spark, data_dir))


def ride_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that would be late under each candidate watermark delay for the trend stream."""
    return arrivals.lateness_profile(read_rides(spark, data_dir))


def late_ride_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides the one-minute watermark drops from each sliding window and the effect on its average."""
    return arrivals.estimate_watermark_drops(read_rides(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages in which no line arrived for over five minutes."""
    return arrivals.find_arrival_gaps(read_table(spark, data_dir, "ride_feed"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor feed health per five-minute window, counting valid lines and invalid lines by error type."""
    windows = aggregate_feed_health(stream_table(spark, data_dir, "ride_feed"))
    return append_available_now(
        windows,
        output or unique_folder_path(spark, "feed-health"),
        window_state_settings(spark),
    )


def approx_feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct trip and driver counts, per hour and overall."""
    return arrivals.feed_volume(
        decode_lines(read_table(spark, data_dir, "ride_feed"), "trip_id", "driver_id")
    )
