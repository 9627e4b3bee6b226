"""Shared job inputs loaded from the tables in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from faregauge.models.linear import LinearModel
from faregauge.models.registry import get_current_model
from faregauge.sources.history import parse_history, write_history_csv
from faregauge.sources.tables import read_table
from faregauge.storage import scratch_folder


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but unvalidated rides ingested from the stream."""
    return read_table(spark, data_dir, "rides")


def read_ride_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the historical training rides and parse the requested columns into typed values."""
    return parse_history(read_table(spark, data_dir, "ride_history"), *columns)


def load_current_fare_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the latest registered fare model."""
    return get_current_model(read_table(spark, data_dir, "fare_models"))


def load_current_trend_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the latest registered trend model."""
    return get_current_model(read_table(spark, data_dir, "trend_models"))


@contextmanager
def history_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the ride history as CSV input for the end-to-end jobs."""
    with scratch_folder(spark) as temp_dir:
        write_history_csv(
            read_table(spark, data_dir, "ride_history"), f"{temp_dir}/history"
        )
        yield f"{temp_dir}/history"
