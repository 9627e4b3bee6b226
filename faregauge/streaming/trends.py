"""Windowed aggregations over a stream of typed rides.

A window closes once the watermark (latest event time minus `delay`) reaches its end. It is then emitted once and its
state is evicted. Lateness is evaluated per window: a late ride still counts in any of its windows that remain open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregauge.functions import errors
from faregauge.functions.cells import finite
from faregauge.models.fare import with_fare_scores
from faregauge.models.linear import LinearModel
from faregauge.models.trend import score_windows
from faregauge.operators.frames import with_pushdown_barrier
from faregauge.operators.windows import SLIDING, TUMBLING, Windowing, window_bounds
from faregauge.sources.tables import table_path
from faregauge.sources.window_table import WindowTable
from faregauge.streaming.sinks import Sink
from faregauge.streaming.state import window_state_settings

TREND_SCORES_SCHEMA = "window_start timestamp_ltz, window_end timestamp_ltz, avg_fare double, predicted_next_avg_fare double"
RUNNING_FARES_SCHEMA = "window_start timestamp_ltz, window_end timestamp_ltz, n_rides bigint, avg_fare double"


def score_closed_windows(
    rides: DataFrame, model: LinearModel, window_config: Windowing = SLIDING
) -> DataFrame:
    """Return the average fare and the trend model's prediction for each closed window."""
    windows = window_config.closing(_select_fares(rides)).agg(
        F.avg("fare_amount").alias("avg_fare")
    )
    return score_windows(
        windows.select(*window_config.closed_bounds(), "avg_fare"), model
    )


def detect_surge_alerts(
    rides: DataFrame,
    model: LinearModel,
    factor: float = 1.25,
    window_config: Windowing = TUMBLING,
) -> DataFrame:
    """Return closed windows whose average fare exceeds `factor` times the prediction, with no minimum `n_fares`."""
    windows = window_config.closing(_select_fares(rides)).agg(
        F.count("fare_amount").alias("n_fares"), F.avg("fare_amount").alias("avg_fare")
    )
    scored = score_windows(
        windows.select(*window_config.closed_bounds(), "n_fares", "avg_fare"),
        model,
        "expected_fare",
    )
    return scored.filter(F.col("avg_fare") > factor * F.col("expected_fare"))


def aggregate_median_fares(
    rides: DataFrame, window_config: Windowing = SLIDING, sketch_size: int = 1024
) -> DataFrame:
    """Compute each closed window's median fare: exact up to `sketch_size` fares, then within about 0.3% rank error.

    Each ride is added only to its pane's KLL sketch, and only the sketches are replicated to overlapping windows.
    Lateness is therefore evaluated per pane: a ride counts in all of its windows or in none.
    """
    panes = window_config.closing(_select_fares(rides), by_pane=True).agg(
        F.count("fare_amount").alias("n_fares"),
        F.kll_sketch_agg_double("fare_amount", sketch_size).alias("fares"),
    )
    windows = panes.groupBy(window_config.window("window")).agg(
        F.sum("n_fares").alias("n_fares"),
        F.kll_merge_agg_double("fares", sketch_size).alias("fares"),
    )
    median = F.when(
        F.col("n_fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(0.5))
    )
    return windows.select(
        *window_config.closed_bounds(), "n_fares", median.alias("median_fare")
    )


def aggregate_window_errors(
    rides: DataFrame, model: LinearModel, window_config: Windowing = TUMBLING
) -> DataFrame:
    """Compute the fare model's error metrics and the total and scored ride counts for each closed window."""
    windows = window_config.closing(with_fare_scores(rides, model)).agg(
        F.count("*").alias("n_rides"),
        F.count("residual").alias("n_scored"),
        errors.bias(),
        errors.rmse(),
        F.max("deviation").alias("max_deviation"),
    )
    return windows.select(*window_config.closed_bounds(), "*").drop("window")


def running_fares_table(spark: SparkSession, output_dir: str) -> WindowTable:
    """Return the table that `start_running_fares` writes under the sink directory `output_dir`."""
    return WindowTable(
        spark, table_path(output_dir, "running_fares"), RUNNING_FARES_SCHEMA
    )


def start_running_fares(
    rides: DataFrame, sink: Sink, window_config: Windowing = SLIDING
) -> StreamingQuery:
    """Upsert each window's running average fare as rides arrive. There is no watermark, so late rides always count."""
    updates = (
        _select_fares(rides)
        .groupBy(window_config.window())
        .agg(F.count("*").alias("n_rides"), F.avg("fare_amount").alias("avg_fare"))
        .select(*window_bounds(), "n_rides", "avg_fare")
    )
    table = running_fares_table(rides.sparkSession, sink.folder)
    state_settings = window_state_settings(rides.sparkSession)
    return sink.for_each_batch(
        updates, lambda batch_df, _: table.upsert(batch_df), "update", state_settings
    )


def _select_fares(rides: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        rides.select("event_time", finite(F.col("fare_amount")).alias("fare_amount"))
    )
