"""Incrementally retrain the fare model from a stream, reading each ride only once.

The streaming state is one row of moments per UTC date of `received_at`. Moments merge exactly, so the model after each
micro-batch equals a batch fit on all rides seen so far.
"""

import math
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregauge.functions.clock import utc_date
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models.fare import FARE_COLUMNS, fit_line_from_moments, get_rate_per_km
from faregauge.models.linear import mean_squared_error
from faregauge.models.store import save_model
from faregauge.operators.frames import create_small_df
from faregauge.operators.moments import (
    Moments,
    collect_moments,
    moments_agg,
    merge_moments,
)
from faregauge.sources.tables import read_or_empty, table_path
from faregauge.streaming.sinks import Sink
from faregauge.streaming.state import window_state_settings

MODEL_UPDATES_SCHEMA = "delivery_date date, n_new bigint, n_total bigint, distance_coef double, intercept double, rmse_before double"


def start_model_refresh(
    rides: DataFrame, model_location: str, sink: Sink
) -> StreamingQuery:
    """Refit and save the fare model after each micro-batch, and refresh the table read by `read_model_updates`."""
    spark = rides.sparkSession
    daily_stats = (
        rides.filter(has_distance_and_fare())
        .groupBy(utc_date("received_at"))
        .agg(moments_agg(FARE_COLUMNS))
    )

    def publish_model(state: DataFrame, _: int) -> None:
        if moments_by_day := collect_moments(state):
            save_model(
                spark,
                fit_line_from_moments(merge_moments(moments_by_day.values())).model,
                model_location,
            )
            updates = create_small_df(
                spark, _daily_updates(moments_by_day), MODEL_UPDATES_SCHEMA
            )
            updates.write.parquet(table_path(sink.folder, "updates"), mode="overwrite")

    return sink.for_each_batch(
        daily_stats, publish_model, "complete", window_state_settings(spark)
    )


def read_model_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily updates in `folder`: the cumulative fit and the previous model's RMSE on that day's rides."""
    return read_or_empty(spark, table_path(folder, "updates"), MODEL_UPDATES_SCHEMA)


def _daily_updates(moments_by_day: Mapping[date, Moments]) -> Iterator[tuple]:
    cumulative_moments, model = None, None
    for day, day_moments in moments_by_day.items():
        rmse_before = (
            math.sqrt(mean_squared_error(model, day_moments, "fare_amount"))
            if model
            else None
        )
        cumulative_moments = (
            cumulative_moments + day_moments if cumulative_moments else day_moments
        )
        model = fit_line_from_moments(cumulative_moments).model
        yield day, day_moments.n, cumulative_moments.n, get_rate_per_km(
            model
        ), model.intercept, rmse_before
