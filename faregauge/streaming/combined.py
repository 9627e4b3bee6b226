"""Serve the fare model and the trend model from one stream.

Each ride must be buffered until its window closes. A stream-stream join would put every ride through the state store,
with a heavily skewed join key that nearly all live rides share. Instead, rides in closed windows are written directly
to the output, and only those in the few open windows are carried over to the next micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregauge.functions.clock import floor_time, micros
from faregauge.models.fare import with_fare_scores
from faregauge.models.linear import LinearModel
from faregauge.models.trend import score_windows
from faregauge.operators.frames import cached
from faregauge.operators.joins import join_lookup
from faregauge.operators.windows import TUMBLING, Windowing
from faregauge.streaming.sinks import (
    Sink,
    write_carryover,
    union_carryover,
    write_batch,
)

COMBINED_SCORES_SCHEMA = (
    "record_id bigint, window_start timestamp_ltz, predicted_fare double, deviation double, avg_fare double, "
    "predicted_next_avg_fare double"
)


def start_combined_scoring(
    rides: DataFrame,
    fare_model: LinearModel,
    trend_model: LinearModel,
    sink: Sink,
    windowing: Windowing = TUMBLING,
) -> StreamingQuery:
    """Append a `COMBINED_SCORES_SCHEMA` row for each ride that has a distance, once its window closes.

    A window closes when the maximum event time is at least `delay` past its end. Late rides that arrive in a
    subsequent micro-batch are dropped.
    """
    if windowing.slide != windowing.length:
        raise ValueError(
            "each ride needs a single window, so the slide must equal the length"
        )
    score_cols = ("record_id", "window_start", "predicted_fare", "deviation")
    scored = (
        with_fare_scores(rides.filter(F.col("event_time").isNotNull()), fare_model)
        .withColumn("window_start", floor_time("event_time", windowing.length))
        .select(*score_cols, "fare_amount", "event_time")
    )

    def is_closed(max_event_micros: int | None) -> Column:
        if max_event_micros is None:
            return F.lit(False)
        last_closed_start = max_event_micros - micros(
            windowing.delay + windowing.length
        )
        return F.col("window_start") <= F.timestamp_micros(F.lit(last_closed_start))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pending_rides = union_carryover(batch, sink.folder, batch_id)
        event_micros = F.unix_micros("event_time")
        # The latest ride's window is always open, so the carryover contains the previous maximum event time.
        window_stats = pending_rides.groupBy("window_start").agg(
            F.count("*").alias("n_rides"),
            F.avg("fare_amount").alias("avg_fare"),
            F.max(F.when(~F.col("is_new"), event_micros)).alias("newest_before"),
            F.max(event_micros).alias("newest"),
        )
        with cached(window_stats) as windows:
            progress = windows.agg(
                F.count("*"), F.max("newest_before"), F.max("newest")
            )
            n_windows, prev_max_time, max_time = progress.first()
            newly_closed = score_windows(
                windows.filter(is_closed(max_time) & ~is_closed(prev_max_time)),
                trend_model,
            )
            ride_scores = pending_rides.filter(
                F.col("predicted_fare").isNotNull()
            ).select(*score_cols)
            joined = join_lookup(
                ride_scores, newly_closed, ["window_start"], "n_rides", n_windows
            )
            write_batch(
                joined.select(*score_cols, "avg_fare", "predicted_next_avg_fare"),
                sink.folder,
                batch_id,
            )
        write_carryover(
            pending_rides.filter(~is_closed(max_time)).drop("is_new"),
            sink.folder,
            batch_id,
        )

    return sink.for_each_batch(scored, process_batch)
