"""Streaming fare scoring for individual rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregauge.analytics.anomalies import (
    ALERT_THRESHOLD,
    SCORED_RIDE_COLUMNS,
    flag_deviations,
)
from faregauge.functions.rides import has_trip_id
from faregauge.models.fare import FARE_COLUMNS, score_fares
from faregauge.models.linear import LinearModel
from faregauge.sources.feed import decode_lines
from faregauge.streaming.sinks import Sink, write_batch
from faregauge.streaming.state import TRIP_STATE_SETTINGS

FARE_SCORES_SCHEMA = "trip_id string, driver_id int, distance_km double, fare_amount double, predicted_fare double, deviation double"
AUDITED_SCORES_SCHEMA = "line_id bigint, model_id bigint, trip_id string, predicted_fare double, deviation double"
TRIP_SCORES_SCHEMA = "record_id bigint, trip_id string, fare_amount double, predicted_fare double, deviation double"
SCORING_COLUMNS = ("trip_id", "driver_id", *FARE_COLUMNS)


def score_feed_lines(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the predicted fare and deviation for each feed line that has a distance. Stateless and shuffle-free."""
    return score_fares(decode_lines(lines, *SCORING_COLUMNS), model).select(
        *SCORING_COLUMNS, "predicted_fare", "deviation"
    )


def score_with_lineage(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Score feed lines, including the source `line_id` and the registered `model_id` for lineage."""
    model_id = F.lit(model.model_id).cast("long").alias("model_id")
    scored = score_fares(decode_lines(lines, "trip_id", *FARE_COLUMNS), model)
    return scored.select("line_id", model_id, "trip_id", "predicted_fare", "deviation")


def detect_fare_alerts(
    lines: DataFrame, model: LinearModel, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the feed lines whose fare deviates from the prediction by more than `threshold` USD."""
    flagged = flag_deviations(decode_lines(lines, *SCORING_COLUMNS), model, threshold)
    return flagged.select("line_id", "received_at", *SCORED_RIDE_COLUMNS, "direction")


def start_trip_scoring(
    rides: DataFrame, model: LinearModel, sink: Sink
) -> StreamingQuery:
    """Append a `TRIP_SCORES_SCHEMA` row for each trip's first valid record and each valid record without a trip ID.

    Deduplication uses an aggregation because, unlike `dropDuplicates`, it keeps the earliest record and combines
    duplicates before the shuffle. It emits every trip in a micro-batch, so trips seen in earlier batches are filtered
    out. Duplicates can arrive arbitrarily late, so state is never evicted.
    """
    score_cols = ("record_id", "fare_amount", "predicted_fare", "deviation")
    # In a streaming query, `current_timestamp()` is fixed per micro-batch, even across retries.
    scored = score_fares(rides, model).withColumn("batch_time", F.current_timestamp())
    first_records = (
        scored.filter(has_trip_id())
        .groupBy("trip_id")
        .agg(
            F.min(F.struct("received_at", *score_cols)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("trip_id", *(f"first.{name}" for name in score_cols))
    )
    deduplicated = first_records.unionByName(
        scored.filter(~has_trip_id()).select("trip_id", *score_cols)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink.folder, batch_id)

    return sink.for_each_batch(
        deduplicated, process_batch, "update", TRIP_STATE_SETTINGS
    )
