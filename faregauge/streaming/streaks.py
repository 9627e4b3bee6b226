"""Alert when a driver charges well above the predicted fare on several consecutive rides.

Keyed state would cause skew by sending all of a fleet account's rides to one task. Instead, each micro-batch is
range-partitioned into balanced buckets by (driver, arrival order), and only the few rides at bucket boundaries are
compared across buckets. State between batches is a table of each driver's trailing high-fare rides.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregauge.models.fare import score_complete_rides
from faregauge.models.linear import LinearModel
from faregauge.operators.frames import cached
from faregauge.operators.ordered import (
    RANGE_BUCKET,
    with_range_bucket,
    repartition_by_bucket,
)
from faregauge.streaming.sinks import (
    Sink,
    write_carryover,
    union_carryover,
    write_batch,
)

STREAK_ALERTS_SCHEMA = "record_id bigint, driver_id bigint, received_at timestamp_ltz, first_record_id bigint, excess_fare double"
ARRIVAL_ORDER = ("is_new", "received_at", "record_id")


def start_streak_alerts(
    rides: DataFrame,
    model: LinearModel,
    sink: Sink,
    factor: float = 1.25,
    streak_length: int = 3,
) -> StreamingQuery:
    """Append a `STREAK_ALERTS_SCHEMA` row when a driver's run of fares above `factor` * prediction reaches `streak_length`."""
    scored_rides = score_complete_rides(rides, model, "driver_id").select(
        "driver_id",
        "received_at",
        "record_id",
        F.when(
            F.col("fare_amount") > factor * F.col("predicted_fare"), F.col("residual")
        ).alias("excess"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            detect_streaks(
                union_carryover(batch_df, sink.folder, batch_id), streak_length
            )
        ) as streaks:
            alerts = streaks.filter(F.col("alert").isNotNull()).select(
                "record_id", "driver_id", "received_at", "alert.*"
            )
            write_batch(alerts, sink.folder, batch_id)
            write_carryover(
                streaks.filter("is_open").select(*batch_df.columns),
                sink.folder,
                batch_id,
            )

    return sink.for_each_batch(scored_rides, process_batch)


def detect_streaks(rides: DataFrame, streak_length: int) -> DataFrame:
    """Return new rides that complete a streak (`alert`) and each driver's trailing high-fare rides (`is_open`).

    A high-fare ride has a non-null `excess`. Whether it completes a streak depends only on the preceding
    `streak_length` rides.
    """
    bucket_window = Window.partitionBy(RANGE_BUCKET, "driver_id").orderBy(
        *ARRIVAL_ORDER
    )
    near_start, near_end = (
        offset_fn("record_id", streak_length).over(bucket_window).isNull()
        for offset_fn in (F.lag, F.lead)
    )
    candidates = (
        repartition_by_bucket(with_range_bucket(rides, ["driver_id", *ARRIVAL_ORDER]))
        .withColumns(
            {
                "alert": _streak_alert_expr(bucket_window, streak_length),
                "near_start": near_start,
                "at_edge": near_start | near_end,
            }
        )
        .filter(F.col("at_edge") | F.col("alert").isNotNull())
    )

    # Recompute alerts near the start of a bucket, where all preceding rides are boundary rows. Other alerts are final.
    boundary_window = Window.partitionBy(
        "driver_id", F.when(~F.col("at_edge"), F.col(RANGE_BUCKET))
    ).orderBy(*ARRIVAL_ORDER)
    alert = F.when(
        F.col("near_start"), _streak_alert_expr(boundary_window, streak_length)
    ).otherwise(F.col("alert"))
    is_open = (
        F.col("at_edge")
        & F.lead("record_id", streak_length).over(boundary_window).isNull()
        & F.every(F.col("excess").isNotNull()).over(
            boundary_window.rowsBetween(0, streak_length - 1)
        )
    )
    streaks = candidates.select(
        *rides.columns,
        F.when(F.col("is_new"), alert).alias("alert"),
        is_open.alias("is_open")
    )
    return streaks.filter(F.col("alert").isNotNull() | F.col("is_open"))


def _streak_alert_expr(window_spec: WindowSpec, streak_length: int) -> Column:
    """Return the streak's first record ID and total excess if this ride brings it to `streak_length`, else null."""
    total_excess = sum(
        F.lag("excess", offset).over(window_spec)
        for offset in reversed(range(streak_length))
    )
    streak = F.struct(
        F.lag("record_id", streak_length - 1)
        .over(window_spec)
        .alias("first_record_id"),
        total_excess.alias("excess_fare"),
    )
    return F.when(
        total_excess.isNotNull()
        & F.lag("excess", streak_length).over(window_spec).isNull(),
        streak,
    )
