"""Ingestion metrics for the ride feed: volume, late data and arrival gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    micros,
    shift_time,
    format_utc,
)
from faregauge.functions.rides import has_trip_id
from faregauge.operators.frames import checkpoint_eagerly, create_small_df
from faregauge.operators.joins import join_lookup
from faregauge.operators.ordered import with_preceding_max_time
from faregauge.operators.windows import (
    SLIDING,
    WINDOW_LENGTH,
    Windowing,
    fare_total_aggs,
)

CANDIDATE_DELAYS = (0, 1, 5, 15, 60, 1440)
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def lateness_profile(
    rides: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late rides for each candidate watermark delay.

    A ride is late if it lags the maximum event time of previously received rides by more than the delay.
    """
    timestamps = rides.filter(F.col("event_time").isNotNull()).select(
        "received_at", "event_time", "record_id"
    )
    # Break ties in `received_at` by ascending event time so rides received together cannot make each other late.
    arrivals = with_preceding_max_time(
        timestamps, timestamps.columns, "event_time", "newest"
    )
    lag = F.unix_micros("newest") - F.unix_micros("event_time")
    late_counts = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count_if(lag > micros(minutes * MINUTE)).alias("n_late"),
        )
        for minutes in delay_minutes
    )
    return (
        arrivals.agg(F.count("*").alias("n_rides"), F.array(*late_counts).alias("late"))
        .select("n_rides", F.inline("late"))
        .select(
            "delay_minutes",
            "n_rides",
            "n_late",
            F.try_divide("n_late", "n_rides").alias("late_share"),
        )
    )


def estimate_watermark_drops(
    rides: DataFrame, window_config: Windowing = SLIDING, trigger: timedelta = MINUTE
) -> DataFrame:
    """Return the windows where the watermark would drop late rides, assuming one micro-batch per `trigger` interval.

    Rides in the same micro-batch and pane are kept or dropped together, so they are pre-aggregated. The number of
    groups in later steps depends on the time range rather than the ride volume.
    """
    pane_totals = checkpoint_eagerly(
        rides.filter(F.col("event_time").isNotNull())
        .groupBy(
            floor_time("received_at", trigger).alias("batch"),
            window_config.pane().alias("pane"),
        )
        .agg(*fare_total_aggs(), F.max("event_time").alias("newest"))
    )
    batches = pane_totals.groupBy("batch").agg(
        F.max("newest").alias("newest"), F.count("*").alias("n_panes")
    )
    watermarks = with_preceding_max_time(
        batches, ["batch"], "newest", "newest_before"
    ).select(
        "batch",
        "n_panes",
        shift_time("newest_before", -window_config.delay).alias("cutoff"),
    )

    is_dropped = F.col("lost")
    retained_sum, n_retained = (
        F.sum(F.when(~is_dropped, F.col(name))) for name in ("fare_sum", "n_fares")
    )
    return (
        join_lookup(pane_totals, watermarks, ["batch"], "n_panes")
        .withColumn("window", window_config.window("pane"))
        .withColumn(
            "lost", F.coalesce(F.col("window.end") <= F.col("cutoff"), F.lit(False))
        )
        .groupBy(F.col("window.start").alias("window_start"))
        .agg(
            F.sum("n_rides").alias("n_rides"),
            F.sum(F.when(is_dropped, F.col("n_rides"))).alias("n_lost"),
            F.try_divide(F.sum("fare_sum"), F.sum("n_fares")).alias("avg_fare_all"),
            F.try_divide(retained_sum, n_retained).alias("avg_fare_kept"),
        )
        .filter(F.col("n_lost") > 0)
    )


def find_arrival_gaps(
    lines: DataFrame,
    gap_threshold: timedelta = WINDOW_LENGTH,
    backlog: timedelta = MINUTE,
) -> DataFrame:
    """Find arrival gaps longer than `gap_threshold` and count the lines received in the `backlog` period after each."""
    if backlog > gap_threshold:
        raise ValueError(
            "the backlog period must not be longer than the shortest silence"
        )
    # A reportable gap cannot fit inside one `backlog` period, so only each period's first and last arrival are needed.
    arrivals = lines.select(
        "received_at", floor_time("received_at", backlog).alias("period")
    )
    periods = checkpoint_eagerly(
        arrivals.groupBy("period").agg(
            F.min("received_at").alias("silent_until"),
            F.max("received_at").alias("last"),
            F.count("*").alias("n_lines"),
        )
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    gaps = with_preceding_max_time(periods, ["period"], "last", "silent_from").filter(
        gap_micros > micros(gap_threshold)
    )

    overlapping = F.explode(F.array("period", shift_time("period", backlog))).alias(
        "period"
    )
    backlogs = gaps.select("silent_from", "silent_until", overlapping).join(
        periods.select("period", "n_lines"), "period"
    )
    return (
        join_lookup(arrivals, backlogs, ["period"], "n_lines")
        .filter(F.col("received_at") >= F.col("silent_until"))
        .filter(F.col("received_at") < shift_time("silent_until", backlog))
        .groupBy(
            "silent_from", "silent_until", (gap_micros / 1e6).alias("silent_seconds")
        )
        .agg(F.count("*").alias("n_lines_after"))
    )


def feed_volume(decoded: DataFrame) -> DataFrame:
    """Count the decoded lines and estimate their distinct trips and drivers, per UTC hour of arrival and overall.

    A single scan builds hourly HyperLogLog sketches, which are merged to produce the 'all' row.
    """
    hourly_sketches = decoded.groupBy(
        floor_time("received_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg(F.when(has_trip_id(), F.col("trip_id")), SKETCH_BITS).alias(
            "trips"
        ),
        F.hll_sketch_agg("driver_id", SKETCH_BITS).alias("drivers"),
    )
    labels = F.array(F.substring_index(format_utc("hour"), ":", 1), F.lit("all"))
    default_total = create_small_df(
        decoded.sparkSession, [("all", 0)], "period_label string, n_lines bigint"
    )
    return (
        hourly_sketches.withColumn("period_label", F.explode(labels))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("approx_drivers"),
        )
    )
