"""Anomaly detection for rides and drivers whose fares deviate from the fare model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions import errors
from faregauge.functions.clock import floor_time, utc_date
from faregauge.functions.rides import has_fare
from faregauge.models.fare import score_complete_rides, with_fare_scores
from faregauge.models.linear import LinearModel
from faregauge.operators.frames import checkpoint_eagerly
from faregauge.operators.joins import join_lookup
from faregauge.operators.quantiles import (
    with_median_of_large_groups,
    with_median_of_small_groups,
)
from faregauge.operators.windows import WINDOW_LENGTH
from faregauge.sources.trip_table import get_latest_records

SCORED_RIDE_COLUMNS = (
    "trip_id",
    "driver_id",
    "fare_amount",
    "predicted_fare",
    "deviation",
)
# The deviation, in USD, above which a fare is flagged for review.
ALERT_THRESHOLD = 20.0
# The median absolute deviation of a standard normal distribution.
NORMAL_MAD = 0.6745
MAX_PLAUSIBLE_AMOUNT = 1e6


def flag_deviations(
    rides: DataFrame, model: LinearModel, threshold: float
) -> DataFrame:
    """Return batch or streaming rides that deviate by more than `threshold` USD, with a `direction` column."""
    direction = F.when(F.col("residual") > 0, "over").otherwise("under")
    flagged = score_complete_rides(rides, model).filter(F.col("deviation") > threshold)
    return flagged.withColumns(
        {"threshold": F.lit(float(threshold)), "direction": direction}
    )


def find_amended_fares(
    existing: DataFrame,
    updates: DataFrame,
    model: LinearModel,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return trips whose latest record with a fare in `updates` changes the fare of their latest record in `existing`.

    Both inputs are trip records. `alert_change` is 'raised' or 'withdrawn' when the deviation is known to cross
    `threshold`. Each side is deduplicated by trip first, so the join is one-to-one and reuses that shuffle.
    """

    def score_latest(records: DataFrame, prefix: str) -> DataFrame:
        scored = with_fare_scores(get_latest_records(records), model)
        columns = ("received_at", "fare_amount", "deviation")
        return scored.select(
            "trip_id", *(F.col(name).alias(f"{prefix}_{name}") for name in columns)
        )

    was_flagged = F.coalesce(F.col("old_deviation") > threshold, F.lit(False))
    is_flagged = F.col("new_deviation") > threshold
    return (
        score_latest(existing, "old")
        .join(score_latest(updates.filter(has_fare()), "new").hint("merge"), "trip_id")
        .filter(
            "new_received_at >= old_received_at AND new_fare_amount IS DISTINCT FROM old_fare_amount"
        )
        .withColumn(
            "alert_change",
            F.when(is_flagged & ~was_flagged, "raised").when(
                was_flagged & ~is_flagged, "withdrawn"
            ),
        )
    )


def largest_deviations(
    rides: DataFrame, model: LinearModel, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` rides by deviation per UTC day. Each task applies the limit locally before the shuffle."""
    rank_window = Window.partitionBy("ride_date").orderBy(
        F.desc("deviation"), "record_id"
    )
    return (
        score_complete_rides(rides, model, "event_time")
        .withColumn("ride_date", utc_date("event_time"))
        .select(
            "ride_date",
            F.row_number().over(rank_window).alias("rank_no"),
            "record_id",
            *SCORED_RIDE_COLUMNS,
        )
        .filter(F.col("rank_no") <= top_n)
    )


def deviations_by_driver(
    rides: DataFrame, model: LinearModel, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute per-driver totals, mean errors and counts of fares more than `threshold` USD over or under prediction."""
    return (
        score_complete_rides(rides, model, "driver_id")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_rides"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("predicted_fare").alias("total_predicted"),
            F.avg("residual").alias("mean_residual"),
            F.avg("deviation").alias("mean_deviation"),
            F.count_if(F.col("residual") > threshold).alias("n_over"),
            F.count_if(F.col("residual") < -threshold).alias("n_under"),
        )
    )


def outliers_by_driver(
    rides: DataFrame,
    model: LinearModel,
    z_threshold: float = 3.5,
    min_rides: int = 10,
    fleet_rides: int = 50_000,
) -> DataFrame:
    """Return rides whose residual has an absolute modified z-score above `z_threshold`, using exact per-driver medians.

    Regular drivers' rides are shuffled once and sorted within partitions. Accounts with more than `fleet_rides` rides
    are treated as skewed keys: their medians are computed by counting, without moving all their rows to one partition.
    """
    residuals = score_complete_rides(rides, model, "driver_id").select(
        "record_id", "driver_id", "residual"
    )
    ride_counts = checkpoint_eagerly(
        residuals.groupBy("driver_id").count().filter(F.col("count") >= min_rides)
    )
    is_fleet = F.col("count") > fleet_rides
    n_drivers, n_fleets = ride_counts.agg(F.count("*"), F.count_if(is_fleet)).first()

    def with_median_and_mad(
        condition: Column, max_drivers: int, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        subset = join_lookup(
            residuals,
            ride_counts.filter(condition),
            ["driver_id"],
            "count",
            max_drivers,
        ).drop("count")
        medians = with_median(subset, ["driver_id"], "residual", "driver_median")
        abs_deviations = medians.withColumn(
            "from_median", F.abs(F.col("residual") - F.col("driver_median"))
        )
        return with_median(abs_deviations, ["driver_id"], "from_median", "driver_mad")

    with_stats = with_median_and_mad(
        ~is_fleet, n_drivers - n_fleets, with_median_of_small_groups
    )
    if n_fleets:
        with_stats = with_stats.unionByName(
            with_median_and_mad(is_fleet, n_fleets, with_median_of_large_groups)
        )
    z_score = F.try_divide(
        NORMAL_MAD * (F.col("residual") - F.col("driver_median")), "driver_mad"
    )
    scored = with_stats.select(
        *residuals.columns, "driver_median", "driver_mad", z_score.alias("robust_score")
    )
    return scored.filter(F.abs("robust_score") > z_threshold)


def score_against_peers(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Score each ride against its prediction scaled by the price level of the other rides in its window.

    Leave-one-out sums subtract each ride from its window totals, which avoids a self-join. Extreme amounts are summed
    separately to prevent catastrophic cancellation when one of them is subtracted.
    """
    fare = F.col("fare_amount")
    predicted = F.col("predicted_fare")
    scored = score_complete_rides(rides, model, "event_time").select(
        "record_id",
        floor_time("event_time", WINDOW_LENGTH).alias("window_start"),
        fare,
        predicted,
    )
    sum_aggs, peer_sums = [], {}
    for name in ("fare_amount", "predicted_fare"):
        extreme = F.when(F.abs(name) > MAX_PLAUSIBLE_AMOUNT, F.col(name)).otherwise(0.0)
        plausible = F.col(name) - extreme
        sum_aggs += [
            F.sum(extreme).alias(f"absurd_{name}"),
            F.sum(plausible).alias(f"ordinary_{name}"),
        ]
        peer_sums[name] = (F.col(f"absurd_{name}") - extreme) + (
            F.col(f"ordinary_{name}") - plausible
        )

    window_totals = scored.groupBy("window_start").agg(
        F.count("*").alias("n_rides"), *sum_aggs
    )
    expected = peer_sums["predicted_fare"]
    price_level = F.when(
        expected > errors.FLOAT_TOLERANCE, peer_sums["fare_amount"] / expected
    ).otherwise(1.0)
    return join_lookup(scored, window_totals, ["window_start"], "n_rides").select(
        "record_id",
        "window_start",
        predicted,
        (F.col("n_rides") - 1).alias("n_peers"),
        price_level.alias("price_level"),
        errors.zero_if_negligible(F.abs(fare - price_level * predicted)).alias(
            "adjusted_deviation"
        ),
    )


def daily_deviation_quantiles(
    rides: DataFrame, model: LinearModel, accuracy: int = 5000
) -> DataFrame:
    """Estimate the p50, p90 and p99 deviation per UTC day, with a relative rank error of at most 1 / `accuracy`."""
    daily_stats = (
        score_complete_rides(rides, model, "event_time")
        .groupBy(utc_date("event_time").alias("ride_date"))
        .agg(
            F.count("*").alias("n_rides"),
            F.percentile_approx("deviation", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
    )
    quantile_cols = (
        F.col("p")[index].alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return daily_stats.select("ride_date", "n_rides", *quantile_cols)
