"""Finding the hour from which prices changed for good. Medians throughout keep surges and wild fares from moving it."""

import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.clock import HOUR, floor_time
from faregauge.models.fare import score_complete_rides
from faregauge.models.linear import LinearModel
from faregauge.operators.frames import create_small_df
from faregauge.operators.quantiles import exact_quantiles

WEEK_SECONDS = 7 * 24 * 3600
COST_TOLERANCE = 1e-9
# Far beyond any real ratio of a fare to its prediction, and still safe to add up.
MAX_RATIO = 1e300


def hourly_price_index(
    history: DataFrame, recent: DataFrame, model: LinearModel
) -> DataFrame:
    """For each UTC hour of the recent rides, its price level over the history's usual one at that hour of the week.

    An hour's level is its median ratio of fare to positive prediction. Hours without a positive usual level are left
    out.
    """
    ratio = F.greatest(
        F.least(F.expr("fare_amount / predicted_fare"), F.lit(MAX_RATIO)),
        F.lit(-MAX_RATIO),
    )
    hour_start = floor_time("event_time", HOUR).alias("hour_start")

    def ratios(rides: DataFrame, is_recent: bool) -> DataFrame:
        priced = score_complete_rides(rides, model, "event_time").filter(
            F.col("predicted_fare") > 0
        )
        return priced.select(
            F.lit(is_recent).alias("is_recent"), hour_start, ratio.alias("ratio")
        )

    both = ratios(history, False).union(ratios(recent, True))
    levels = exact_quantiles(both, ["is_recent", "hour_start"], "ratio", {"level": 0.5})
    same_hour_of_week = Window.partitionBy(
        F.pmod(F.unix_seconds("hour_start"), F.lit(WEEK_SECONDS))
    )
    return (
        levels.withColumn(
            "usual",
            F.median(F.when(~F.col("is_recent"), F.col("level"))).over(
                same_hour_of_week
            ),
        )
        .filter(F.col("is_recent") & (F.col("usual") > 0))
        .selectExpr("hour_start", "n_values AS n_rides", "level / usual AS price_index")
    )


def find_change_point(index: DataFrame) -> DataFrame:
    """Try each hour of `hourly_price_index` as the first of new prices, and mark the earliest best one as `chosen`.

    `split_cost` sums the distances of all hours from the median of their side. One row per hour is collected.
    """
    hours = sorted(
        index.select(F.unix_seconds("hour_start"), "n_rides", "price_index").collect()
    )
    values = [hour.price_index for hour in hours]
    before = [(None, 0.0), *_running_medians(values)]
    after = [*_running_medians(reversed(values))][::-1]
    sides = zip(hours, before, after)
    splits = [
        (*hour, old, new, old_cost + new_cost)
        for hour, (old, old_cost), (new, new_cost) in sides
    ]
    least_cost = min((split[-1] for split in splits), default=0)
    best = next(
        (split for split in splits if split[-1] <= least_cost + COST_TOLERANCE), None
    )
    return create_small_df(
        index.sparkSession,
        [(*split, split is best) for split in splits],
        "hour_start bigint, n_rides bigint, price_index double, index_before double, index_after double, "
        "split_cost double, chosen boolean",
    ).withColumn("hour_start", F.timestamp_seconds("hour_start"))


def _running_medians(values: Iterable[float]) -> Iterator[tuple[float, float]]:
    """For each prefix, its median and the sum of the distances from it. The halves are kept in two heaps."""
    lower, upper, upper_minus_lower = [], [], 0.0
    for value in values:
        if len(lower) == len(upper):
            moved = heapq.heappushpop(upper, value)
            heapq.heappush(lower, -moved)
            upper_minus_lower += value - 2 * moved
            yield -lower[0], upper_minus_lower - lower[0]
        else:
            moved = -heapq.heappushpop(lower, -value)
            heapq.heappush(upper, moved)
            upper_minus_lower += 2 * moved - value
            yield (upper[0] - lower[0]) / 2, upper_minus_lower
