"""Exact order statistics per group, for groups of any size.

Spark's `percentile` processes an entire group in one task. This module uses a histogram to locate the bin that
contains each target rank, then refines only that bin. Every pass is a count with partial aggregation before the
shuffle, and two or three passes are typical.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.operators.frames import checkpoint_eagerly
from faregauge.operators.joins import join_lookup

BINS_PER_LOG_UNIT = 64
BINS_PER_SPLIT = 4096


def values_at_ranks(
    frame: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Column],
    max_sort_rows: int = 100_000,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with `n_values` and, for each name in `ranks`, the value at that rank.

    Ranks are zero-based expressions over `n_values`. Keys must be non-null and fixed-width, and values must be finite.
    `weight` is an optional frequency weight column. Bins with more than `max_sort_rows` rows are split further before
    their values are sorted.
    """
    value_col = F.col(value)
    low = F.col("_low")
    high = F.col("_high")
    log_bin = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
    )
    binned_df = frame.select(
        *keys,
        value,
        log_bin.alias("_bin"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )

    bin_metadata = {
        "n_values": F.sum("_size").over(Window.partitionBy(*keys)),
        "_rows_in_bin": F.col("_rows"),
        "_first_rank": F.lit(0),
    }
    histogram = (
        binned_df.groupBy(*keys, "_bin")
        .agg(*_range_aggs(value_col))
        .withColumns(bin_metadata)
    )
    target_bins = _filter_bins_by_rank(histogram, keys, ranks.values())

    is_oversized = (F.col("_rows") > max_sort_rows) & (low < high)
    sub_bin_key = F.when(
        is_oversized, F.floor((value_col - low) / (high - low) * BINS_PER_SPLIT)
    ).otherwise(value_col)
    while True:
        target_bins = checkpoint_eagerly(target_bins)
        n_bins, n_oversized = target_bins.agg(
            F.count("*"), F.count_if(is_oversized)
        ).first()
        sub_bins = (
            join_lookup(binned_df, target_bins, [*keys, "_bin"], "_rows_in_bin", n_bins)
            .filter(value_col.between(low, high))
            .groupBy(*keys, "_bin", *bin_metadata, sub_bin_key.alias("_part"))
            .agg(*_range_aggs(value_col))
        )
        target_bins = _filter_bins_by_rank(
            sub_bins.drop("_part"), [*keys, "_first_rank"], ranks.values()
        )
        if not n_oversized:
            rank_aggs = (
                F.max(F.when(_contains_rank(rank), low)).alias(name)
                for name, rank in ranks.items()
            )
            return target_bins.groupBy(*keys, "n_values").agg(*rank_aggs)


def exact_quantiles(
    frame: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    max_sort_rows: int = 100_000,
) -> DataFrame:
    """Return one row per group with `n_values` and the named quantiles, linearly interpolated between adjacent ranks."""
    ranks, quantile_cols = {}, []
    for name, quantile in quantiles.items():
        position = (F.col("n_values") - 1) * quantile
        ranks |= {f"{name}_below": F.floor(position), f"{name}_above": F.ceil(position)}
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        quantile_cols.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return values_at_ranks(frame, keys, value, ranks, max_sort_rows).select(
        *keys, "n_values", *quantile_cols
    )


def with_median_of_large_groups(
    frame: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    """Add the exact median of each row's group, for groups of any size."""
    medians = exact_quantiles(frame, keys, value, {name: 0.5})
    return join_lookup(frame, medians, keys, "n_values").drop("n_values")


def with_median_of_small_groups(
    frame: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    """Add the exact median of each row's group in a single shuffle. Each group must fit in one task."""
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_middle = (
        F.abs(
            2 * F.row_number().over(ordered_window) - 1 - F.count("*").over(full_window)
        )
        <= 1
    )
    marked_df = frame.withColumn("_middle", F.when(is_middle, F.col(value)))
    return marked_df.withColumn(name, F.avg("_middle").over(full_window)).drop(
        "_middle"
    )


def _range_aggs(value_col: Column) -> list[Column]:
    """Build the aggregate expressions for a bin: row count, total weight, minimum and maximum."""
    counts = [F.count("*").alias("_rows"), F.sum("_weight").alias("_size")]
    return [*counts, F.min(value_col).alias("_low"), F.max(value_col).alias("_high")]


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("_first_rank"), F.expr("_first_rank + _size - 1"))


def _filter_bins_by_rank(
    bins: DataFrame, parent_keys: list[str], ranks: Iterable[Column]
) -> DataFrame:
    """Compute each bin's `_first_rank` from its offset in the parent range, and keep bins containing any of `ranks`."""
    running_window = (
        Window.partitionBy(*parent_keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_bins = bins.withColumn(
        "_first_rank",
        F.col("_first_rank") + F.sum("_size").over(running_window) - F.col("_size"),
    )
    return ranked_bins.filter(
        F.array_contains(F.array(*map(_contains_rank, ranks)), True)
    )
