"""Globally ordered scans that run in parallel over range buckets to avoid a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from faregauge.operators.frames import rows_to_literal, get_shuffle_partitions

RANGE_BUCKET = "_slice"
SAMPLES_PER_BUCKET = 50


def with_range_bucket(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add `RANGE_BUCKET`, which numbers contiguous ranges of `order_cols` of roughly equal size, without a shuffle.

    The bounds are sampled and embedded in the plan as literals, so they are the same on every evaluation. Rows that
    tie on all of `order_cols` share a bucket, so the last sort column should be unique.
    """
    sort_exprs = [
        (
            F.unix_micros(name).alias(name)
            if df.schema[name].dataType == TimestampType()
            else F.col(name)
        )
        for name in order_cols
    ]
    keys_df = df.select(*sort_exprs)
    bounds = _sample_bucket_bounds(keys_df, get_shuffle_partitions(df.sparkSession))
    bounds_array = rows_to_literal(
        bounds, ", ".join(f"{name} {dtype}" for name, dtype in keys_df.dtypes)
    )
    return df.withColumn(
        RANGE_BUCKET,
        search_sorted_right(bounds_array, len(bounds), F.struct(*sort_exprs)),
    )


def search_sorted_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of the given `length`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(max(length, 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _sample_bucket_bounds(keys_df: DataFrame, n_buckets: int) -> list[tuple]:
    """Sample the sort keys and return the lower bound of every bucket except the first."""
    fraction = min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(keys_df.count(), 1))
    sample = sorted(
        map(tuple, keys_df.sample(fraction, seed=0).collect()), key=_nulls_first_key
    )
    return list(
        dict.fromkeys(
            sample[len(sample) * bucket // n_buckets]
            for bucket in range(1, n_buckets)
            if sample
        )
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Repartition by bucket ID for a window over `RANGE_BUCKET`. Hash partitioning so few IDs would cause skew."""
    return bucketed_df.repartitionById(
        get_shuffle_partitions(bucketed_df.sparkSession), RANGE_BUCKET
    )


def with_preceding_max(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the maximum `value`, a struct of integers, over the preceding rows in `order_cols` order.

    The result is null if there is no preceding value. Each bucket is scanned independently, seeded with the maximum of
    all earlier buckets. Only one value per bucket is collected, and the rows are shuffled once.
    """
    bucketed_df = with_range_bucket(df, order_cols)
    bucket_max_df = bucketed_df.groupBy(RANGE_BUCKET).agg(
        F.max(value).alias(output_col)
    )
    max_by_bucket = dict(bucket_max_df.dropna().collect())
    prefix_maxima, running_max = [], None
    for bucket in range(get_shuffle_partitions(df.sparkSession)):
        prefix_maxima.append([running_max and running_max.asDict()])
        running_max = max(
            filter(None, (running_max, max_by_bucket.get(bucket))),
            key=_nulls_first_key,
            default=None,
        )

    prior_buckets_max = rows_to_literal(
        prefix_maxima, f"value {dict(bucket_max_df.dtypes)[output_col]}"
    )[F.col(RANGE_BUCKET)]["value"]
    preceding_window = (
        Window.partitionBy(RANGE_BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_bucket_max = F.max(value).over(preceding_window)
    return (
        repartition_by_bucket(bucketed_df)
        .withColumn(output_col, F.greatest(prior_buckets_max, in_bucket_max))
        .drop(RANGE_BUCKET)
    )


def with_preceding_max_time(
    df: DataFrame, order_cols: Sequence[str], time_col: Column | str, output_col: str
) -> DataFrame:
    """Add `output_col` with the latest `time_col` over the preceding rows in `order_cols` order, or null if none."""
    result = with_preceding_max(
        df, order_cols, F.struct(F.unix_micros(time_col).alias("micros")), output_col
    )
    return result.withColumn(
        output_col, F.timestamp_micros(F.col(output_col)["micros"])
    )
