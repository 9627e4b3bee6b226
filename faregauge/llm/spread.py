"""Joins and ranking that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.operators.joins import fits_broadcast, salted_join
from faregauge.operators.ordered import (
    RANGE_BUCKET,
    with_range_bucket,
    repartition_by_bucket,
)

ROWS_PER_SALT = 500


def spread_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join `df` to a `lookup` with one row per key, salting each key by the lookup's row count `count_col`."""
    return salted_join(df, lookup, [key], count_col, ROWS_PER_SALT)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` rows of `df` fit the broadcast limit. Assumes fixed-width columns."""
    return F.broadcast(df) if fits_broadcast(df, n_rows) else df


def with_rank(
    df: DataFrame, group_col: str, order_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add `rank_col`, the zero-based row number within each group by `order_cols`. `group_col` must not be null.

    Large groups are split across range buckets and ranked in parallel. At most one group in a bucket continues from
    earlier buckets, so the broadcast table of rank offsets has at most one row per bucket.
    """
    bucketed = with_range_bucket(df, [group_col, *order_cols])
    preceding_buckets = (
        Window.partitionBy(group_col)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = bucketed.groupBy(group_col, RANGE_BUCKET).count()
    offsets = counts.select(
        group_col, RANGE_BUCKET, F.sum("count").over(preceding_buckets).alias(rank_col)
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(RANGE_BUCKET, group_col).orderBy(*order_cols)
        )
        - 1
    )
    joined = repartition_by_bucket(
        bucketed.join(F.broadcast(offsets.dropna()), [group_col, RANGE_BUCKET], "left")
    )
    return joined.select(
        *df.columns, (F.coalesce(rank_col, F.lit(0)) + rank_in_bucket).alias(rank_col)
    )
