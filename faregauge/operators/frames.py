"""Helpers that control how Spark evaluates a query plan."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from faregauge.storage import get_shared_root


def rows_to_literal(rows: Iterable[Sequence], schema: str) -> Column:
    """Encode a few rows, such as model parameters, as an `array<struct>` literal. Doubles keep full precision."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return F.from_json(
        F.lit(json.dumps(records, default=date.isoformat)),
        ArrayType(struct_type),
        {"mode": "FAILFAST"},
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(rows_to_literal(rows, schema))
    )


def with_pushdown_barrier(frame: DataFrame) -> DataFrame:
    """Block predicate pushdown so that the columns of `frame` are computed before any downstream filter.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would parse each string
    once per filter and again for the result. Filters on a generator's output are not pushed down.
    """
    return frame.select(F.inline(F.array(F.struct(*frame.columns))))


def checkpoint_eagerly(frame: DataFrame) -> DataFrame:
    """Materialise `frame` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` in memory or on disk and unpersist it on exit. Lost partitions are recomputed from lineage.

    Adaptive partition coalescing is enabled for the cached plan, so scanning a small aggregate launches few tasks.
    """
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings. A streaming query started in the block keeps a copy of them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
