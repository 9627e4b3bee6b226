"""Parquet I/O: read named input tables from a data directory and overwrite output tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregauge import storage

BATCH_BYTES_SETTING = "spark.faregauge.batchBytes"
DEFAULT_BATCH_BYTES = 2**40
# Include daily subdirectories, and do not skip backfilled files with old modification times.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

SCHEMAS = {
    "history_lines": "line_id bigint, file_name string, line_text string",
    "ride_history": "trip_id string, driver_id string, distance_km string, fare_amount string, ride_timestamp string",
    "rides": (
        "record_id bigint, trip_id string, driver_id bigint, distance_km double, fare_amount double, "
        "event_time timestamp_ltz, received_at timestamp_ltz"
    ),
    "ride_feed": "line_id bigint, received_at timestamp_ltz, line_text string",
    "fare_models": "model_id bigint, saved_at timestamp_ltz, intercept double, distance_coef double",
    "trend_models": "model_id bigint, saved_at timestamp_ltz, intercept double, hour_coef double, minute_coef double",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`. The table may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table: all existing files in the first micro-batch, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table_in_batches(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in micro-batches of about `spark.faregauge.batchBytes` to limit reprocessing on failure.

    Files are not read in event-time order, so use this only when the result is independent of batch boundaries.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], maxBytesPerTrigger=batch_bytes
    )


def stream_parquet(
    spark: SparkSession, location: str, schema: str, **options: int | str
) -> DataFrame:
    """Stream a single Parquet file, or a directory of Parquet files recursively."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"there is no table at {location}")
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    parent, slash, name = glob_of(location.rstrip("/")).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS, **options)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def glob_of(location: str) -> str:
    """Return a glob matching `location`. Hadoop drops escapes within braces, so special characters become `?`."""
    return re.sub(r"[\\{}\[\]*,]", "?", location)


def read_or_empty(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with `schema` if the table does not exist yet."""
    if not storage.exists(spark, location):
        return spark.range(0).select(
            *(
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(schema)
            )
        )
    return spark.read.schema(schema).parquet(location)


def replace_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table `name` in `folder` with `df` and read it back. The rest of `folder` is unaffected.

    Partitioned output is rebalanced first, so large partitions are written by multiple tasks and small ones by one.
    """
    location = table_path(folder, name)
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        location
    )
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*df.columns)
