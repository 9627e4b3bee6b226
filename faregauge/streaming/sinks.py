"""Start streaming queries and write their output with exactly-once semantics across restarts."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from faregauge.functions.clock import interval
from faregauge.operators.frames import session_settings
from faregauge.streaming.state import checkpoint_settings

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_no"
ALL_ROWS = 2**31 - 1
LOG_EVERY_SECONDS = 30

Settings = Mapping[str, str] | None


@dataclass(frozen=True)
class Sink:
    """A streaming query's output directory, with its checkpoint in `_checkpoint`. Reusing it resumes the query.

    With `follow`, the query triggers at most once per `every` interval until stopped. Otherwise it processes the
    available input and terminates. Stateful queries take their `state_settings` from `faregauge.streaming.state`.
    """

    folder: str
    follow: bool = False
    every: timedelta = timedelta(0)

    def append(
        self,
        df: DataFrame,
        state_settings: Settings = None,
        partition_by: str | None = None,
    ) -> StreamingQuery:
        """Append each row to the output directory exactly once, as Parquet."""
        writer = df.writeStream.format("parquet").option("path", self.folder)
        return self._start(
            df.sparkSession,
            writer.partitionBy(partition_by) if partition_by else writer,
            state_settings,
        )

    def show(self, df: DataFrame, state_settings: Settings = None) -> StreamingQuery:
        """Print all rows untruncated. The console sink collects each batch to the driver, so it suits small streams."""
        writer = df.writeStream.format("console").options(
            truncate=False, numRows=ALL_ROWS
        )
        return self._start(df.sparkSession, writer, state_settings)

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        state_settings: Settings = None,
    ) -> StreamingQuery:
        """Call `process_batch` with each batch and its ID. It must be idempotent: a restart may retry the last batch."""
        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            state_settings,
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, state_settings: Settings
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": interval(self.every)}
            if self.follow
            else {"availableNow": True}
        )
        with session_settings(
            spark, {**checkpoint_settings(spark, self.folder), **(state_settings or {})}
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/_checkpoint")
                .start()
            )


def run(query: StreamingQuery) -> None:
    """Wait for the query to terminate, logging progress and propagating errors. Stop the query if interrupted."""
    terminated, last_logged_id = False, -1
    try:
        while not terminated:
            terminated = query.awaitTermination(LOG_EVERY_SECONDS)
            if log.isEnabledFor(logging.INFO):
                last_logged_id = _log_batches_after(query, last_logged_id)
    finally:
        query.stop()


def _log_batches_after(query: StreamingQuery, last_logged_id: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            n_late = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            log.info(
                "batch %d: %d rows read, %d window updates too late",
                progress.batchId,
                progress.numInputRows,
                n_late,
            )
            last_logged_id = progress.batchId
    return last_logged_id


def append_available_now(
    df: DataFrame, output_dir: str, state_settings: Settings = None
) -> DataFrame:
    """Append the stream's currently available rows to `output_dir` and return the full output table."""
    run(Sink(output_dir).append(df, state_settings))
    return read_output(df.sparkSession, output_dir, df.schema)


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition of the output table. A retry overwrites that partition."""
    df.write.parquet(f"{output_dir}/{BATCH_COLUMN}={batch_id}", mode="overwrite")


def write_carryover(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Save the rows to carry over to the next micro-batch, alongside the stream's output."""
    df.write.parquet(_carryover_path(output_dir, batch_id), mode="overwrite")


def union_carryover(batch_df: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """Union a micro-batch with the previous batch's carryover rows, flagging the current rows with `is_new`."""
    new_df = batch_df.withColumn("is_new", F.lit(True))
    if not batch_id:
        return new_df
    carryover_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
        _carryover_path(output_dir, batch_id - 1)
    )
    return new_df.unionByName(carryover_df.withColumn("is_new", F.lit(False)))


def _carryover_path(output_dir: str, batch_id: int) -> str:
    # Only the last batch is ever retried, so alternating between two directories is enough.
    return f"{output_dir}/_carried/{batch_id % 2}"


def read_output(
    spark: SparkSession, output_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the table written by `Sink.append` or `write_batch`, which may be empty."""
    return spark.read.schema(schema).parquet(output_dir).drop(BATCH_COLUMN)
