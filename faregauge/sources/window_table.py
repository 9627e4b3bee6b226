"""Persistent time-window tables that are updated incrementally in place."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge import storage
from faregauge.functions.clock import floor_time, utc_date
from faregauge.operators.frames import cached, checkpoint_eagerly
from faregauge.operators.windows import WINDOW_LENGTH, average_fare, fare_total_aggs
from faregauge.sources.tables import read_or_empty

DAY_COLUMN = "window_date"


class WindowTable:
    """Single-writer Parquet table with one row per `window_start`, partitioned by UTC date.

    A merge reads and rewrites only the affected partitions. They are fully written to a staging directory first, so a
    failure while publishing them loses no data: the next merge completes the pending overwrite.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._spark = spark
        self._location = location
        self._schema = f"{schema}, {DAY_COLUMN} date"
        self._staged = f"{location}/_staged/days"
        self._pending_marker = f"{self._staged}/_PENDING"

    def read(self) -> DataFrame:
        """Return the stored windows."""
        return self._read(self._location).drop(DAY_COLUMN)

    def upsert(self, windows: DataFrame) -> None:
        """Insert new windows and replace existing ones."""
        with cached(windows):
            days = [
                day
                for (day,) in windows.select(utc_date("window_start"))
                .distinct()
                .collect()
            ]
            self.merge(windows, days, lambda existing, incoming: incoming)

    def merge(
        self,
        changes: DataFrame,
        days: Sequence[date],
        update: Callable[[Column, Column], Column],
    ) -> None:
        """Merge `changes` into the table on `window_start`. All changes must fall within the `days` partitions.

        For matched windows, `update` takes the existing and incoming rows as structs and returns the row to store.
        """
        self.finish_change()
        if not days:
            return
        current = (
            self._read(self._location)
            .filter(F.col(DAY_COLUMN).isin(*days))
            .drop(DAY_COLUMN)
        )

        def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
            day = utc_date("window_start").alias(DAY_COLUMN)
            return df.select(
                day, "window_start", F.struct(*current.columns).alias(name)
            )

        existing = F.first("stored", ignorenulls=True)
        incoming = F.first("new", ignorenulls=True)
        row = (
            F.when(existing.isNull(), incoming)
            .when(incoming.isNull(), existing)
            .otherwise(update(existing, incoming))
        )
        merged = (
            pack_as_struct(current, "stored")
            .unionByName(pack_as_struct(changes, "new"), allowMissingColumns=True)
            .repartition(DAY_COLUMN)
            .groupBy(DAY_COLUMN, "window_start")
            .agg(row.alias("row"))
        )
        self._write(merged.select("row.*", DAY_COLUMN), self._staged, "static")
        storage.touch(self._spark, self._pending_marker)
        self.finish_change()

    def finish_change(self) -> None:
        """Publish the staged partitions from the last merge if they are still pending."""
        if storage.exists(self._spark, self._pending_marker):
            self._write(self._read(self._staged), self._location, "dynamic")
            storage.rename(
                self._spark, self._pending_marker, f"{self._staged}/_PUBLISHED"
            )

    def _read(self, location: str) -> DataFrame:
        return read_or_empty(self._spark, location, self._schema)

    @staticmethod
    def _write(windows: DataFrame, location: str, overwrite_mode: str) -> None:
        writer = windows.write.partitionBy(DAY_COLUMN).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(location, mode="overwrite")


class FareWindowTable:
    """Five-minute average fares for retraining, built from one incremental load per UTC date of `received_at`.

    Each window stores partial aggregates per load, and a load replaces only its own. Loads are therefore idempotent
    and order-independent, and a partially loaded day can be reloaded in full.
    """

    TOTALS = {"n_rides": "bigint", "n_fares": "bigint", "fare_sum": "double"}

    def __init__(self, spark: SparkSession, location: str) -> None:
        totals_ddl = ", ".join(
            f"{name}: {dtype}" for name, dtype in self.TOTALS.items()
        )
        self._table = WindowTable(
            spark,
            location,
            f"window_start timestamp_ltz, loads map<date, struct<{totals_ddl}>>",
        )

    def read(self) -> DataFrame:
        """Return each window's `n_rides`, `avg_fare` and `last_load`, the latest load that contributed a ride."""
        total_exprs = {
            name: F.aggregate(
                F.map_values("loads")[name],
                F.lit(0).cast(dtype),
                lambda acc, x: acc + x,
            )
            for name, dtype in self.TOTALS.items()
        }
        last_load = F.array_max(F.map_keys("loads")).alias("last_load")
        windows = self._table.read().withColumns(total_exprs)
        return windows.select("window_start", "n_rides", average_fare(), last_load)

    def apply_loads(self, rides: DataFrame) -> None:
        """Merge `rides` into the table one load date at a time, oldest first. The rides are scanned only once.

        Totals that match the stored values are skipped, so a rerun rewrites only the partitions that have changed.
        """
        self._table.finish_change()
        stored_loads = self._table.read().select(
            "window_start", F.explode("loads").alias("load", "totals")
        )
        stored_totals = stored_loads.select("load", "window_start", "totals.*")
        window_start = floor_time("event_time", WINDOW_LENGTH).alias("window_start")
        changed_totals = checkpoint_eagerly(
            rides.filter(F.col("event_time").isNotNull())
            .groupBy(utc_date("received_at").alias("load"), window_start)
            .agg(*fare_total_aggs())
            .fillna({"fare_sum": 0.0})
            .join(stored_totals, stored_totals.columns, "anti")
            .select(
                "load",
                "window_start",
                F.create_map("load", F.struct(*self.TOTALS)).alias("loads"),
            )
        )
        partitions_by_load = changed_totals.groupBy("load").agg(
            F.collect_set(utc_date("window_start"))
        )
        for load_date, days in sorted(partitions_by_load.collect()):
            self._table.merge(
                changed_totals.filter(F.col("load") == load_date), days, self._with_load
            )

    @staticmethod
    def _with_load(existing: Column, incoming: Column) -> Column:
        other_loads = F.map_filter(
            existing["loads"],
            lambda day, _: ~F.map_contains_key(incoming["loads"], day),
        )
        return existing.withField("loads", F.map_concat(other_loads, incoming["loads"]))
