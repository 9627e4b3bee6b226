"""Persistent table holding the latest record for each trip."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregauge import storage
from faregauge.functions.cells import finite
from faregauge.functions.rides import has_trip_id
from faregauge.operators.joins import fits_broadcast

FEED_ORIGIN = "ride_feed"
TRIP_RECORD_SCHEMA = (
    "trip_id string, driver_id bigint, distance_km double, fare_amount double, event_time timestamp_ltz, "
    "received_at timestamp_ltz, origin string, sequence_no bigint"
)


def to_trip_records(rides: DataFrame, origin: str, sequence_col: str) -> DataFrame:
    """Convert typed rides that have a trip ID to `TRIP_RECORD_SCHEMA`. `sequence_col` breaks ties on `received_at`."""
    return rides.filter(has_trip_id()).select(
        "trip_id",
        F.col("driver_id").cast("long"),
        finite(F.col("distance_km")).alias("distance_km"),
        finite(F.col("fare_amount")).alias("fare_amount"),
        "event_time",
        "received_at",
        F.lit(origin).alias("origin"),
        F.col(sequence_col).alias("sequence_no"),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently received record per trip. Ties prefer feed records, then the highest sequence number.

    Spark shuffles only each task's latest record per trip, regardless of the number of duplicates.
    """
    latest_first = (
        F.desc("received_at"),
        F.col("origin") != FEED_ORIGIN,
        F.desc("sequence_no"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("trip_id").orderBy(*latest_first)
    )
    return (
        records.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def upsert_records(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `trips`, which must have one row per trip.

    If the changed keys are small enough to broadcast, only the affected trips are shuffled.
    """
    join_key = F.xxhash64("trip_id")
    changed_keys = changes.select(join_key.alias("changed_key"))
    if not fits_broadcast(changed_keys, changes.count()):
        return get_latest_records(trips.unionByName(changes))
    unmatched, matched = (
        trips.join(F.broadcast(changed_keys), join_key == F.col("changed_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(get_latest_records(matched.unionByName(changes)))


class TripTable:
    """Single-writer, merge-on-read table: a Parquet snapshot plus one change directory per subsequent batch.

    Trip IDs are random, so even a small batch affects every file in the snapshot. Writing only the changes keeps the
    cost of an upsert proportional to the batch size. Changes are merged into a new snapshot by `compact`, which runs
    at least every `compact_every` batches. Each snapshot is named after the first batch ID it does not include.
    """

    def __init__(
        self, spark: SparkSession, location: str, compact_every: int = 100
    ) -> None:
        self._spark = spark
        self._snapshots = f"{location}/snapshots"
        self._changes = f"{location}/changes"
        self._compact_every = compact_every

    def create(self, records: DataFrame) -> None:
        """Create the initial snapshot from `records` if the table does not exist yet."""
        if not self._complete(self._snapshots):
            self._store(get_latest_records(records), f"{self._snapshots}/0")

    def upsert(self, records: DataFrame, batch_id: int) -> None:
        """Insert new trips and update existing ones when the incoming record is newer.

        Batch IDs must be increasing. Replaying an already applied batch is a no-op.
        """
        snapshot_id, change_ids = self._current()
        if batch_id >= snapshot_id and batch_id not in change_ids:
            self._store(get_latest_records(records), f"{self._changes}/{batch_id}")
            if len(change_ids) + 1 >= self._compact_every:
                self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot. Directories with lower IDs are no longer read and may be expired."""
        snapshot_id, change_ids = self._current()
        if change_ids:
            self._store(
                self._merged(snapshot_id, change_ids),
                f"{self._snapshots}/{max(change_ids) + 1}",
            )

    def read(self) -> DataFrame:
        """Return the latest row for each trip. Immediately after `compact`, this is a plain scan."""
        return self._merged(*self._current()).drop("sequence_no")

    def _current(self) -> tuple[int, list[int]]:
        snapshot_ids = self._complete(self._snapshots)
        if not snapshot_ids:
            raise FileNotFoundError(
                f"no trip table has been created at {self._snapshots}"
            )
        return max(snapshot_ids), self._complete(self._changes, max(snapshot_ids))

    def _merged(self, snapshot_id: int, change_ids: list[int]) -> DataFrame:
        reader = self._spark.read.schema(TRIP_RECORD_SCHEMA)
        trips = reader.parquet(f"{self._snapshots}/{snapshot_id}")
        if not change_ids:
            return trips
        return upsert_records(
            trips,
            reader.parquet(
                *(f"{self._changes}/{change_id}" for change_id in change_ids)
            ),
        )

    def _complete(self, folder: str, min_id: int = 0) -> list[int]:
        ids = [
            int(name)
            for name in storage.list_child_names(self._spark, folder)
            if name.isdigit()
        ]
        return [
            n
            for n in ids
            if n >= min_id and storage.exists(self._spark, f"{folder}/{n}/_COMPLETE")
        ]

    def _store(self, records: DataFrame, target: str) -> None:
        """Write `records`, then a commit marker. Partial output from a failed run is never read and is overwritten."""
        records.write.parquet(target, mode="overwrite")
        storage.touch(self._spark, f"{target}/_COMPLETE")
