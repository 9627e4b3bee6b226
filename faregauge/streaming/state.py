"""Spark settings for each kind of streaming state. They are pinned in the checkpoint when a query first starts."""

from pyspark.sql import SparkSession

from faregauge import storage
from faregauge.operators.frames import get_shuffle_partitions

STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
CHECKPOINT_WRITER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"

# Use RocksDB to keep per-trip state off the executor heap.
TRIP_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def window_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for per-window or per-day state: an eighth of the session's shuffle partitions, at least four.

    Rides are partially aggregated before the shuffle, so little data reaches the state store, but every partition
    still commits files on each batch.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(get_shuffle_partitions(spark) // 8, 4))
    }


def checkpoint_settings(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Use rename-based checkpoint commits on mounted storage. The default manager spawns several processes per file."""
    if spark.conf.get(CHECKPOINT_WRITER_SETTING, None) or not storage.is_mounted(
        spark, output_dir
    ):
        return {}
    return {
        CHECKPOINT_WRITER_SETTING: f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    }
