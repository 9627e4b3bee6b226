"""Replay a stored table as a stream in arrival order, to backfill a streaming query's output and state.

Rows are grouped into numbered deliveries. Files that belong to a single delivery are streamed in place. Only files
that span multiple deliveries are copied.
"""

import functools
import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import nullcontext
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge import storage
from faregauge.functions.clock import utc_date
from faregauge.sources.tables import STREAM_OPTIONS, glob_of

DELIVERY_COLUMN = "delivery"
# Small row groups keep every delivery splittable across tasks, even if it was written by a single task.
ROW_GROUP_BYTES = 4 * 2**20
MANIFEST_FILE = "files.json"


def split_by_day() -> Column:
    """Assign one delivery number per UTC day of `received_at`."""
    return F.unix_date(utc_date("received_at"))


def split_after_first_day(df: DataFrame) -> Column:
    """Assign delivery 0 to the earliest UTC day of `received_at` and delivery 1 to all later days."""
    (first_day,) = df.agg(F.min(split_by_day())).first()
    return (split_by_day() > F.lit(first_day)).cast("int")


def split_into_parts(df: DataFrame, n_parts: int) -> Column:
    """Assign up to `n_parts` deliveries for an order-independent stream: by file, or by day if there are few files."""
    has_many_files = len(df.inputFiles()) >= 2 * n_parts
    return F.pmod(
        F.hash("_metadata.file_path") if has_many_files else split_by_day(),
        F.lit(n_parts),
    )


def replay_deliveries(
    df: DataFrame, delivery_expr: Column, keep_in: str | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield a (delivery number, stream of its rows) pair for each value of `delivery_expr`, in ascending order.

    `df` must be a projection of Parquet files. The caller starts its query on each stream with the same checkpoint
    and lets it catch up before requesting the next. If no deliveries are pending, a single empty stream is yielded.

    If `keep_in` is set, replay progress is persisted in that directory. A later replay resumes with the unfinished
    deliveries and all newly added files, regardless of their delivery. Otherwise progress is deleted at the end.
    """
    spark = df.sparkSession
    with (
        nullcontext(f"{keep_in}/deliveries")
        if keep_in
        else storage.scratch_folder(spark)
    ) as replay_dir:
        replay_dir = _normalize_uri(storage.qualify_path(spark, replay_dir))
        manifests = _ingest_new_files(df, delivery_expr, replay_dir)
        pending, last_delivery_no = defaultdict(dict), 0
        for ingest_dir, manifest in manifests.items():
            markers = storage.list_child_names(spark, ingest_dir)
            for delivery_no, locations in manifest["deliveries"].items():
                last_delivery_no = max(last_delivery_no, int(delivery_no))
                if f"finished={delivery_no}" not in markers:
                    pending[int(delivery_no)][ingest_dir] = locations

        # The number of sources cannot change for a given checkpoint, and each source reads from one file system.
        roots = sorted(
            {
                _filesystem_root(replay_dir),
                *(
                    _filesystem_root(file)
                    for manifest in manifests.values()
                    for file in manifest["files"]
                ),
            }
        )
        for delivery_no, locations_by_ingest in sorted(pending.items()) or [
            (last_delivery_no, {})
        ]:
            locations = [
                location for group in locations_by_ingest.values() for location in group
            ]
            yield delivery_no, functools.reduce(
                DataFrame.union,
                (_stream_locations(df, root, locations) for root in roots),
            )
            for ingest_dir in locations_by_ingest:
                storage.touch(spark, f"{ingest_dir}/finished={delivery_no}")


def _ingest_new_files(
    df: DataFrame, delivery_expr: Column, replay_dir: str
) -> dict[str, dict]:
    """Ingest new files and return all manifests (`files` and `deliveries` locations), keyed by ingestion directory.

    The manifest is written last, so files from an interrupted ingestion are ingested again on the next run.
    """
    spark = df.sparkSession
    ingest_dirs = [
        f"{replay_dir}/{name}" for name in storage.list_child_names(spark, replay_dir)
    ]
    committed_dirs = (
        ingest_dir
        for ingest_dir in ingest_dirs
        if storage.exists(spark, f"{ingest_dir}/{MANIFEST_FILE}")
    )
    manifests = {
        ingest_dir: json.loads(
            storage.read_text(spark, f"{ingest_dir}/{MANIFEST_FILE}")
        )
        for ingest_dir in committed_dirs
    }
    ingested_files = {
        file for manifest in manifests.values() for file in manifest["files"]
    }
    if new_files := sorted(set(map(_normalize_uri, df.inputFiles())) - ingested_files):
        ingest_dir = f"{replay_dir}/{len(ingest_dirs)}"
        manifests[ingest_dir] = {
            "files": new_files,
            "deliveries": _group_files_by_delivery(
                df, new_files, delivery_expr, f"{ingest_dir}/copied"
            ),
        }
        storage.write_text(
            spark, f"{ingest_dir}/{MANIFEST_FILE}", json.dumps(manifests[ingest_dir])
        )
    return manifests


def _group_files_by_delivery(
    df: DataFrame, files: list[str], delivery_expr: Column, staging_dir: str
) -> dict[int, list[str]]:
    """Map each delivery to its files and staged partition directories. Collects one row per file to the driver."""
    spark = df.sparkSession
    locations = defaultdict(list)
    mixed_files = []
    delivery_ranges = (
        _read(df, files)
        .groupBy("_metadata.file_path")
        .agg(F.min(delivery_expr), F.max(delivery_expr))
    )
    for file, min_delivery, max_delivery in delivery_ranges.collect():
        (
            locations[min_delivery] if min_delivery == max_delivery else mixed_files
        ).append(_normalize_uri(file))
    if mixed_files:
        writer = (
            _read(df, mixed_files)
            .withColumn(DELIVERY_COLUMN, delivery_expr)
            .write.partitionBy(DELIVERY_COLUMN)
        )
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(staging_dir)
        for delivery_no in _list_delivery_numbers(spark, staging_dir):
            locations[delivery_no].append(
                f"{staging_dir}/{DELIVERY_COLUMN}={delivery_no}"
            )
    return locations


def _list_delivery_numbers(spark: SparkSession, staging_dir: str) -> list[int]:
    names = storage.list_child_names(spark, staging_dir)
    return [
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{DELIVERY_COLUMN}=")
    ]


def _read(df: DataFrame, files: list[str]) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(*map(glob_of, files))


def _stream_locations(df: DataFrame, root: str, locations: list[str]) -> DataFrame:
    """Return a streaming DataFrame over the `locations` that are on the file system `root`."""
    paths = [
        glob_of(location.removeprefix(root))
        for location in locations
        if _filesystem_root(location) == root
    ]
    pattern = f"{root}{{{','.join(paths or ['_no_delivery'])}}}"
    return (
        df.sparkSession.readStream.schema(df.schema)
        .options(**STREAM_OPTIONS)
        .parquet(pattern)
    )


def _normalize_uri(uri: str) -> str:
    """Return a canonical URI, since Spark reports the same file in several formats."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def _filesystem_root(location: str) -> str:
    return "/".join(location.split("/")[:3]) + "/"
