"""File and directory utilities for the cluster's shared Hadoop-compatible file system."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

SHARED_ROOT_SETTING = "spark.checkpoint.dir"
# Name prefix for in-progress writes. A crash may leave these paths orphaned.
STAGING_PREFIX = "_staged-"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory for checkpoints and working files, which must be accessible to all executors."""
    root = (
        spark.conf.get(SHARED_ROOT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_ROOT_SETTING} to a folder that the whole cluster shares"
        )
    return _local_temp_root()


@functools.cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="faregauge-")


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/faregauge/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    folder = unique_folder_path(spark, "scratch")
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, path = _resolve(spark, folder)
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is on a local or mounted file system rather than HDFS or an object store."""
    file_system, _ = _resolve(spark, location)
    return file_system.getUri().getScheme() == "file"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _resolve(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"could not create {folder}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file unless it exists."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write `text` to a small file via a staging file and a rename, so a crash cannot corrupt the target."""
    file_system, path = _resolve_small_file(spark, location)
    _, staging_path = _resolve(
        spark, f"{location.rpartition('/')[0]}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    )
    with closing(file_system.create(staging_path)) as file:
        file.write(text.encode())
    _rename_over(spark, file_system, staging_path, path)


def _rename_over(spark: SparkSession, file_system, source, target) -> None:
    # A local rename overwrites the target atomically. Other file systems require FileContext to overwrite.
    if not file_system.rename(source, target):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(source, target, options)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_small_file(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_small_file(spark: SparkSession, location: str):
    """Resolve `location`, bypassing Hadoop's local checksum sidecar because two files cannot be replaced atomically."""
    file_system, path = _resolve(spark, location)
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        return file_system.getRawFileSystem(), path
    return file_system, path


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
