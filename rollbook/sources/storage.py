"""Helpers for the shared working directory and atomic writes.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage the cluster can access.
"""

import posixpath
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import JobError, OutputExistsError

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Per-process subdirectory of the shared directory.
_RUN_DIR = f"rollbook-{uuid4().hex}"
_INTERMEDIATES_DIR = "intermediates"

# Validates a staged table and raises an error to prevent it from being published.
DataFrameValidator = Callable[[DataFrame], None]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="rollbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{_RUN_DIR}/{prefix}-{uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving partitioning and row order within partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Write `df` to the shared directory and read it back, so later steps get column pruning and size statistics."""
    path = new_temp_path(df.sparkSession, f"{_INTERMEDIATES_DIR}/table")
    df.write.partitionBy(*folders).parquet(path)
    return _read_back(df, path)


def cleanup_intermediates(spark: SparkSession) -> None:
    """Delete the tables written by `materialize` in this process. Call only after all results have been saved."""
    fs, intermediates_path = _resolve_path(
        spark, f"{get_shared_dir(spark)}/{_RUN_DIR}/{_INTERMEDIATES_DIR}"
    )
    fs.delete(intermediates_path, True)


def publish(
    df: DataFrame,
    path: str,
    *validators: DataFrameValidator,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Publish `df` as a new Parquet table if the staged files pass all `validators`, and return the table."""
    with staged(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*folders).parquet(staging_path)
        for validator in validators:
            validator(_read_back(df, staging_path))
    return _read_back(df, path)


def publish_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path`, building and publishing it first unless a previous attempt already did."""
    return (
        spark.read.parquet(literal_path(path))
        if exists(spark, path)
        else publish(build(), path)
    )


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and rename it to `path` if the block succeeds.

    Existing output is never overwritten. On failure, partial output stays in `_staging` next to `path`, where it
    is available for debugging but hidden from readers of the parent directory.
    """
    fail_if_exists(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, "_staging", f"{name}-{uuid4().hex}")
    yield staging_path
    rename_dir(spark, staging_path, path)


def rename_dir(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    fail_if_exists(spark, target)
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Raise `OutputExistsError` if `path` exists."""
    if exists(spark, path):
        raise OutputExistsError(f"{path} already exists")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan, formatted as in `_metadata`. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).select(
        F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("uri")
    )


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return the decoded path and the modification time in milliseconds of the file at `uri`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
    fs, hadoop_path = _resolve_path(spark, path)
    return path, fs.getFileStatus(hadoop_path).getModificationTime()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file. Intended for small files."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
