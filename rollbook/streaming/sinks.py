"""Idempotent Parquet sinks that write each micro-batch exactly once.

Each batch is written to a directory named after its batch ID and committed with a rename. A batch replayed after
a restart is skipped because its directory already exists.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import lookup
from rollbook.operators.reduce import keep_last
from rollbook.operators.shaping import union_all
from rollbook.sources.storage import list_dir, exists, literal_path, publish


def _read(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    files: Column | None = None,
) -> DataFrame:
    """Read the Parquet files under `paths`, pruning those whose metadata doesn't match the `files` predicate."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    df = spark.read.schema(schema).parquet(
        *map(literal_path, paths), recursiveFileLookup=True
    )
    return df if files is None else df.filter(files)


def _drain(df: DataFrame) -> None:
    """Force evaluation of a skipped batch, since a stateful query commits its state only when its rows are consumed."""
    df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class AppendSink:
    """An append-only table partitioned by `batch`."""

    path: str
    schema: StructType

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch unless it has already been written."""
        if exists(df.sparkSession, self._folder(batch)):
            _drain(df)
        else:
            publish(df, self._folder(batch))

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if `batch` is given."""
        path = self.path if batch is None else self._folder(batch)
        return _read(spark, self.schema, [path] if exists(spark, path) else [])

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


@dataclass(frozen=True)
class UpsertSink:
    """A merge-on-read table with one row per key.

    Each batch writes only its changes, regardless of table size, and reads merge them with the latest snapshot.
    After `snapshot_after` change batches, the next batch compacts the table into a new snapshot. Directories
    older than the latest snapshot are no longer read and can be expired.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_after: int = 30
    # Number of hash buckets on the first key column, so a batch can read only the buckets it affects.
    buckets: int = 0

    def has(self, spark: SparkSession, batch: int) -> bool:
        """Return whether the batch has already been applied."""
        return any(
            self._number(folder) >= batch for folder in self._current_folders(spark)
        )

    def apply(
        self, upserts: DataFrame, batch: int, deletes: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in `deletes` and then upsert the rows in `upserts`."""
        spark = upserts.sparkSession
        if self.has(spark, batch):
            _drain(upserts)
            return
        folders = self._current_folders(spark)
        upserts = upserts.select(*self.schema.names)
        if not folders:
            self._publish(upserts, f"snapshot_{batch}")
            return
        changes = upserts.withColumn("_live", F.lit(True))
        if deletes is not None:
            changes = union_all(
                [changes, deletes.select(*self.keys, F.lit(False).alias("_live"))]
            )
        changes = changes.withColumn("_batch", F.lit(batch).cast("bigint"))
        if len(folders) > self.snapshot_after:
            self._publish(
                self._merged(spark, folders, None, changes), f"snapshot_{batch}"
            )
        else:
            self._publish(changes, f"changes_{batch}")

    def read(
        self, spark: SparkSession, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the last applied batch, optionally pruned to the buckets of the `touched_by` rows."""
        folders = self._current_folders(spark)
        file_filter = None
        if folders and self.buckets and touched_by is not None:
            bucket_ids = [
                str(bucket)
                for bucket, in touched_by.select(self._bucket()).distinct().collect()
            ]
            file_filter = F.regexp_extract(
                "_metadata.file_path", "/bucket=([0-9]+)/[^/]+$", 1
            ).isin(bucket_ids)
        return (
            self._merged(spark, folders, file_filter)
            if len(folders) > 1
            else _read(spark, self.schema, folders, file_filter)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))

    def _publish(self, df: DataFrame, name: str) -> None:
        if self.buckets:
            df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        publish(df, f"{self.path}/{name}", folders=["bucket"] if self.buckets else [])

    def _merged(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        files: Column | None,
        *unsaved: DataFrame,
    ) -> DataFrame:
        change_schema = (
            StructType(list(self.schema)).add("_live", "boolean").add("_batch", "long")
        )
        changes = union_all([_read(spark, change_schema, folders[1:], files), *unsaved])
        latest_changes = keep_last(changes, self.keys, F.struct("_batch", "_live"))
        snapshot = _read(spark, self.schema, folders[:1], files)
        unchanged = lookup(
            snapshot, changes.select(*self.keys), self.keys, "anti", nulls_match=True
        )
        return unchanged.unionByName(
            latest_changes.filter("_live").drop("_live", "_batch")
        )

    def _current_folders(self, spark: SparkSession) -> list[str]:
        """Return the latest snapshot directory followed by the later change directories, in batch order."""
        committed = [
            name
            for name in list_dir(spark, self.path)
            if name.startswith(("snapshot_", "changes_"))
        ]
        names = sorted(committed, key=self._number)
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.startswith("snapshot_")),
            default=0,
        )
        return [f"{self.path}/{name}" for name in names[snapshot_index:]]

    @staticmethod
    def _number(folder: str) -> int:
        return int(folder.rpartition("_")[2])
