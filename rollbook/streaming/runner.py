"""Helpers for reading streaming file sources and running micro-batch queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.layouts import Layout, StoredTable
from rollbook.sources.storage import literal_path
from rollbook.sources.tables import clean_extract, table_path


@dataclass(frozen=True)
class Arrivals:
    """A streaming Parquet file source with its trigger and rate limit settings."""

    # A directory or glob pattern.
    path: str
    # Trigger interval, e.g. `10 minutes`. If unset, the stream processes all available files and then stops.
    interval: str | None = None
    # Micro-batch size limits. `files_per_batch` takes precedence if set.
    bytes_per_batch: int = 256 * 1024**3
    files_per_batch: int | None = None

    @classmethod
    def of_table(cls, data_dir: str, table: Layout | StoredTable) -> "Arrivals":
        """Create a source for a table in `data_dir`. Spark can stream a single file only if the path is a glob."""
        path = literal_path(table_path(data_dir, table))
        return cls(f"{path[:-1]}[{path[-1]}]")

    def read(self, spark: SparkSession, table: Layout | StoredTable) -> DataFrame:
        """Return a streaming DataFrame with the table's schema. For extracts, null tokens are replaced with nulls."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch}
            if self.files_per_batch
            else {"maxBytesPerTrigger": self.bytes_per_batch}
        )
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        df = (
            spark.readStream.schema(table.schema)
            .options(**rate_limit, maxFileAge="36500d")
            .parquet(self.path)
        )
        return clean_extract(df, table) if isinstance(table, Layout) else df

    def start(
        self,
        rows: DataFrame,
        output: str,
        apply_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls `apply_batch` with each micro-batch's new or updated rows and its batch ID.

        After a restart, the last batch may be replayed with the same ID.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{output}/checkpoint"
        )
        return writer.foreachBatch(apply_batch).trigger(**trigger).start()


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming job. `read` returns its output as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a batch, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
