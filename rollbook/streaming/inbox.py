"""Monitor the inbox for stale feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.dates import days_before
from rollbook.sources.layouts import INBOX
from rollbook.sources.storage import new_temp_path
from rollbook.streaming.runner import Arrivals, RunningStream
from rollbook.streaming.sinks import UpsertSink

FEED_KEY = ("district", "feed")
OVERDUE_AFTER_DAYS = 7


def start_feed_watch(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> RunningStream:
    """Upsert volume metrics and the latest file per district and feed into the `feeds` table under `output`."""
    latest_file = F.max(F.struct("modified_at", "file_id"))
    feed_stats = (
        arrivals.read(spark, INBOX)
        .withColumn("size", F.length("file_bytes"))
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
            F.sum("size").alias("total_bytes"),
            latest_file["file_id"].alias("newest_file_id"),
            latest_file["modified_at"].alias("newest_at"),
        )
    )
    sink = UpsertSink(f"{output}/feeds", feed_stats.schema, FEED_KEY)
    return RunningStream(
        arrivals.start(feed_stats, output, sink.apply), lambda: sink.read(spark)
    )


def flag_overdue(
    feed_stats: DataFrame, as_of: datetime, days: int = OVERDUE_AFTER_DAYS
) -> DataFrame:
    """Add the `overdue` flag. It is computed at read time because a stale feed sends no files to update its row."""
    return feed_stats.withColumn(
        "overdue", F.col("newest_at") < days_before(as_of, days)
    )


def stream_feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the entire inbox and return each feed's latest file and overdue status."""
    feed_stats = start_feed_watch(
        spark, Arrivals.of_table(data_dir, INBOX), new_temp_path(spark, "feeds")
    ).finish()
    return flag_overdue(feed_stats, as_of)
