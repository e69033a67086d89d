"""Export raw extracts as CSV for the importer, as globally sorted CSV, and to a date-partitioned archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import format_date, parse_timestamp
from rollbook.operators.joins import lookup
from rollbook.operators.ordered import nulls_last, add_global_row_number
from rollbook.operators.reduce import keep_last
from rollbook.plans.consolidation.episodes import DELIVERY_KEY, delivery_order
from rollbook.sources.exports import (
    EXPORT_OPTIONS,
    folder_writer,
    read_export,
    write_export,
)
from rollbook.sources.layouts import EPISODES, HISTORY
from rollbook.sources.storage import (
    exists,
    literal_path,
    materialize,
    new_temp_path,
    staged,
)
from rollbook.sources.tables import read_table

ARCHIVE_PARTITION_COLUMNS = ("district", "run_date")

# Spark zero-pads part file numbers to five digits only. This limit keeps them the same width within a folder.
FILES_PER_FOLDER = 10_000


def history_csv_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the raw history as CSV partitioned by district, then read the export back and return it."""
    history = read_table(spark, data_dir, HISTORY)
    output_path = output_path or new_temp_path(spark, "history-export")
    write_export(history, output_path)
    fields = (
        "local_student_id",
        "lep_start_date",
        "years_in_us_schools",
        "parent_permission_codes",
        "remarks",
    )
    return read_export(spark, output_path, history.schema).select(
        "row_id", "district", *fields
    )


def export_by_entry_date(
    history: DataFrame,
    output_path: str,
    descending: bool = True,
    files_per_folder: int = FILES_PER_FOLDER,
) -> DataFrame:
    """Write all records as CSV, sorted by `entry_date` and numbered in `line_no`, and return them.

    Null dates sort last in either direction. Each range partition is written to one file, and the file paths
    sort in partition order regardless of the number of partitions.
    """
    dated = history.withColumn("entry_date", parse_timestamp(F.col("first_entry_dt")))
    numbered = add_global_row_number(
        dated, [nulls_last(F.col("entry_date"), descending), "row_id"], "line_no"
    )
    folder = F.format_string(
        "%010d", F.floor(F.spark_partition_id() / files_per_folder)
    )
    export_df = numbered.withColumn("ranges", folder).sortWithinPartitions(
        "ranges", "line_no"
    )
    with staged(history.sparkSession, output_path) as staging_path:
        export_df.write.partitionBy("ranges").options(**EXPORT_OPTIONS).csv(
            staging_path
        )
    return numbered


def history_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history by school entry date, descending, and return each record's line number."""
    numbered = export_by_entry_date(
        read_table(spark, data_dir, HISTORY), new_temp_path(spark, "sorted-history")
    )
    return numbered.select("row_id", "district", "entry_date", "line_no")


def archive_deliveries(episodes: DataFrame, archive_path: str) -> DataFrame:
    """Archive the latest delivery per district and day, and return the full archive.

    An existing partition is overwritten unless it holds a later delivery for that day. All other partitions
    are left unchanged, so deliveries can be archived in any order.
    """
    spark = episodes.sparkSession
    dated = episodes.withColumn(
        "run_date", format_date(F.col("modified_at"), separator="")
    )

    def read_archive() -> DataFrame:
        return (
            spark.read.schema(dated.schema)
            .parquet(literal_path(archive_path))
            .fillna({"district": ""})
        )

    deliveries = dated.select(*DELIVERY_KEY, "run_date")
    if exists(spark, archive_path):
        existing_rows = read_archive().join(
            materialize(deliveries.distinct()), list(ARCHIVE_PARTITION_COLUMNS), "semi"
        )
        deliveries = deliveries.unionByName(existing_rows.select(*deliveries.columns))
    latest_per_day = materialize(
        keep_last(
            deliveries.distinct(), ARCHIVE_PARTITION_COLUMNS, delivery_order()
        ).select(*DELIVERY_KEY)
    )
    folder_writer(
        lookup(dated, latest_per_day, DELIVERY_KEY, "semi"), ARCHIVE_PARTITION_COLUMNS
    ).parquet(archive_path)
    return read_archive()


def episode_dated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the episode deliveries, and return a summary of the archive per district and day."""
    archive = archive_deliveries(
        read_table(spark, data_dir, EPISODES), new_temp_path(spark, "episode-archive")
    )
    return archive.groupBy(*ARCHIVE_PARTITION_COLUMNS, "file_name").agg(
        F.count("*").alias("record_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
