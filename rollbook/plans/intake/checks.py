"""File-level validation that runs before any job reads the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_distinct_from, first_match
from rollbook.operators.joins import join_group_aggregates, lookup
from rollbook.operators.ordered import with_lag_columns
from rollbook.operators.shaping import union_all
from rollbook.sources.inbox import (
    decode_files,
    get_file_columns,
    is_first_page,
    missing_headers,
)
from rollbook.sources.layouts import FEED_MEMBERS, INBOX
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import read_table

CSV_FEEDS = tuple(feed for feed, members in FEED_MEMBERS.items() if not members)


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its `verdict`, the `reason` if it failed, and record and missing-header counts.

    The verdict is the first match among `unknown_feed`, `damaged`, `missing_columns`, `no_records` and `ok`.
    Counts for an archive are summed over its members.
    """
    is_known_feed = F.col("feed").isin(*FEED_MEMBERS)
    pages = decode_files(files.filter(is_known_feed))
    file_columns = get_file_columns(pages)
    short_records = F.filter(
        "records", lambda fields: F.size(fields) < F.size("header")
    )
    missing_columns = F.when(is_first_page(), missing_headers())
    file_stats = pages.groupBy(*file_columns, "damage").agg(
        F.sum(F.size("records")).alias("record_count"),
        F.sum(F.size(short_records)).alias("short_records"),
        F.sort_array(F.flatten(F.collect_list(missing_columns))).alias("absent"),
    )
    rules = [
        (
            ~is_known_feed,
            "unknown_feed",
            F.concat(F.lit("no layout is known for the feed "), "feed"),
        ),
        (F.col("damage").isNotNull(), "damaged", F.col("damage")),
        (
            F.size("absent") > 0,
            "missing_columns",
            F.concat(F.lit("lacks "), F.array_join("absent", ", ")),
        ),
        (F.col("record_count") == 0, "no_records", "there is only a header"),
    ]
    is_readable = is_known_feed & F.col("damage").isNull()
    return union_all(
        [file_stats, files.filter(~is_known_feed).select(*file_columns)]
    ).select(
        *file_columns,
        first_match(
            [(condition, verdict) for condition, verdict, _ in rules], default="ok"
        ).alias("verdict"),
        first_match([(condition, reason) for condition, _, reason in rules]).alias(
            "reason"
        ),
        F.when(is_readable, F.col("record_count")).alias("record_count"),
        F.when(is_readable, F.col("short_records")).alias("short_records"),
        F.when(is_readable, F.size("absent")).alias("missing_headers"),
    )


def validate_deliveries(files: DataFrame, output: str) -> DataFrame:
    """Write all results to `verdicts` under `output`, and invalid files with their bytes and reason to `quarantine`."""
    verdicts = publish(validate_files(files), f"{output}/verdicts")
    rejected = verdicts.filter(F.col("verdict") != "ok").select(
        "file_id", "verdict", "reason"
    )
    publish(lookup(files, rejected, ["file_id"], "inner"), f"{output}/quarantine")
    return verdicts


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every file in the inbox."""
    verdicts = validate_deliveries(
        read_table(spark, data_dir, INBOX), new_temp_path(spark, "validation")
    )
    return verdicts.select(
        "file_id",
        "district",
        "feed",
        "verdict",
        "record_count",
        "short_records",
        "missing_headers",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the headers added, removed or moved since the district's previous readable file for the same feed."""
    pages = decode_files(files.filter(F.col("feed").isin(*CSV_FEEDS)))
    headers = materialize(
        pages.filter(is_first_page()).select(
            "district", "feed", "modified_at", "file_id", "header"
        )
    )
    with_previous = with_lag_columns(
        headers, ["district", "feed"], ["modified_at", "file_id"], ["file_id", "header"]
    )
    changed = with_previous.filter(F.col("header") != F.col("previous_header"))
    header_names = changed.withColumn(
        "header_name", F.explode(F.array_union("previous_header", "header"))
    )
    old_position, new_position = (
        F.nullif(F.array_position(header, F.col("header_name")), F.lit(0)).cast("int")
        for header in ("previous_header", "header")
    )
    return header_names.filter(is_distinct_from(old_position, new_position)).select(
        "file_id",
        "header_name",
        "previous_file_id",
        first_match(
            [(old_position.isNull(), "added"), (new_position.isNull(), "removed")],
            default="moved",
        ).alias("change_kind"),
        old_position.alias("old_position"),
        new_position.alias("new_position"),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every header change between a district's consecutive CSV files."""
    return detect_header_drift(read_table(spark, data_dir, INBOX))


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return duplicates of an earlier file from the same district and feed, with the original's id and the delay.

    Files are compared by their SHA-256 digests, so their bytes are read once and never shuffled.
    """
    non_empty = files.filter(F.length("file_bytes") > 0)
    hashed = materialize(
        non_empty.withColumn("digest", F.unhex(F.sha2("file_bytes", 256))).drop(
            "file_bytes"
        )
    )
    aggregates = {"original": (F.min, F.struct("modified_at", "file_id"))}
    with_original = join_group_aggregates(
        hashed, ["district", "feed", "digest"], aggregates, salt_by="file_id"
    )
    return with_original.filter(F.col("file_id") != F.col("original.file_id")).select(
        "file_id",
        "district",
        "feed",
        "file_name",
        F.col("original.file_id").alias("original_file_id"),
        (F.col("modified_at") - F.col("original.modified_at"))
        .cast("bigint")
        .alias("seconds_later"),
    )


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file in the inbox that is a byte-for-byte duplicate of an earlier delivery."""
    return find_resent_files(read_table(spark, data_dir, INBOX))
