"""Shared backup, audit and publish helpers for corrections.

A correction never modifies its input. It writes to its own output directory:

    backup/   the original version of the rows to be updated or deleted
    audit/    row counts, if the correction records any
    table/    the next version of the table

The table is published last. Its written files are validated before being renamed into place, so publishing is
atomic. An output directory that already contains a backup is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import ReconciliationError
from rollbook.sources.storage import DataFrameValidator, literal_path, publish


@dataclass(frozen=True)
class CorrectionResult:
    """The persisted outputs of a correction."""

    table: DataFrame
    backup: DataFrame
    audit: DataFrame | None = None


def write_backup(df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the backup."""
    return publish(df, f"{output_dir}/backup")


def write_audit(df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the audit."""
    return publish(df, f"{output_dir}/audit")


def read_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the audit of the correction in `output_dir`."""
    return spark.read.parquet(literal_path(f"{output_dir}/audit"))


def publish_table(
    df: DataFrame, output_dir: str, expected_count: int, *validators: DataFrameValidator
) -> DataFrame:
    """Publish and return the corrected table if the written files have `expected_count` rows and pass `validators`."""

    def validate_row_count(written_df: DataFrame) -> None:
        check_count("rows in the table", written_df.count(), expected_count)

    return publish(df, f"{output_dir}/table", *validators, validate_row_count)


def check_count(description: str, actual: int, expected: int) -> None:
    """Raise `ReconciliationError` if the actual count differs from the expected count."""
    if actual != expected:
        raise ReconciliationError(
            f"expected {expected} {description}, but found {actual}"
        )
