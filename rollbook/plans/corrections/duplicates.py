"""Deduplicate test results after reloads and student merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.corrections.rewrite import (
    CorrectionResult,
    write_backup,
    publish_table,
    write_audit,
)
from rollbook.plans.corrections.tickets import TEST_KEY
from rollbook.plans.identity.merges import resolve_merges
from rollbook.sources.layouts import RESULTS, CORRECTION_REQUESTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_table


def find_duplicate_groups(results: DataFrame) -> DataFrame:
    """Return one row per duplicated `TEST_KEY`, with its `kept_result_id` and `removed_rows` count.

    The most recently changed result is kept. Ties go to the last one loaded (the highest `result_id`).
    """
    return (
        drop_null_rows(results, *TEST_KEY)
        .groupBy(*TEST_KEY)
        .agg(
            F.max(F.struct("last_changed", "result_id"))["result_id"].alias(
                "kept_result_id"
            ),
            (F.count("*") - 1).alias("removed_rows"),
        )
        .filter(F.col("removed_rows") > 0)
    )


def _count_remaining_rows(results: DataFrame, duplicate_groups: DataFrame) -> int:
    return results.count() - (
        duplicate_groups.agg(F.sum("removed_rows")).first()[0] or 0
    )


def _with_removed_row_counts(correction: CorrectionResult) -> DataFrame:
    removed_counts = correction.audit.select(
        F.col("kept_result_id").alias("result_id"), "removed_rows"
    )
    return correction.table.join(removed_counts, "result_id", "left").fillna(
        {"removed_rows": 0}
    )


def remove_duplicates(results: DataFrame, output: str) -> CorrectionResult:
    """Deduplicate results by `TEST_KEY`.

    The audit is the output of `find_duplicate_groups`. The backup holds each removed row with its `kept_result_id`.
    """
    duplicate_groups = write_audit(find_duplicate_groups(results), output)
    group_members = lookup(
        results, duplicate_groups.drop("removed_rows"), TEST_KEY, "inner"
    )
    backup = write_backup(
        group_members.filter(F.col("result_id") != F.col("kept_result_id")), output
    )
    deduplicated = results.join(backup.select("result_id"), "result_id", "anti")
    return CorrectionResult(
        publish_table(
            deduplicated.select(*results.columns),
            output,
            _count_remaining_rows(results, duplicate_groups),
        ),
        backup,
        duplicate_groups,
    )


def duplicate_result_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored results, and return each remaining row with the number of duplicates removed."""
    correction = remove_duplicates(
        read_table(spark, data_dir, RESULTS), new_temp_path(spark, "duplicate-results")
    )
    return _with_removed_row_counts(correction).select(
        "result_id", *TEST_KEY, "scale_score", "removed_rows"
    )


def resolve_survivor_ids(tickets: DataFrame) -> DataFrame:
    """Return a materialized mapping of retired `student_id` to `survivor_id`. Ids in a ticket cycle aren't retired."""
    return materialize(
        drop_null_rows(resolve_merges(tickets), "survivor_id").select(
            "student_id", "survivor_id"
        )
    )


def merged_results(
    results: DataFrame, survivor_ids: DataFrame, output: str
) -> tuple[CorrectionResult, int]:
    """Write a merge's backup and audit, and return them with the unpublished table and its expected row count.

    The backup holds the original version of each reassigned or removed row, plus `survivor_id` and `removed`.
    """
    resolved_id = F.coalesce("survivor_id", "student_id")
    with_survivor_ids = lookup(results, survivor_ids, ["student_id"])
    reassigned = with_survivor_ids.withColumns(
        {"_original": F.col("student_id"), "student_id": resolved_id}
    )
    duplicate_groups = write_audit(find_duplicate_groups(reassigned), output)

    is_removed = is_true(F.col("result_id") != F.col("kept_result_id"))
    affected_rows = (
        lookup(reassigned, duplicate_groups, TEST_KEY)
        .withColumns({"student_id": F.col("_original"), "removed": is_removed})
        .filter(F.col("survivor_id").isNotNull() | is_removed)
    )
    backup = write_backup(
        affected_rows.select(*results.columns, "survivor_id", "removed"), output
    )
    deduplicated = (
        results.join(
            backup.select("result_id", "survivor_id", "removed"), "result_id", "left"
        )
        .filter(~is_true(F.col("removed")))
        .withColumn("student_id", resolved_id)
    )
    return CorrectionResult(
        deduplicated.select(*results.columns), backup, duplicate_groups
    ), _count_remaining_rows(results, duplicate_groups)


def merge_histories(
    results: DataFrame, tickets: DataFrame, output: str
) -> CorrectionResult:
    """Reassign results from retired ids to their survivor ids and deduplicate by `TEST_KEY`, in a single rewrite."""
    correction, expected_rows = merged_results(
        results, resolve_survivor_ids(tickets), output
    )
    return CorrectionResult(
        publish_table(correction.table, output, expected_rows),
        correction.backup,
        correction.audit,
    )


def merged_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results after merging duplicate students, each with its `original_student_id`."""
    results = read_table(spark, data_dir, RESULTS)
    tickets = read_table(spark, data_dir, CORRECTION_REQUESTS)
    correction = merge_histories(
        results, tickets, new_temp_path(spark, "merged-results")
    )
    original_ids = correction.backup.select(
        "result_id", F.col("student_id").alias("earlier_owner")
    )
    return (
        _with_removed_row_counts(correction)
        .join(original_ids, "result_id", "left")
        .withColumn("original_student_id", F.coalesce("earlier_owner", "student_id"))
        .select(
            "result_id",
            "student_id",
            "original_student_id",
            "assessment_date",
            "assessment_type",
            "scale_score",
            "removed_rows",
        )
    )
