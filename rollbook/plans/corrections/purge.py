"""Detect and purge accommodations that were assigned to inactive students by mistake."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import is_on_date
from rollbook.operators.changes import delete_matching
from rollbook.operators.joins import (
    broadcast_if_small,
    flag_matched,
    lookup,
    semi_join,
    salted_lookup,
)
from rollbook.operators.shaping import columns_except, drop_null_rows, split_on_null
from rollbook.plans.corrections.rewrite import (
    CorrectionResult,
    write_backup,
    publish_table,
    write_audit,
)
from rollbook.plans.corrections.tickets import filter_by_kind
from rollbook.sources.layouts import ACCOMMODATIONS, STUDENT_MASTER, CORRECTION_REQUESTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import TableSource, open_stored, read_table, table_path

EDIT = ("accommodation_code", "changed_on")

# A purge ticket deletes either all or none of the rows that share this key.
ASSIGNMENT = ("student_id", *EDIT)

# Salt columns that distinguish rows within an assignment without reading the long remarks.
_SALT_BY = ("last_changed", "last_changed_by", "assessment_type")

BULK_EDIT_STUDENTS = 25


@dataclass(frozen=True)
class Edit:
    """Criteria that select accommodations by code and last-changed date."""

    code: int
    day: date

    def covers(self) -> Column:
        """Return a predicate that is true for accommodations matching these criteria."""
        return (F.col("accommodation_code") == self.code) & is_on_date(
            F.col("last_changed"), self.day
        )


# Predefined purge criteria for an accommodation that editors assigned in bulk.
MISTAKEN_EDIT = Edit(code=1, day=date(2022, 2, 15))


def filter_inactive_students(master: DataFrame) -> DataFrame:
    """Return the inactive master rows. One such row makes a student inactive, even if another row is active."""
    return master.filter(F.col("student_active") == 0)


def with_change_date(accommodations: DataFrame) -> DataFrame:
    """Add `changed_on`, the calendar day of the last change."""
    return accommodations.withColumn("changed_on", F.col("last_changed").cast("date"))


def preview_purge(
    accommodations: DataFrame, master: DataFrame, edit: Edit
) -> DataFrame:
    """Return the rows the purge would delete, once per matching inactive master row and with that row's `district`."""
    inactive_students = filter_inactive_students(master).select(
        "student_id", "district"
    )
    matched = salted_lookup(
        accommodations.filter(edit.covers()),
        inactive_students,
        ["student_id"],
        "inner",
        _SALT_BY,
    )
    return matched.select(
        *inactive_students.columns, *columns_except(accommodations, "student_id")
    )


def purge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that purging `MISTAKEN_EDIT` would delete, for the districts to confirm."""
    accommodations = read_table(spark, data_dir, ACCOMMODATIONS)
    master = read_table(spark, data_dir, STUDENT_MASTER)
    return preview_purge(accommodations, master, MISTAKEN_EDIT)


def purge_accommodations(
    spark: SparkSession,
    accommodations: TableSource,
    master: TableSource,
    edit: Edit,
    output: str,
) -> CorrectionResult:
    """Delete inactive students' accommodations that match the code and change date in `edit`.

    The table is published only if its row count plus the backup's equals the input row count.
    """
    table = open_stored(spark, accommodations, ACCOMMODATIONS)
    inactive_ids = (
        filter_inactive_students(open_stored(spark, master, STUDENT_MASTER))
        .select("student_id")
        .distinct()
    )
    backup = write_backup(
        salted_lookup(
            table.filter(edit.covers()), inactive_ids, ["student_id"], "semi", _SALT_BY
        ),
        output,
    )
    remaining_rows = delete_matching(
        table, edit.covers(), backup, ["student_id"], _SALT_BY
    )
    return CorrectionResult(
        publish_table(remaining_rows, output, table.count() - backup.count()), backup
    )


def accommodation_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge `MISTAKEN_EDIT` from the stored accommodations, and return the resulting table."""
    input_paths = [
        table_path(data_dir, table) for table in (ACCOMMODATIONS, STUDENT_MASTER)
    ]
    return purge_accommodations(
        spark, *input_paths, MISTAKEN_EDIT, new_temp_path(spark, "purge")
    ).table


def _distinct_purge_criteria(tickets: DataFrame) -> DataFrame:
    """Return the distinct (code, date) pairs in purge tickets.

    Cardinality is bounded by the number of calendar days, so it stays low regardless of ticket volume.
    """
    return broadcast_if_small(
        materialize(filter_by_kind(tickets, "purge").select(*EDIT).distinct())
    )


def _match_purge_tickets(
    accommodations: DataFrame,
    master: DataFrame,
    tickets: DataFrame,
    criteria: DataFrame,
) -> DataFrame:
    """Return the rows matching `criteria`, each with the earliest `request_id` that deletes it, or null.

    A ticket specifies a code, a date, and the district in which the student must be inactive. Tickets are matched once
    per `ASSIGNMENT` key, so duplicate rows and students in several districts don't cause join fan-out.
    """
    purge_tickets = (
        filter_by_kind(tickets, "purge")
        .groupBy("district", *EDIT)
        .agg(F.min("request_id").alias("request_id"))
    )
    inactive_students = (
        filter_inactive_students(master).select("student_id", "district").distinct()
    )
    candidate_rows = materialize(
        lookup(with_change_date(accommodations), criteria, EDIT, "semi")
    )
    matched_assignments = (
        lookup(
            candidate_rows.select(*ASSIGNMENT).distinct(),
            inactive_students,
            ["student_id"],
            "inner",
        )
        .transform(lookup, purge_tickets, ["district", *EDIT], "inner")
        .groupBy(*ASSIGNMENT)
        .agg(F.min("request_id").alias("request_id"))
    )
    return salted_lookup(
        candidate_rows, matched_assignments, ASSIGNMENT, "left", _SALT_BY
    ).drop("changed_on")


def find_rows_to_purge(
    accommodations: DataFrame, master: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the accommodations that purge tickets would delete, each with the earliest matching `request_id`."""
    return drop_null_rows(
        _match_purge_tickets(
            accommodations, master, tickets, _distinct_purge_criteria(tickets)
        ),
        "request_id",
    )


def apply_purge_tickets(
    accommodations: DataFrame, master: DataFrame, tickets: DataFrame, output: str
) -> CorrectionResult:
    """Apply all purge tickets in a single rewrite. The audit has each ticket's `deleted_rows` and `student_count`.

    Rows whose code and change date match no ticket are copied without a shuffle.
    """
    criteria = _distinct_purge_criteria(tickets)
    rows_to_delete, retained_rows = split_on_null(
        materialize(_match_purge_tickets(accommodations, master, tickets, criteria)),
        "request_id",
    )
    backup = write_backup(rows_to_delete, output)
    deleted_counts = backup.groupBy("request_id").agg(
        F.count("*").alias("deleted_rows"),
        F.count_distinct("student_id").alias("student_count"),
    )
    purge_tickets = (
        filter_by_kind(tickets, "purge").select("request_id", "district").distinct()
    )
    audit = write_audit(
        purge_tickets.join(deleted_counts, "request_id", "left").fillna(0), output
    )

    unmatched_rows = lookup(
        with_change_date(accommodations), criteria, EDIT, "anti"
    ).drop("changed_on")
    remaining_rows = unmatched_rows.unionByName(retained_rows.drop("request_id"))
    return CorrectionResult(
        publish_table(remaining_rows, output, accommodations.count() - backup.count()),
        backup,
        audit,
    )


def batch_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all purge tickets, and return the deletion counts for each ticket."""
    inputs = [
        read_table(spark, data_dir, table)
        for table in (ACCOMMODATIONS, STUDENT_MASTER, CORRECTION_REQUESTS)
    ]
    return apply_purge_tickets(*inputs, new_temp_path(spark, "purges")).audit


def restore_purged(
    accommodations: DataFrame, backup_rows: DataFrame, output: str
) -> DataFrame:
    """Append the given rows from a purge backup to `accommodations`, and publish the result."""
    restored = accommodations.unionByName(backup_rows.select(*accommodations.columns))
    return publish_table(restored, output, accommodations.count() + backup_rows.count())


def purge_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all purge tickets, restore rows for students who also have an active master row, and return the table."""
    accommodations, master, tickets = (
        read_table(spark, data_dir, table)
        for table in (ACCOMMODATIONS, STUDENT_MASTER, CORRECTION_REQUESTS)
    )
    output_dir = new_temp_path(spark, "purge-rollback")
    correction = apply_purge_tickets(
        accommodations, master, tickets, f"{output_dir}/applied"
    )
    rows_to_restore = semi_join(
        correction.backup, master.filter(F.col("student_active") == 1), ["student_id"]
    )
    return restore_purged(correction.table, rows_to_restore, f"{output_dir}/restored")


def find_bulk_edits(
    accommodations: DataFrame, master: DataFrame, min_students: int = BULK_EDIT_STUDENTS
) -> DataFrame:
    """Return (editor, date, code) groups with at least `min_students` students, and how many of those are inactive."""
    edit_key = ("last_changed_by", "edit_day", "accommodation_code")
    per_student = (
        drop_null_rows(
            with_change_date(accommodations).withColumnRenamed(
                "changed_on", "edit_day"
            ),
            *edit_key,
        )
        .groupBy(*edit_key, "student_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("last_changed").alias("first"),
            F.max("last_changed").alias("last"),
        )
    )
    return (
        flag_matched(
            per_student, filter_inactive_students(master), ["student_id"], "inactive"
        )
        .groupBy(*edit_key)
        .agg(
            F.sum("rows").alias("record_count"),
            F.count("student_id").alias("student_count"),
            F.count_if("inactive").alias("inactive_students"),
            F.min("first").alias("first_edit"),
            F.max("last").alias("last_edit"),
        )
        .filter(F.col("student_count") >= min_students)
    )


def bulk_edit_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk edits that may need to be purged."""
    return find_bulk_edits(
        read_table(spark, data_dir, ACCOMMODATIONS),
        read_table(spark, data_dir, STUDENT_MASTER),
    )
