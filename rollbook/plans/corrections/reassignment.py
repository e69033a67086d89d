"""Reassign test results that were recorded under the wrong student."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import timestamp_ntz_literal
from rollbook.operators.changes import update_where
from rollbook.operators.graph import resolve_chains
from rollbook.operators.joins import flag_matched, lookup, semi_join
from rollbook.operators.ordered import add_running_aggregates
from rollbook.operators.reduce import keep_first, invert_sort_order
from rollbook.operators.shaping import drop_null_rows, union_all, union_with_source
from rollbook.plans.corrections.rewrite import (
    CorrectionResult,
    write_backup,
    check_count,
    publish_table,
    read_audit,
    write_audit,
)
from rollbook.plans.corrections.tickets import (
    TEST_KEY,
    is_valid_reassignment,
    filter_by_kind,
    explode_reassignments,
)
from rollbook.sources.layouts import RESULTS, CORRECTION_REQUESTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import TableSource, open_stored, read_table, table_path


@dataclass(frozen=True)
class Reassignment:
    """A request to move one student's results for a given timestamp and set of test types to another student.

    If `assessed_at` is a date, it matches only midnight on that date.
    """

    from_student: int
    to_student: int
    assessed_at: date | datetime
    types: Sequence[int]
    editor: str

    def __post_init__(self) -> None:
        if self.from_student == self.to_student:
            raise ValueError("a reassignment needs two different students")

    def moving(self) -> Column:
        """Return a predicate matching the results to reassign."""
        return self._is_test_of(self.from_student)

    def arrived(self) -> Column:
        """Return a predicate matching the target student's results for the same timestamp and test types."""
        return self._is_test_of(self.to_student)

    def apply(self, results: DataFrame) -> DataFrame:
        """Reassign the matching results. No rows are removed, even if the target student already has the same test."""
        return update_where(
            results,
            self.moving(),
            {"student_id": self.to_student, "last_changed_by": self.editor},
        )

    def count_rows(self, results: DataFrame) -> DataFrame:
        """Return one row with the total row count and the matching row counts for the source and target students."""
        return results.agg(
            F.count("*").alias("table_rows"),
            F.count_if(self.moving()).alias("matching_rows"),
            F.count_if(self.arrived()).alias("target_rows"),
        )

    def _is_test_of(self, student_id: int) -> Column:
        return (
            (F.col("student_id") == student_id)
            & (F.col("assessment_date") == timestamp_ntz_literal(self.assessed_at))
            & F.col("assessment_type").isin(*self.types)
        )


# Predefined correction: three same-day tests recorded under the placeholder student for unmatched results.
MISFILED_TESTS = Reassignment(
    15812, 16096, date(2021, 5, 1), types=(77, 79, 84), editor="247847"
)


def reassign_results(
    spark: SparkSession, results: TableSource, move: Reassignment, output: str
) -> CorrectionResult:
    """Back up and reassign the matching results, recording the before and after row counts in the audit.

    The table is published only if its total row count is unchanged and the target student's row count has grown
    by exactly the number of backed-up rows.
    """
    results_df = open_stored(spark, results, RESULTS)
    backup_df = write_backup(results_df.filter(move.moving()), output)

    def audit_and_validate(written_df: DataFrame) -> None:
        counts_df = union_with_source(
            {
                "before": move.count_rows(results_df),
                "after": move.count_rows(written_df),
            },
            "stage",
        )
        target_counts = dict(
            write_audit(counts_df, output).select("stage", "target_rows").collect()
        )
        check_count(
            "such results of the new student",
            target_counts["after"],
            target_counts["before"] + backup_df.count(),
        )

    corrected_df = publish_table(
        move.apply(results_df), output, results_df.count(), audit_and_validate
    )
    return CorrectionResult(corrected_df, backup_df, read_audit(spark, output))


def result_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the `MISFILED_TESTS` reassignment and return the corrected results table."""
    results_path = table_path(data_dir, RESULTS)
    return reassign_results(
        spark, results_path, MISFILED_TESTS, new_temp_path(spark, "reassignment")
    ).table


def precheck_tickets(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count the rows each reassignment ticket would affect in isolation. Counts are null if it is not `usable`.

    `moving_rows` counts the rows to reassign, `target_rows` the target student's existing rows for the same date
    and test types, and `clashing_rows` the rows to reassign whose test type is among those existing rows.
    """
    ticket_keys_df = (
        filter_by_kind(tickets, "reassign")
        .withColumn("assessment_type", F.explode_outer("assessment_types"))
        .select(
            "request_id",
            is_valid_reassignment().alias("usable"),
            "assessment_date",
            "assessment_type",
            F.posexplode(F.array("from_student_id", "to_student_id")).alias(
                "side", "student_id"
            ),
        )
    )
    # Aggregate before joining to reduce skew from hot student ids. With few tickets, Spark pushes the semi join down.
    key_counts_df = semi_join(
        results.groupBy(*TEST_KEY).agg(F.count("*").alias("rows")),
        ticket_keys_df,
        TEST_KEY,
    )
    source_count, target_count = (
        F.coalesce(F.max(F.when(F.col("side") == side, F.col("rows"))), F.lit(0))
        for side in (0, 1)
    )
    type_counts_df = (
        lookup(ticket_keys_df, key_counts_df, TEST_KEY)
        .groupBy("request_id", "usable", "assessment_type")
        .agg(source_count.alias("moving"), target_count.alias("target"))
    )
    count_exprs = {
        "moving_rows": F.col("moving"),
        "target_rows": F.col("target"),
        "clashing_rows": F.when(F.col("target") > 0, F.col("moving")).otherwise(0),
        "rows_after": F.col("moving") + F.col("target"),
    }
    return type_counts_df.groupBy("request_id", "usable").agg(
        *[
            F.sum(F.when(F.col("usable"), expr)).alias(name)
            for name, expr in count_exprs.items()
        ]
    )


def reassignment_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run row counts for every reassignment ticket."""
    return precheck_tickets(
        read_table(spark, data_dir, RESULTS),
        read_table(spark, data_dir, CORRECTION_REQUESTS),
    )


def _apply_student_and_editor(
    results: DataFrame, backup_df: DataFrame, student_col: str, editor: str
) -> DataFrame:
    """Set the student and editor of each backed-up result from the backup columns named by `student_col` and `editor`.

    The join key is the unique result id. Spark knows the backup's size from its files, so it broadcasts a small
    backup and rewrites the table without a shuffle.
    """
    updates_df = backup_df.select(
        "result_id", F.struct(student_col, editor).alias("_owner")
    )
    update_struct = F.col("_owner")
    assignments = {
        "student_id": update_struct[student_col],
        "last_changed_by": update_struct[editor],
    }
    updated_df = update_where(
        results.join(updates_df, "result_id", "left"),
        update_struct.isNotNull(),
        assignments,
    )
    return updated_df.select(*results.columns)


def apply_tickets(
    results: DataFrame, tickets: DataFrame, output: str
) -> CorrectionResult:
    """Apply all reassignment tickets in one batch. Each result moves at most once, by its earliest matching ticket.

    The backup holds the original version of each reassigned row with its ticket. The audit records `moved_rows`
    per ticket, counted from the written table. The table is published only if their sum matches the backup's row count.
    """
    first_moves_df = keep_first(explode_reassignments(tickets), TEST_KEY, "request_id")
    backup_df = write_backup(lookup(results, first_moves_df, TEST_KEY, "inner"), output)

    def audit_and_validate(written_df: DataFrame) -> None:
        expected_df = backup_df.select(
            "request_id", "result_id", F.col("to_student_id").alias("student_id")
        )
        reassigned_df = written_df.join(expected_df, ["result_id", "student_id"])
        moved_counts_df = reassigned_df.groupBy("request_id").agg(
            F.count("*").alias("moved_rows")
        )
        requests_df = (
            filter_by_kind(tickets, "reassign")
            .select("request_id", is_valid_reassignment().alias("usable"))
            .distinct()
        )
        audit_df = write_audit(
            requests_df.join(moved_counts_df, "request_id", "left").fillna(
                {"moved_rows": 0}
            ),
            output,
        )
        check_count(
            "moved rows in the audit",
            audit_df.agg(F.sum("moved_rows")).first()[0] or 0,
            backup_df.count(),
        )

    corrected_df = _apply_student_and_editor(
        results, backup_df, "to_student_id", "requested_by"
    )
    published_df = publish_table(
        corrected_df, output, results.count(), audit_and_validate
    )
    return CorrectionResult(
        published_df, backup_df, read_audit(results.sparkSession, output)
    )


def batch_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all reassignment tickets and return the results, with `request_id` set on the reassigned rows."""
    results = read_table(spark, data_dir, RESULTS)
    tickets = read_table(spark, data_dir, CORRECTION_REQUESTS)
    correction = apply_tickets(results, tickets, new_temp_path(spark, "reassignments"))
    reassigned_df = correction.backup.select("result_id", "request_id")
    return correction.table.join(reassigned_df, "result_id", "left").select(
        "result_id", *TEST_KEY, "last_changed_by", "request_id"
    )


def find_conflicting_tickets(original: DataFrame, backup_df: DataFrame) -> DataFrame:
    """Return the `request_id` of each applied ticket that duplicated a test the target student had in `original`."""
    reassigned_df = backup_df.withColumn("student_id", F.col("to_student_id"))
    existing_keys_df = semi_join(
        original.select(*TEST_KEY).distinct(), reassigned_df, TEST_KEY
    )
    return (
        lookup(reassigned_df, existing_keys_df, TEST_KEY, "semi")
        .select("request_id")
        .distinct()
    )


def roll_back_tickets(
    results: DataFrame, backup_df: DataFrame, rollback_ids_df: DataFrame, output: str
) -> DataFrame:
    """Restore the backed-up rows whose `request_id` is in `rollback_ids_df` and publish the resulting table."""
    restored_df = _apply_student_and_editor(
        results,
        semi_join(backup_df, rollback_ids_df, ["request_id"]),
        "student_id",
        "last_changed_by",
    )
    return publish_table(restored_df, output, results.count())


def reassignment_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all tickets, roll back the conflicting ones, and return the final state of each affected result."""
    results = read_table(spark, data_dir, RESULTS)
    output_dir = new_temp_path(spark, "rollback")
    correction = apply_tickets(
        results,
        read_table(spark, data_dir, CORRECTION_REQUESTS),
        f"{output_dir}/applied",
    )
    rollback_ids_df = write_audit(
        find_conflicting_tickets(results, correction.backup), f"{output_dir}/restored"
    )
    restored_df = roll_back_tickets(
        correction.table, correction.backup, rollback_ids_df, f"{output_dir}/restored"
    )

    reassigned_df = flag_matched(
        correction.backup.select("result_id", "request_id"),
        rollback_ids_df,
        ["request_id"],
        "undone",
    )
    outcome = F.when(F.col("undone"), "rolled_back").otherwise("committed")
    return restored_df.join(reassigned_df, "result_id").select(
        "result_id",
        "request_id",
        outcome.alias("outcome"),
        "student_id",
        "last_changed_by",
    )


def resolve_reassignment_chains(tickets: DataFrame) -> DataFrame:
    """Resolve the final student for each `TEST_KEY` when tickets are applied sequentially in `request_id` order.

    Returns the key columns, `move_count`, and the final move's `last_request_id`, `to_student_id` and `requested_by`.

    A move's successor is the earliest later move of the same test away from its target student. These edges
    depend only on the tickets, so the chains are resolved here and the results table is rewritten only once.
    """
    move_id = F.struct("request_id", "assessment_type")
    moves_df = materialize(explode_reassignments(tickets).distinct())
    outgoing_df = moves_df.select(*TEST_KEY, "request_id", move_id.alias("successor"))
    incoming_df = moves_df.withColumn("student_id", F.col("to_student_id")).select(
        *TEST_KEY, "request_id", move_id.alias("node")
    )
    # In descending `request_id` order, the running minimum of the outgoing moves is the next move.
    successor_agg = {"successor": (F.min, F.col("successor"))}
    edges_df = add_running_aggregates(
        union_all([outgoing_df, incoming_df]),
        TEST_KEY,
        successor_agg,
        invert_sort_order("request_id"),
    )
    chains_df = resolve_chains(drop_null_rows(edges_df, "node"))

    first_moves_df = (
        moves_df.groupBy(*TEST_KEY)
        .agg(F.min("request_id").alias("request_id"))
        .select(*TEST_KEY, move_id.alias("node"))
    )
    last_moves_df = moves_df.select(
        move_id.alias("last"),
        F.col("request_id").alias("last_request_id"),
        "to_student_id",
        "requested_by",
    )
    return (
        first_moves_df.join(chains_df, "node")
        .transform(lookup, last_moves_df, ["last"], "inner")
        .select(
            *TEST_KEY,
            (F.col("hops") + 1).cast("int").alias("move_count"),
            "last_request_id",
            "to_student_id",
            "requested_by",
        )
    )


def replay_tickets(
    results: DataFrame, tickets: DataFrame, output: str
) -> CorrectionResult:
    """Apply the tickets in `request_id` order, so that later tickets see the effects of earlier ones.

    The backup holds the original version of each reassigned row with a summary of its reassignment chain.
    """
    backup_df = write_backup(
        lookup(
            results,
            materialize(resolve_reassignment_chains(tickets)),
            TEST_KEY,
            "inner",
        ),
        output,
    )
    corrected_df = _apply_student_and_editor(
        results, backup_df, "to_student_id", "requested_by"
    )
    return CorrectionResult(
        publish_table(corrected_df, output, results.count()), backup_df
    )


def reassignment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all tickets and return the original and final student id of each reassigned result."""
    results = read_table(spark, data_dir, RESULTS)
    tickets = read_table(spark, data_dir, CORRECTION_REQUESTS)
    return replay_tickets(
        results, tickets, new_temp_path(spark, "replay")
    ).backup.select(
        "result_id",
        F.col("student_id").alias("original_student_id"),
        F.col("to_student_id").alias("student_id"),
        F.col("requested_by").alias("last_changed_by"),
        "move_count",
        "last_request_id",
    )
