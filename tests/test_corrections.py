"""Tests for correction jobs: backups, reconciliation checks and idempotency."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from rollbook.errors import ReconciliationError, OutputExistsError
from rollbook.plans.corrections import merging, purge, reassignment
from rollbook.plans.corrections.duplicates import merge_histories, remove_duplicates
from rollbook.plans.corrections.purge import (
    MISTAKEN_EDIT,
    apply_purge_tickets,
    preview_purge,
    purge_accommodations,
)
from rollbook.plans.corrections.reassignment import (
    Reassignment,
    apply_tickets,
    reassign_results,
    replay_tickets,
    roll_back_tickets,
)
from rollbook.plans.corrections.upserts import upsert_oral_results, upsert_students
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    ASSESSMENTS,
    STUDENT_MASTER,
    RESULTS,
    STUDENTS,
    CORRECTION_REQUESTS,
)
from rollbook.sources.tables import read_extract, read_table
from tests.builders import make_df, collect_sorted

TEST_DAY = datetime(2021, 5, 1)
REASSIGNMENT = Reassignment(1, 2, date(2021, 5, 1), types=(77, 79), editor="new")


@pytest.fixture
def results(spark):
    return make_df(
        spark,
        RESULTS,
        "student_id assessment_date assessment_type last_changed_by",
        (1, TEST_DAY, 77, "old"),
        (1, TEST_DAY.replace(hour=9), 77, "old"),
        (1, TEST_DAY, 78, "old"),
        (1, None, 79, "old"),
        (2, TEST_DAY, 77, "old"),
    )


@pytest.fixture
def stored(spark, awkward_dir):
    """Return a function that reads a table from the edge-case dataset."""
    return lambda table: read_table(spark, awkward_dir, table)


def test_reassignment_updates_only_exact_date_and_type_matches(
    spark, results, tmp_path
):
    correction = reassign_results(spark, results, REASSIGNMENT, f"{tmp_path}/first")
    assert collect_sorted(correction.table, "result_id student_id last_changed_by") == [
        (1, 2, "new"),
        (2, 1, "old"),
        (3, 1, "old"),
        (4, 1, "old"),
        (5, 2, "old"),
    ]
    assert collect_sorted(correction.backup) == collect_sorted(results)[:1]
    assert collect_sorted(correction.audit) == [("after", 5, 0, 2), ("before", 5, 1, 1)]

    rerun = reassign_results(
        spark,
        f"{tmp_path}/first/table",
        replace(REASSIGNMENT, editor="other"),
        f"{tmp_path}/second",
    )
    assert (
        collect_sorted(rerun.table) == collect_sorted(correction.table)
        and rerun.backup.isEmpty()
    )


def test_existing_backup_is_not_overwritten(spark, results, tmp_path):
    correction = reassign_results(spark, results, REASSIGNMENT, str(tmp_path))
    with pytest.raises(OutputExistsError, match="backup"):
        reassign_results(spark, correction.table, REASSIGNMENT, str(tmp_path))
    assert correction.backup.count() == 1


@pytest.mark.parametrize(
    "faulty",
    [lambda df: df, lambda df: REASSIGNMENT.apply(df).filter("result_id <> 3")],
)
def test_reassignment_is_not_published_when_reconciliation_fails(
    spark, results, tmp_path, faulty
):
    class FaultyReassignment(Reassignment):
        def apply(self, results):
            return faulty(results)

    with pytest.raises(ReconciliationError):
        reassign_results(
            spark, results, FaultyReassignment(**vars(REASSIGNMENT)), str(tmp_path)
        )
    assert {path.name for path in tmp_path.iterdir()} == {"_staging", "backup", "audit"}


@pytest.fixture
def accommodations_and_master(spark):
    morning = datetime(2022, 2, 15, 8)
    accommodation_rows = [(1, 1, datetime(2022, 2, 15, 23, 59, 59))] * 2 + [
        (1, 1, datetime(2022, 2, 16)),
        (1, 2, morning),
        (1, 1, None),
    ]
    accommodation_rows += [(student_id, 1, morning) for student_id in (2, 3, 4, None)]
    return (
        make_df(
            spark,
            ACCOMMODATIONS,
            "student_id accommodation_code last_changed",
            *accommodation_rows,
        ),
        make_df(
            spark,
            STUDENT_MASTER,
            "student_id student_active",
            (1, 0),
            (1, 0),
            (1, 1),
            (2, 1),
            (3, None),
        ),
    )


def test_purge_deletes_rows_once_while_preview_repeats_them_per_inactive_record(
    spark, accommodations_and_master, tmp_path
):
    accommodations, master = accommodations_and_master
    correction = purge_accommodations(
        spark, accommodations, master, MISTAKEN_EDIT, f"{tmp_path}/first"
    )
    assert preview_purge(accommodations, master, MISTAKEN_EDIT).count() == 4
    assert (
        collect_sorted(correction.backup, "student_id last_changed")
        == [(1, datetime(2022, 2, 15, 23, 59, 59))] * 2
    )
    assert collect_sorted(correction.table.union(correction.backup)) == collect_sorted(
        accommodations
    )
    assert purge_accommodations(
        spark, correction.table, master, MISTAKEN_EDIT, f"{tmp_path}/second"
    ).backup.isEmpty()


def test_purge_is_not_published_when_unrelated_rows_are_deleted(
    spark, accommodations_and_master, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        purge, "delete_matching", lambda df, condition, *_: df.filter(~condition)
    )
    with pytest.raises(ReconciliationError):
        purge_accommodations(
            spark, *accommodations_and_master, MISTAKEN_EDIT, str(tmp_path)
        )
    assert not (tmp_path / "table").exists()


def test_union_of_purged_table_and_backup_equals_input(stored, tmp_path):
    correction = apply_purge_tickets(
        stored(ACCOMMODATIONS),
        stored(STUDENT_MASTER),
        stored(CORRECTION_REQUESTS),
        str(tmp_path),
    )
    assert (
        sum(count for (count,) in collect_sorted(correction.audit, "deleted_rows"))
        == correction.backup.count()
        > 0
    )
    assert collect_sorted(
        correction.table.union(correction.backup.drop("request_id"))
    ) == collect_sorted(stored(ACCOMMODATIONS))


def test_audit_lists_every_ticket_and_full_rollback_restores_table(
    spark, stored, tmp_path
):
    correction = apply_tickets(
        stored(RESULTS), stored(CORRECTION_REQUESTS), f"{tmp_path}/applied"
    )
    request_ids = (
        stored(CORRECTION_REQUESTS)
        .filter("request_kind = 'reassign'")
        .select("request_id")
        .distinct()
    )
    assert collect_sorted(correction.audit, "request_id") == collect_sorted(request_ids)
    assert collect_sorted(correction.table) != collect_sorted(stored(RESULTS))

    backup = spark.read.parquet(f"{tmp_path}/applied/backup")
    assert collect_sorted(
        roll_back_tickets(correction.table, backup, request_ids, f"{tmp_path}/undone")
    ) == collect_sorted(stored(RESULTS))


def test_table_is_not_published_when_ticket_updates_are_missing(
    stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(reassignment, "update_where", lambda df, *_: df)
    with pytest.raises(ReconciliationError, match="audit"):
        apply_tickets(stored(RESULTS), stored(CORRECTION_REQUESTS), str(tmp_path))
    assert not (tmp_path / "table").exists()


def test_replay_matches_applying_tickets_sequentially(stored, tmp_path):
    expected_rows = [row.asDict() for row in stored(RESULTS).collect()]
    valid_tickets = stored(CORRECTION_REQUESTS).filter(
        "request_kind = 'reassign' AND from_student_id <> to_student_id"
    )
    for ticket in sorted(valid_tickets.distinct().collect()):
        ticket_keys = [
            (ticket.from_student_id, ticket.assessment_date, assessment_type)
            for assessment_type in ticket.assessment_types or []
        ]
        for row in expected_rows:
            row_key = row["student_id"], row["assessment_date"], row["assessment_type"]
            if None not in row_key and row_key in ticket_keys:
                row.update(
                    student_id=ticket.to_student_id, last_changed_by=ticket.requested_by
                )
    correction = replay_tickets(
        stored(RESULTS), stored(CORRECTION_REQUESTS), str(tmp_path)
    )
    assert not correction.backup.filter("move_count > 1").isEmpty()
    assert collect_sorted(correction.table) == sorted(
        tuple(row.values()) for row in expected_rows
    )


def test_deduplication_backs_up_removed_rows_and_is_idempotent(stored, tmp_path):
    correction = remove_duplicates(stored(RESULTS), f"{tmp_path}/first")
    assert collect_sorted(
        correction.table.union(correction.backup.drop("kept_result_id"))
    ) == collect_sorted(stored(RESULTS))
    assert remove_duplicates(correction.table, f"{tmp_path}/second").backup.isEmpty()


def test_merge_backs_up_exactly_the_changed_rows(stored, tmp_path):
    correction = merge_histories(
        stored(RESULTS), stored(CORRECTION_REQUESTS), str(tmp_path)
    )
    assert collect_sorted(
        correction.backup.drop("survivor_id", "removed")
    ) == collect_sorted(stored(RESULTS).exceptAll(correction.table))


def assert_backup_and_idempotence(upsert, target_df, tmp_path) -> None:
    """Assert that the backup holds the original version of each updated row and that a second upsert is a no-op."""
    first_run = upsert(target_df, f"{tmp_path}/first")
    assert collect_sorted(first_run.table.select("change_kind").distinct()) == [
        ("inserted",),
        ("unchanged",),
        ("updated",),
    ]
    unchanged_df = first_run.table.filter("change_kind = 'unchanged'").drop(
        "change_kind"
    )
    assert collect_sorted(unchanged_df.union(first_run.backup)) == collect_sorted(
        target_df
    )

    second_run = upsert(first_run.table, f"{tmp_path}/second")
    assert collect_sorted(second_run.table) == [
        (*row, "unchanged")
        for row in collect_sorted(first_run.table.drop("change_kind"))
    ]


def test_upsert_students_is_idempotent(spark, sample_dir, tmp_path):
    students = read_extract(spark, sample_dir, STUDENTS)
    assert_backup_and_idempotence(
        lambda target_df, output_dir: upsert_students(target_df, students, output_dir),
        read_table(spark, sample_dir, STUDENT_MASTER),
        tmp_path,
    )


def test_upsert_oral_results_is_idempotent(spark, sample_dir, tmp_path):
    sources = read_extract(spark, sample_dir, ASSESSMENTS), read_table(
        spark, sample_dir, STUDENT_MASTER
    )
    results = read_table(spark, sample_dir, RESULTS)
    assert_backup_and_idempotence(
        lambda target_df, output_dir: upsert_oral_results(
            target_df, *sources, output_dir
        ),
        results,
        tmp_path,
    )


def test_invalid_results_are_quarantined_with_reason(spark, tmp_path):
    source_rows = [
        ("1", "5/1/2021", "400"),
        (None, "5/1/2021", "400"),
        ("1", "TBD", "400"),
        ("1", "5/2/2021", "ABS"),
        ("2", "5/1/2021", "1"),
    ]
    assessments = make_df(
        spark,
        ASSESSMENTS,
        "local_student_id oral_test_date oral_scaled_score",
        *source_rows,
    )
    master = make_df(
        spark, STUDENT_MASTER, "student_id local_student_id", (8, "1"), (7, "1")
    )
    correction = upsert_oral_results(
        make_df(spark, RESULTS), assessments, master, str(tmp_path)
    )
    assert collect_sorted(correction.table) == [
        (1, 7, TEST_DAY, 90, 400, None, "import", "inserted")
    ]
    reasons = collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine"), "row_id reason"
    )
    assert reasons == [
        (2, "missing_id"),
        (3, "bad_date"),
        (4, "bad_score"),
        (5, "unknown_student"),
    ]


def test_merge_publishes_no_tables_when_retired_id_remains(
    spark, tmp_path, monkeypatch
):
    def skip_merge(results, *_):
        return purge.CorrectionResult(results, results), results.count()

    tables = [
        make_df(spark, table, "student_id", [1], [2])
        for table in (STUDENT_MASTER, RESULTS, ACCOMMODATIONS)
    ]
    tickets = make_df(
        spark,
        CORRECTION_REQUESTS,
        "request_kind from_student_id to_student_id",
        ("reassign", 1, 2),
    )
    monkeypatch.setattr(merging, "merged_results", skip_merge)
    with pytest.raises(ReconciliationError, match="retired ids in test_results"):
        merging.merge_students(*tables, tickets, str(tmp_path))
    assert not (tmp_path / "tables").exists()
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/accommodations/backup"),
        "student_id survivor_id",
    ) == [(1, 2)]
