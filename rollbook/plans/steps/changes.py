"""Individual steps of the two manual corrections: result reassignment and accommodation purge."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.changes import delete_matching
from rollbook.operators.shaping import union_with_source
from rollbook.plans.corrections.purge import MISTAKEN_EDIT, filter_inactive_students
from rollbook.plans.corrections.reassignment import MISFILED_TESTS, reassign_results
from rollbook.plans.corrections.rewrite import write_backup
from rollbook.sources.layouts import ACCOMMODATIONS, STUDENT_MASTER, RESULTS
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import read_table


def misfiled_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the backup step of the reassignment and return the stored rows."""
    results = read_table(spark, data_dir, RESULTS)
    return write_backup(
        results.filter(MISFILED_TESTS.moving()), new_temp_path(spark, "reassignment")
    )


def reassignment_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with the reassignment applied, without writing anything."""
    return MISFILED_TESTS.apply(read_table(spark, data_dir, RESULTS))


def purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accommodations that would remain after the purge, without writing anything."""
    inactive_students = filter_inactive_students(
        read_table(spark, data_dir, STUDENT_MASTER)
    )
    accommodations = read_table(spark, data_dir, ACCOMMODATIONS)
    return delete_matching(
        accommodations, MISTAKEN_EDIT.covers(), inactive_students, ["student_id"]
    )


def reassignment_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results to be reassigned and the target student's results afterwards, for manual review."""
    results = read_table(spark, data_dir, RESULTS)
    stages = {
        "before": results.filter(MISFILED_TESTS.moving()),
        "after": MISFILED_TESTS.apply(results).filter(MISFILED_TESTS.arrived()),
    }
    return union_with_source(stages, "stage")


def reassignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reassignment and return the audit counts that were checked before publishing its table."""
    results = read_table(spark, data_dir, RESULTS)
    return reassign_results(
        spark, results, MISFILED_TESTS, new_temp_path(spark, "reassignment")
    ).audit
