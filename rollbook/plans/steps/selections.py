"""Filter and projection steps that select the jobs' input rows and columns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import is_on_date
from rollbook.functions.learners import ENGLISH_LANGUAGE_NAMES
from rollbook.functions.logic import all_of, is_null_or_not_in
from rollbook.operators.shaping import (
    drop_columns,
    drop_null_rows,
    split_on_null,
    union_with_source,
)
from rollbook.plans.consolidation.assessments import (
    ORAL_TEST_MAPPING,
    UNASSIGNED_IDS,
    conform_assessments,
    score_columns,
    with_validation_errors,
)
from rollbook.plans.consolidation.history import STALE_FIELDS
from rollbook.plans.consolidation.roster import (
    rename_supplement_key,
    filter_student_accounts,
)
from rollbook.plans.corrections.purge import MISTAKEN_EDIT
from rollbook.plans.corrections.reassignment import MISFILED_TESTS
from rollbook.plans.intake.loads import load_records
from rollbook.sources import layouts
from rollbook.sources.layouts import STUDENT_KEY
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import open_stored, read_extract, read_table, table_path


def archived_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demographics file from every roster archive."""
    files = read_table(spark, data_dir, layouts.INBOX)
    layout = layouts.DEMOGRAPHICS
    return load_records(files, layout, new_temp_path(spark, "damaged-files")).select(
        "file_id", "record_no", *layout.fields
    )


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored results table and validate its columns, as the correction jobs do."""
    return open_stored(spark, table_path(data_dir, layouts.RESULTS), layouts.RESULTS)


def credit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bilingual credit date of every history record."""
    return read_extract(spark, data_dir, layouts.HISTORY).select(
        "row_id", *STUDENT_KEY, "bil_credit_date"
    )


def supplement_by_roster_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplement with its ID column renamed to match the roster join key."""
    return rename_supplement_key(read_extract(spark, data_dir, layouts.SUPPLEMENT))


def current_student_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student rows without the columns that the history overrides."""
    return drop_columns(read_extract(spark, data_dir, layouts.STUDENTS), STALE_FIELDS)


def assessment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant and copied columns of the standard assessment layout."""
    conformed = conform_assessments(read_extract(spark, data_dir, layouts.ASSESSMENTS))
    name_cols = ("test_name", "test_type_name", "test_subject_name")
    return conformed.select(
        "row_id", "student_grade_level", "test_grade_level", *name_cols, *UNASSIGNED_IDS
    )


def scale_score_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform assessments for districts that import only the scale score, leaving the other score slots null."""
    mapping = replace(ORAL_TEST_MAPPING, slots=ORAL_TEST_MAPPING.slots[:1])
    return conform_assessments(
        read_extract(spark, data_dir, layouts.ASSESSMENTS), mapping
    )


def filled_score_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, type and value of the seven scores for every oral test."""
    score_cols = score_columns(ORAL_TEST_MAPPING)
    return (
        read_extract(spark, data_dir, layouts.ASSESSMENTS)
        .withColumns(score_cols)
        .select("row_id", *score_cols)
    )


def assessment_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per oral test record and validation error."""
    records = read_extract(spark, data_dir, layouts.ASSESSMENTS)
    validated = with_validation_errors(
        records, read_table(spark, data_dir, layouts.STUDENT_MASTER)
    )
    return validated.select(
        "row_id", "district", "file_path", F.explode("faults").alias("fault")
    )


def roster_student_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student accounts used in the roster join."""
    return filter_student_accounts(read_extract(spark, data_dir, layouts.USERS))


def results_of_reassigned_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results for the test types covered by the reassignment."""
    return read_table(spark, data_dir, layouts.RESULTS).filter(
        F.col("assessment_type").isin(*MISFILED_TESTS.types)
    )


def non_english_supplement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplement rows where neither language is English. Null counts as non-English."""
    not_english = all_of(
        is_null_or_not_in(F.col(name), ENGLISH_LANGUAGE_NAMES)
        for name in ("home_language", "student_language")
    )
    return read_extract(spark, data_dir, layouts.SUPPLEMENT).filter(not_english)


def non_null_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history records with a non-null school entry date."""
    return drop_null_rows(
        read_extract(spark, data_dir, layouts.HISTORY), "first_entry_dt"
    ).select("row_id", *STUDENT_KEY, "first_entry_dt")


def episode_row_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each episode file row as `episode`, or as `non_learner` if its start date is null."""
    episodes, non_learners = split_on_null(
        read_extract(spark, data_dir, layouts.EPISODES), "start_date"
    )
    return union_with_source(
        {"episode": episodes, "non_learner": non_learners}, "kind"
    ).select("row_id", *STUDENT_KEY, "kind")


def changes_on_purge_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accommodations last changed on the date of the mistaken edit."""
    return read_table(spark, data_dir, layouts.ACCOMMODATIONS).filter(
        is_on_date(F.col("last_changed"), MISTAKEN_EDIT.day)
    )
