"""History job: update the student file from the program history and classify each student."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF, PROCESSED_MARKER
from rollbook.functions import learners
from rollbook.functions.dates import format_date, is_after, parse_timestamp
from rollbook.functions.text import contains_pattern
from rollbook.operators.joins import lookup, suffix_overlapping_columns
from rollbook.operators.reduce import record
from rollbook.operators.shaping import columns_except, drop_columns
from rollbook.sources.deliveries import open_inputs
from rollbook.sources.files import FileSet
from rollbook.sources.layouts import HISTORY, STUDENT_KEY, STUDENTS
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import TableSource, read_extract, table_path

HISTORY_DATE_FIELDS = ("lep_start_date", "lep_end_date", "first_entry_dt")

# Student file fields that districts don't keep up to date. The program history is the source of truth for these.
STALE_FIELDS = (
    "home_lang",
    "years_in_us_schools",
    "date_entered_in_us",
    "enrolled_date",
    "graduation_date",
    "lep_start_date",
    "lep_end_date",
    "lep_monitoring_start_date",
    "is_bil_lote_credit",
    "first_entry_dt",
)
ACTIVE_STATUS = "A"
EXIT_PATTERN = "Monitored|Exited"


@dataclass(frozen=True)
class HistoryOptions:
    """District-configurable options for the history job."""

    # Export only active students.
    active_only: bool = False
    # Set `years_in_us_schools` to null where the learner status matches this regular expression.
    exit_pattern: str | None = None
    exit_rule: learners.ExitRule = learners.monitoring_status


DEFAULT_OPTIONS = HistoryOptions()


def with_typed_dates(history: DataFrame) -> DataFrame:
    """Parse any `HISTORY_DATE_FIELDS` present into timestamps. Unparseable values become null."""
    return history.withColumns(
        {
            name: parse_timestamp(F.col(name))
            for name in history.columns
            if name in HISTORY_DATE_FIELDS
        }
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Return each student's last record plus summary columns, computed in a single aggregation.

    - `max_years` is the maximum years in US schools, compared as strings, so `9` is greater than `10`.
    - `entry_date` is the earliest school entry date.
    - `first_start`, `last_start` and `last_end` are the episode date bounds. Records with a null id are ignored.
    - `exited` and `exit_date` are set only if the last end is after the last start, so re-entry cancels an exit.
    - `bilingual_credit` is derived from the first record. Its credit date has the suffix `_y`, the last record's `_x`.
    """
    has_id = F.col("local_student_id").isNotNull()
    start = F.when(has_id, F.col("lep_start_date"))
    end = F.when(has_id, F.col("lep_end_date"))
    students = (
        with_typed_dates(history)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.max_by(record(columns_except(history, *STUDENT_KEY)), "row_id").alias(
                "last_record"
            ),
            F.max(learners.valid_years(F.col("years_in_us_schools"))).alias(
                "max_years"
            ),
            F.min("first_entry_dt").alias("entry_date"),
            F.min(start).alias("first_start"),
            F.max(start).alias("last_start"),
            F.max(end).alias("last_end"),
            F.min_by("bil_credit_date", "row_id").alias("bil_credit_date_y"),
        )
    )
    return (
        students.select(
            *STUDENT_KEY,
            "last_record.*",
            *columns_except(students, *STUDENT_KEY, "last_record"),
        )
        .withColumnsRenamed(
            {"row_id": "last_row_id", "bil_credit_date": "bil_credit_date_x"}
        )
        .withColumn("exited", is_after(F.col("last_end"), F.col("last_start")))
        .withColumn(
            "exit_date", F.when(F.col("exited"), format_date(F.col("last_end")))
        )
        .withColumn(
            "bilingual_credit", learners.bilingual_credit(F.col("bil_credit_date_y"))
        )
    )


def classify_students(
    students: DataFrame,
    history: DataFrame,
    as_of: datetime,
    exit_rule: learners.ExitRule = learners.monitoring_status,
) -> DataFrame:
    """Left join students to their history summary, and add `learner_status` and three service attributes."""
    summary = summarize_history(history).drop("last_row_id")
    student_rows, summary = suffix_overlapping_columns(
        students.drop(*STALE_FIELDS), summary, STUDENT_KEY
    )
    status = F.col("learner_status")
    service_attributes = {
        "dyslexic_status": learners.derive_dyslexia_status(
            F.col("dyslexia_identified"), F.col("dyslexia_dismissal_date")
        ),
        "reported_years": learners.reported_years(
            status, F.col("grade"), F.col("max_years")
        ),
        "receiving_services": learners.receiving_services(
            status, F.col("parent_permission_codes")
        ),
    }
    return (
        lookup(student_rows, summary, STUDENT_KEY, nulls_match=True)
        .withColumn("learner_status", learners.derive_history_status(as_of, exit_rule))
        .withColumns(service_attributes)
    )


def consolidate_history(
    students: DataFrame,
    history: DataFrame,
    as_of: datetime,
    options: HistoryOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Deduplicate and classify student rows, excluding students who were never identified as learners."""
    if options.active_only:
        students = students.filter(F.col("student_status") == ACTIVE_STATUS)
    # Duplicate student rows produce identical results, so deduplicate before the join widens them.
    distinct_students = drop_columns(students, [*STALE_FIELDS, "row_id"]).distinct()
    classified = classify_students(distinct_students, history, as_of, options.exit_rule)
    identified_learners = classified.filter(
        F.col("learner_status") != learners.NEVER_IDENTIFIED_STATUS
    )
    if options.exit_pattern is not None:
        not_exited = ~contains_pattern(F.col("learner_status"), options.exit_pattern)
        identified_learners = identified_learners.withColumn(
            "years_in_us_schools", F.when(not_exited, F.col("years_in_us_schools"))
        )
    return identified_learners


def export_history(
    spark: SparkSession,
    students: TableSource | FileSet,
    history: TableSource | FileSet,
    as_of: datetime,
    output: str,
    *,
    options: HistoryOptions = DEFAULT_OPTIONS,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the job, write CSV partitioned by district to `students-processed` under `output`, and return the rows.

    `headers` renames the output columns. Districts with an invalid file are skipped, and the job raises an error
    after exporting the rest.
    """
    inputs = open_inputs(spark, [students, history], [STUDENTS, HISTORY])
    consolidated = consolidate_history(*inputs.extracts, as_of, options)
    return inputs.export(
        consolidated, f"{output}/students{PROCESSED_MARKER}", headers, filtered=True
    )


def history_consolidation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export every district's current and former learners, and return their statuses."""
    inputs = [table_path(data_dir, layout) for layout in (STUDENTS, HISTORY)]
    exported = export_history(spark, *inputs, as_of, new_temp_path(spark, "history"))
    output_cols = (
        "school_code",
        "grade",
        "home_lang",
        "parent_permission_codes",
        "learner_status",
    )
    return exported.select(*STUDENT_KEY, *output_cols).distinct()


def drop_remarks(history: DataFrame) -> DataFrame:
    """Drop the long `remarks` column for reports that don't use it. Spark can't prune fields of a `max_by` struct."""
    return history.drop("remarks")


def history_student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's program history in one row."""
    return summarize_history(
        drop_remarks(read_extract(spark, data_dir, HISTORY))
    ).select(
        *STUDENT_KEY,
        "last_row_id",
        "lep_status",
        "max_years",
        "entry_date",
        "first_start",
        "last_start",
        "last_end",
        "exit_date",
        "bilingual_credit",
    )


def history_service_attributes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dyslexia status, reportable years and services flag of each exported student."""
    students = read_extract(spark, data_dir, STUDENTS)
    history = read_extract(spark, data_dir, HISTORY)
    consolidated = consolidate_history(students, drop_remarks(history), as_of)
    output_cols = (
        "learner_status",
        "dyslexic_status",
        "reported_years",
        "receiving_services",
    )
    return consolidated.select(*STUDENT_KEY, *output_cols).distinct()


def active_learner_years(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    exit_pattern: str = EXIT_PATTERN,
) -> DataFrame:
    """Return the export's active students, with `years_in_us_schools` set to null for those who exited the program."""
    students = read_extract(spark, data_dir, STUDENTS)
    history = read_extract(spark, data_dir, HISTORY)
    options = HistoryOptions(active_only=True, exit_pattern=exit_pattern)
    consolidated = consolidate_history(students, drop_remarks(history), as_of, options)
    has_exited = contains_pattern(F.col("learner_status"), exit_pattern)
    return consolidated.select(
        *STUDENT_KEY,
        "learner_status",
        has_exited.alias("exited"),
        "years_in_us_schools",
    ).distinct()
