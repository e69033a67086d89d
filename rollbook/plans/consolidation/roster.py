"""Roster consolidation job: build one classified row per student from a district's three roster files."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions import learners
from rollbook.functions.dates import elapsed_days, parse_timestamp
from rollbook.functions.text import strip_leading_zeros
from rollbook.operators.joins import join_first_rows
from rollbook.sources.deliveries import open_inputs
from rollbook.sources.files import FileSet
from rollbook.sources.layouts import DEMOGRAPHICS, SUPPLEMENT, USERS
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import TableSource, table_path

ROSTER_LAYOUTS = (DEMOGRAPHICS, SUPPLEMENT, USERS)
ROSTER_STUDENT_KEY = ("district", "sourced_id")
STUDENT_ROLE = "student"


def filter_student_accounts(users: DataFrame) -> DataFrame:
    """Return only student accounts, excluding teachers and other adults."""
    return users.filter(F.col("user_role") == STUDENT_ROLE)


def rename_supplement_key(supplement: DataFrame) -> DataFrame:
    """Rename the supplement's `per_id` to `sourced_id`, the join key used by the other roster files."""
    return supplement.withColumnRenamed("per_id", "sourced_id")


def merge_roster(
    demographics: DataFrame,
    supplement: DataFrame,
    users: DataFrame,
    keys: Sequence[str] = ROSTER_STUDENT_KEY,
) -> DataFrame:
    """Deduplicate demographics by `keys` and left join each student's first supplement row and student account."""
    return join_first_rows(
        [
            demographics,
            rename_supplement_key(supplement),
            filter_student_accounts(users),
        ],
        keys,
    )


def classify_roster(
    merged_roster: DataFrame, as_of: datetime, offset_days: Column | int = 0
) -> DataFrame:
    """Strip leading zeros from grades and add three derived columns, evaluated `offset_days` after `as_of`.

    `eb_status` is the learner status. `days_in_district` is the week since enrolment, set only for students
    awaiting assessment. `early_education` indicates whether a pre-kindergarten learner has a special-education
    plan.
    """
    status = F.col("eb_status")
    needs_assessment = learners.needs_assessment(
        status, F.col("home_language"), F.col("student_language")
    )
    days_enrolled = (
        elapsed_days(parse_timestamp(F.col("date_enrolled_district")), as_of)
        + offset_days
    )
    return (
        merged_roster.withColumn("grades", strip_leading_zeros(F.col("grades")))
        .withColumn(
            "eb_status",
            learners.derive_roster_status(
                F.col("lep_status"), F.col("parent_permission_code")
            ),
        )
        .withColumn("_days_waited", F.when(needs_assessment, days_enrolled))
        .withColumn(
            "days_in_district",
            F.when(
                needs_assessment, learners.derive_enrolment_week(F.col("_days_waited"))
            ),
        )
        .withColumn(
            "early_education",
            learners.early_education(status, F.col("grades"), F.col("iep")),
        )
        .drop("_days_waited")
    )


def consolidate_roster(
    demographics: DataFrame, supplement: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge and classify the three roster extracts."""
    return classify_roster(merge_roster(demographics, supplement, users), as_of)


def export_roster(
    spark: SparkSession,
    demographics: TableSource | FileSet,
    supplement: TableSource | FileSet,
    users: TableSource | FileSet,
    as_of: datetime,
    output: str,
    *,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the job and write CSV partitioned by district and run date. A rerun overwrites only its own run date.

    For file inputs, `demographics` and `users` both point to the ZIP archives. `headers` renames columns in the files.
    A district with an invalid file is skipped, and the job raises an error after exporting the other districts.
    """
    inputs = open_inputs(spark, [demographics, supplement, users], ROSTER_LAYOUTS)
    return inputs.export(
        consolidate_roster(*inputs.extracts, as_of),
        output,
        headers,
        {"run_date": f"{as_of:%Y%m%d}"},
    )


def roster_consolidation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export every district's roster, and return each student's status, enrolment week and early-education flag."""
    input_paths = [table_path(data_dir, layout) for layout in ROSTER_LAYOUTS]
    roster = export_roster(spark, *input_paths, as_of, new_temp_path(spark, "roster"))
    return roster.select(
        *ROSTER_STUDENT_KEY,
        "sex",
        "school_code",
        "grades",
        "eb_status",
        "days_in_district",
        "early_education",
    )
