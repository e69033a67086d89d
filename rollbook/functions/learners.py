"""English learner classification rules for each feed.

EB (emergent bilingual), ELL and LEP all mean an English learner; TDNQ is "tested, did not qualify". Each of the three
feeds has its own labels and rule precedence, and the importer expects the labels exactly as defined here.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dates import days_before, is_within_years
from rollbook.functions.logic import (
    all_of,
    is_distinct_from,
    first_match,
    is_null_or_not_in,
)
from rollbook.functions.text import map_code_to_label

# Labels and codes shared by all feeds.
PARENT_DENIAL = "Parent Denial"
DENIAL_CODE = "C"
MONITORING_YEARS = (
    "Monitored_Year_1",
    "Monitored_Year_2",
    "Monitored_Year_3",
    "Monitored_Year_4",
)
FULLY_EXITED = "Fully_Exited"
CURRENT_LEARNER_STATUSES = ("EB", "ELL")

# Roster feed: status codes, language names for English, and the maximum days since enrolment for each week bucket.
ROSTER_STATUSES = {
    "1": "EB",
    "0": "Did Not Qualify",
    "F": "Monitored_Year_1",
    "S": "Monitored_Year_2",
    "3": "Monitored_Year_3",
    "4": "Monitored_Year_4",
    "5": "Exited_Monitored_Complete",
}
NEVER_ASSESSED_STATUS = "Never Identified"
ENGLISH_LANGUAGE_NAMES = ("English",)
ENROLMENT_WEEKS = {7: "Week 1", 14: "Week 2", 21: "Week 3", 28: "Week 4"}
BEYOND_LAST_WEEK = "Beyond 4 Weeks"

# History feed: permission code mappings, and the other codes and thresholds used by its rules.
PERMISSION_STATUSES = {"3": "TDNQ", "E": "ELL", "G": "Exited-Monitored"}
PERMISSION_SERVICES = {"3": "Yes", "E": "Yes", "G": "No"}
NEVER_IDENTIFIED_STATUS = "Never Identified as EL"
IN_PROGRAM_LABEL = "Student Participates in an ESL Program"
ENGLISH_LANGUAGE_CODE = "98"
ASSESSMENT_DEADLINE_DAYS = 60
YEARS_NOT_APPLICABLE = "Blank - Not Applicable"
STATUSES_WITH_YEARS = ("ELL", "Parent Denial", "Action Required")
GRADES_WITHOUT_YEARS = ("EE", "PK", "K")

# Maps an exit timestamp and the as-of time to a status. States that monitor by school year supply a custom rule.
ExitRule = Callable[[Column, datetime], Column]


def monitoring_status(exited_at: Column, as_of: datetime) -> Column:
    """Derive a former learner's monitoring status from the number of full years since exit."""
    monitoring_rules = [
        (is_within_years(exited_at, as_of, year), label)
        for year, label in enumerate(MONITORING_YEARS, 1)
    ]
    return first_match([*monitoring_rules, (exited_at.isNotNull(), FULLY_EXITED)])


def derive_roster_status(lep_status: Column, permission_code: Column) -> Column:
    """Derive a student's roster status. A parent denial overrides the status code; unknown codes map to null."""
    return first_match(
        [
            (permission_code == DENIAL_CODE, PARENT_DENIAL),
            (lep_status.isNull(), NEVER_ASSESSED_STATUS),
        ],
        default=map_code_to_label(lep_status, ROSTER_STATUSES),
    )


def needs_assessment(
    status: Column, home_language: Column, student_language: Column
) -> Column:
    """Check whether a student was never assessed and neither language is recorded as English."""
    return (
        (status == NEVER_ASSESSED_STATUS)
        & is_null_or_not_in(home_language, ENGLISH_LANGUAGE_NAMES)
        & is_null_or_not_in(student_language, ENGLISH_LANGUAGE_NAMES)
    )


def derive_enrolment_week(days_enrolled: Column) -> Column:
    """Bucket the days since enrolment into weeks. Students with no enrolment date are treated as overdue."""
    return first_match(
        [
            (days_enrolled <= max_days, label)
            for max_days, label in ENROLMENT_WEEKS.items()
        ],
        BEYOND_LAST_WEEK,
    )


def early_education(status: Column, grade: Column, iep: Column) -> Column:
    """Return the special-education plan (IEP) flag for pre-kindergarten learners, and null for all other students."""
    return F.when((status == "EB") & (grade == "PK") & iep.isin("Yes", "No"), iep)


def valid_years(years: Column) -> Column:
    """Return years in US schools, replacing the district system's not-applicable placeholder with null."""
    return F.when(years != YEARS_NOT_APPLICABLE, years)


def bilingual_credit(credit_date: Column) -> Column:
    """Return `Y` if the credit date is non-null, even if it is unparseable, and `N` otherwise."""
    return F.when(credit_date.isNull(), "N").otherwise("Y")


def derive_history_status(
    as_of: datetime, exit_rule: ExitRule = monitoring_status
) -> Column:
    """Derive the status of a student row joined to its history summary. An exit takes precedence over a denial."""
    permission_status = map_code_to_label(
        F.col("parent_permission_codes"), PERMISSION_STATUSES
    )
    in_program = (
        (F.col("lep_status") == "1")
        | (F.col("program_participation") == IN_PROGRAM_LABEL)
        | F.col("first_start").isNotNull()
    )
    is_english_only = all_of(
        F.coalesce(language_col, F.lit(ENGLISH_LANGUAGE_CODE)) == ENGLISH_LANGUAGE_CODE
        for language_col in ("native_language", "home_lang")
    )
    cutoff = days_before(as_of, ASSESSMENT_DEADLINE_DAYS)
    return first_match(
        [
            (F.col("exited"), exit_rule(F.col("last_end"), as_of)),
            (F.col("refused_services") == "TRUE", PARENT_DENIAL),
            (permission_status.isNotNull(), permission_status),
            (in_program, "ELL"),
            (is_english_only, NEVER_IDENTIFIED_STATUS),
            (F.col("entry_date") < cutoff, "TDNQ"),
            (
                (F.col("entry_date") > cutoff) & (F.col("lep_status") == "0"),
                "Action Required",
            ),
        ],
        default="Lang Other than Eng or Blank",
    )


def derive_dyslexia_status(identified: Column, dismissal_date: Column) -> Column:
    """Label a student dyslexic if identified and not dismissed. Values other than `Yes` and `No` pass through."""
    is_dyslexic = (identified == "Yes") & dismissal_date.isNull()
    return first_match(
        [(is_dyslexic, "Dyslexic"), (identified.isin("Yes", "No"), "Not Dyslexic")],
        default=identified,
    )


def reported_years(status: Column, grade: Column, years: Column) -> Column:
    """Format years in US schools for state reporting: blank outside the program, and `N/A` before first grade."""
    return first_match(
        [
            (is_null_or_not_in(status, STATUSES_WITH_YEARS), ""),
            (grade.isin(*GRADES_WITHOUT_YEARS), "N/A"),
        ],
        default=years,
    )


def receiving_services(status: Column, permission_code: Column) -> Column:
    """Map the permission code to `Yes` or `No`. An unmapped, non-null code is `Yes` only for current learners."""
    fallback = F.when(permission_code.isNotNull() & (status == "ELL"), "Yes").otherwise(
        "No"
    )
    return F.coalesce(map_code_to_label(permission_code, PERMISSION_SERVICES), fallback)


def derive_episode_status(
    designation: Column, end_date: Column, permission_code: Column, exit_status: Column
) -> Column:
    """Derive a student's status from their selected episode. In this feed, a denial takes precedence over an exit."""
    return first_match(
        [
            (permission_code == DENIAL_CODE, PARENT_DENIAL),
            (is_distinct_from(designation, "Y"), "Non-EB"),
            (end_date.isNull(), "EB"),
        ],
        default=exit_status,
    )


def final_permission_code(status: Column, permission_code: Column) -> Column:
    """Return the permission code to import, or a single space (an explicit blank) if the student has exited."""
    return F.when(status.isin(*MONITORING_YEARS, FULLY_EXITED), " ").otherwise(
        permission_code
    )
