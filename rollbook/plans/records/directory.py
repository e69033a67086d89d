"""Build a unified student directory from feeds with different schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.reduce import priority_union
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.roster import filter_student_accounts
from rollbook.sources.layouts import EPISODES, STUDENT_KEY, STUDENTS, USERS
from rollbook.sources.tables import read_extract

# Maps roster account columns to their names in the student file.
ACCOUNT_FIELD_MAPPING = {
    "sourced_id": "local_student_id",
    "given_name": "first_name",
    "family_name": "last_name",
    "grades": "grade",
}


def directory_sources(
    students: DataFrame, users: DataFrame, episodes: DataFrame
) -> list[DataFrame]:
    """Return each feed's student attributes with standardized column names, highest-priority feed first."""
    sources = (
        (STUDENTS, students, ("first_name", "last_name", "grade", "native_language")),
        (
            USERS,
            filter_student_accounts(users).withColumnsRenamed(ACCOUNT_FIELD_MAPPING),
            ("first_name", "last_name", "grade"),
        ),
        (EPISODES, episodes, ("race",)),
    )
    return [
        drop_null_rows(df, "local_student_id").select(
            "row_id", *STUDENT_KEY, F.lit(layout.table).alias("source_table"), *fields
        )
        for layout, df, fields in sources
    ]


def student_directory_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student: their first row in the highest-priority feed that contains them."""
    feeds = [
        read_extract(spark, data_dir, layout) for layout in (STUDENTS, USERS, EPISODES)
    ]
    return priority_union(directory_sources(*feeds), STUDENT_KEY).drop("row_id")
