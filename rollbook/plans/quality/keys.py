"""Referential integrity checks for student ids across extracts and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import any_of, first_match
from rollbook.functions.text import bare_id
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import drop_null_rows, union_with_source
from rollbook.plans.consolidation.roster import (
    ROSTER_STUDENT_KEY,
    rename_supplement_key,
    filter_student_accounts,
)
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    ASSESSMENTS,
    DEMOGRAPHICS,
    STUDENT_MASTER,
    RESULTS,
    STUDENT_KEY,
    SUPPLEMENT,
    USERS,
)
from rollbook.sources.tables import read_extract, read_table


def reconcile_roster_keys(
    demographics: DataFrame, supplement: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ids that don't have exactly one row in each roster file, with their row counts and the `issue`."""
    sources = {
        "demographics_rows": demographics,
        "supplement_rows": rename_supplement_key(supplement),
        "user_rows": filter_student_accounts(users),
    }
    counts = (
        union_with_source(
            {name: df.select(*ROSTER_STUDENT_KEY) for name, df in sources.items()},
            "file",
        )
        .groupBy(*ROSTER_STUDENT_KEY)
        .agg(*[F.count_if(F.col("file") == name).alias(name) for name in sources])
    )
    missing_labels = {
        "demographics_rows": "dropped",
        "supplement_rows": "no_supplement",
        "user_rows": "no_user",
    }
    issue = first_match(
        [(F.col(name) == 0, label) for name, label in missing_labels.items()],
        default="repeated",
    )
    return counts.filter(any_of(F.col(name) != 1 for name in sources)).withColumn(
        "issue", issue
    )


def roster_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that the roster job would drop, leave incomplete, or find duplicated."""
    extracts = [
        read_extract(spark, data_dir, layout)
        for layout in (DEMOGRAPHICS, SUPPLEMENT, USERS)
    ]
    return reconcile_roster_keys(*extracts)


def find_orphan_ids(df: DataFrame, master: DataFrame) -> DataFrame:
    """Return the row count and first and last change times of each `student_id` not in `master`, including null.

    Rows are aggregated before the join, so a heavily used placeholder id can't skew it.
    """
    student_stats = df.groupBy("student_id").agg(
        F.count("*").alias("record_count"),
        F.min("last_changed").alias("first_changed"),
        F.max("last_changed").alias("last_changed"),
    )
    return student_stats.join(
        master.select("student_id").distinct(), "student_id", "anti"
    )


def orphan_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report student ids in test results and accommodations that are missing from the student master."""
    master = read_table(spark, data_dir, STUDENT_MASTER)
    orphans = {
        layout.table: find_orphan_ids(read_table(spark, data_dir, layout), master)
        for layout in (RESULTS, ACCOMMODATIONS)
    }
    return union_with_source(orphans, "table_name")


def propose_local_ids(extract: DataFrame, master: DataFrame) -> DataFrame:
    """Propose a replacement for each extract id that has no match in `master` for its district.

    Candidates are master ids that differ only in surrounding spaces and leading zeros. `repaired_id` is set only
    if there is exactly one candidate.
    """
    master_ids = (
        drop_null_rows(master, "local_student_id").select(*STUDENT_KEY).distinct()
    )
    extract_ids = (
        drop_null_rows(extract, "local_student_id")
        .groupBy(*STUDENT_KEY)
        .agg(F.count("*").alias("record_count"))
    )
    normalized_id = bare_id(F.col("local_student_id")).alias("bare")
    candidates = master_ids.groupBy("district", normalized_id).agg(
        F.count("*").alias("found"), F.min("local_student_id").alias("stored_id")
    )
    unmatched_ids = extract_ids.join(master_ids, list(STUDENT_KEY), "anti").select(
        "*", normalized_id
    )
    return lookup(unmatched_ids, candidates, ["district", "bare"]).select(
        *STUDENT_KEY,
        "record_count",
        F.coalesce("found", F.lit(0)).alias("candidate_count"),
        F.when(F.col("found") == 1, F.col("stored_id")).alias("repaired_id"),
    )


def local_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for assessment ids with missing leading zeros or extra spaces."""
    return propose_local_ids(
        read_extract(spark, data_dir, ASSESSMENTS),
        read_table(spark, data_dir, STUDENT_MASTER),
    )
