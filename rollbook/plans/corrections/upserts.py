"""Upsert district extracts into the stored tables.

The published table's `change_kind` column records what the upsert did to each row: `inserted`, `updated` or
`unchanged`. The next upsert overwrites that column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_timestamp
from rollbook.functions.logic import any_of, is_distinct_from, first_match, is_true
from rollbook.functions.text import whole_score
from rollbook.operators.changes import update_where
from rollbook.operators.joins import lookup, anti_join
from rollbook.operators.ordered import add_global_row_number
from rollbook.operators.reduce import keep_first, keep_last, record
from rollbook.operators.shaping import drop_null_rows, union_all
from rollbook.plans.consolidation.assessments import filter_unprocessed
from rollbook.plans.consolidation.history import ACTIVE_STATUS
from rollbook.plans.corrections.rewrite import (
    CorrectionResult,
    write_backup,
    publish_table,
)
from rollbook.plans.corrections.tickets import TEST_KEY
from rollbook.sources.layouts import (
    ASSESSMENTS,
    STUDENT_MASTER,
    RESULTS,
    STUDENT_KEY,
    STUDENTS,
)
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import read_extract, read_table

ORAL_TEST_TYPE = 90
IMPORT_EDITOR = "import"


@dataclass(frozen=True)
class UpsertSpec:
    """Configuration for upserting a source with one row per key into a target table.

    Matched target rows are updated with the source's non-null `fields`. Unmatched source rows are inserted and
    assigned sequential ids after the current maximum, in `row_id` order.
    """

    keys: Sequence[str]
    fields: Sequence[str]
    id_column: str
    # Constant column values to set on every updated or inserted row.
    stamps: Mapping[str, str]

    def run(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        output: str,
        scope: Column | None = None,
    ) -> CorrectionResult:
        """Back up the rows to be updated and publish the merged table.

        Pass `scope` if the source can match only a subset of the target. Rows outside it are copied without a join.
        """
        target_df = target_df.drop("change_kind")
        source_df = materialize(source_df)
        in_scope = F.lit(True) if scope is None else is_true(scope)
        updates_df = source_df.select(*self.keys, record(self.fields).alias("_offer"))
        joined_df = union_all(
            [
                lookup(target_df.filter(in_scope), updates_df, self.keys),
                target_df.filter(~in_scope),
            ]
        )

        merged_values = {
            name: F.coalesce(F.col("_offer")[name], name) for name in self.fields
        }
        is_changed = any_of(
            is_distinct_from(value, F.col(name))
            for name, value in merged_values.items()
        )
        backup_df = write_backup(
            joined_df.filter(is_changed).select(*target_df.columns), output
        )
        labeled_df = joined_df.withColumn("change_kind", F.lit("unchanged"))
        updated_df = update_where(
            labeled_df,
            is_changed,
            {**merged_values, **self.stamps, "change_kind": "updated"},
        ).drop("_offer")

        target_count, max_id = target_df.agg(
            F.count("*"), F.max(self.id_column)
        ).first()
        inserted_df = self._as_inserted(
            anti_join(source_df, target_df.filter(in_scope), self.keys), max_id or 0
        )
        return CorrectionResult(
            publish_table(
                union_all([updated_df, inserted_df]),
                output,
                target_count + inserted_df.count(),
            ),
            backup_df,
        )

    def _as_inserted(self, unmatched_df: DataFrame, max_id: int) -> DataFrame:
        literal_cols = [
            F.lit(value).alias(name)
            for name, value in {**self.stamps, "change_kind": "inserted"}.items()
        ]
        new_id = (F.col("rank") + max_id).alias(self.id_column)
        return add_global_row_number(unmatched_df, ["row_id"], "rank").select(
            new_id, *self.keys, *self.fields, *literal_cols
        )


STUDENT_UPSERT = UpsertSpec(
    STUDENT_KEY,
    ("given_name", "family_name", "student_active"),
    "student_id",
    stamps={},
)
RESULT_UPSERT = UpsertSpec(
    TEST_KEY, ("scale_score",), "result_id", stamps={"last_changed_by": IMPORT_EDITOR}
)


def upsert_students(
    master: DataFrame, students: DataFrame, output: str
) -> CorrectionResult:
    """Update names and the active flag from each student's first row in the student files, and insert new students."""
    source_df = drop_null_rows(students, "local_student_id").select(
        "row_id",
        *STUDENT_KEY,
        F.col("first_name").alias("given_name"),
        F.col("last_name").alias("family_name"),
        (F.col("student_status") == ACTIVE_STATUS).cast("int").alias("student_active"),
    )
    return STUDENT_UPSERT.run(master, keep_first(source_df, STUDENT_KEY), output)


def student_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all student files and return the updated student master table."""
    master = read_table(spark, data_dir, STUDENT_MASTER)
    students = read_extract(spark, data_dir, STUDENTS)
    return upsert_students(
        master, students, new_temp_path(spark, "student-upsert")
    ).table


def with_result_columns(assessments: DataFrame, master: DataFrame) -> DataFrame:
    """Add the results table's columns to oral test records, plus a rejection `reason` for invalid records."""
    student_ids_df = master.groupBy(*STUDENT_KEY).agg(
        F.min("student_id").alias("student_id")
    )
    parsed_df = lookup(assessments, student_ids_df, STUDENT_KEY).withColumns(
        {
            "assessment_date": parse_timestamp(F.col("oral_test_date")),
            "assessment_type": F.lit(ORAL_TEST_TYPE),
            "scale_score": whole_score(F.col("oral_scaled_score")),
        }
    )
    reason_by_column = {
        "local_student_id": "missing_id",
        "assessment_date": "bad_date",
        "scale_score": "bad_score",
        "student_id": "unknown_student",
    }
    return parsed_df.withColumn(
        "reason",
        first_match(
            [
                (F.col(name).isNull(), reason)
                for name, reason in reason_by_column.items()
            ]
        ),
    )


def upsert_oral_results(
    results: DataFrame, assessments: DataFrame, master: DataFrame, output: str
) -> CorrectionResult:
    """Upsert the unprocessed oral test files, updating the scores of existing tests and inserting new ones.

    Records are deduplicated by test, keeping the last row from the most recently modified file. Invalid records
    are written to `quarantine` under `output` with their rejection reason.
    """
    records_df = materialize(
        with_result_columns(filter_unprocessed(assessments), master)
    )
    publish(
        drop_null_rows(records_df, "reason").select(*assessments.columns, "reason"),
        f"{output}/quarantine",
    )
    valid_df = records_df.filter(F.col("reason").isNull()).select(
        "row_id", "modified_at", *TEST_KEY, "scale_score"
    )
    latest_df = keep_last(valid_df, TEST_KEY, F.struct("modified_at", "row_id"))
    return RESULT_UPSERT.run(
        results, latest_df, output, scope=F.col("assessment_type") == ORAL_TEST_TYPE
    )


def assessment_result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all unprocessed oral test files and return the updated results table."""
    results = read_table(spark, data_dir, RESULTS)
    master = read_table(spark, data_dir, STUDENT_MASTER)
    assessments = read_extract(spark, data_dir, ASSESSMENTS)
    correction = upsert_oral_results(
        results, assessments, master, new_temp_path(spark, "result-upsert")
    )
    return correction.table.drop("last_changed")
