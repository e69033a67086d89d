"""Merge duplicate student records and atomically retire the old ids from all three stored tables.

Each table's backup is written to the output directory under the table's name. The `tables` directory, which holds all
three new versions, is committed last with a single rename, and only if the written tables pass validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_distinct_from
from rollbook.operators.joins import broadcast_if_small, lookup, semi_join
from rollbook.operators.reduce import record
from rollbook.operators.shaping import columns_except, union_all
from rollbook.plans.corrections.duplicates import merged_results, resolve_survivor_ids
from rollbook.plans.corrections.rewrite import write_backup, check_count
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    STUDENT_MASTER,
    RESULTS,
    CORRECTION_REQUESTS,
)
from rollbook.sources.storage import literal_path, materialize, new_temp_path, staged
from rollbook.sources.tables import read_table, table_path

_NULL_IF_EMPTY = ("local_student_id", "state_student_id", "given_name", "family_name")


def merge_student_records(master: DataFrame, survivor_ids: DataFrame) -> DataFrame:
    """Return one row per survivor id, with a `merged_ids` count and a `changed` flag.

    Each field takes the minimum non-null value from the survivor's own rows, falling back to the lowest retired id
    that has a value. The local id must come from the selected district, and a student is active if any of their rows
    is active. `changed` is true if several rows were merged or the result differs from the single stored row.
    """

    def min_ranked_value(name: str) -> Column:
        value = F.nullif(name, F.lit("")) if name in _NULL_IF_EMPTY else F.col(name)
        ranked = F.struct(
            F.isnotnull("survivor_id").alias("retired"),
            "student_id",
            value.alias("value"),
        )
        return F.min(F.when(value.isNotNull(), ranked)).alias(name)

    fields = columns_except(master, "student_id", "student_active")
    resolved = lookup(master, survivor_ids, ["student_id"]).withColumn(
        "owner", F.coalesce("survivor_id", "student_id")
    )
    active_agg = F.max("student_active").alias("student_active")
    per_id = resolved.groupBy(
        "owner", "student_id", F.col("district").alias("own_district")
    ).agg(
        *map(min_ranked_value, fields),
        active_agg,
        F.count("*").alias("rows"),
        F.min(record(master.columns)).alias("stored"),
    )
    summary_aggs = [
        active_agg,
        F.sum("rows").alias("rows"),
        F.min("stored").alias("stored"),
    ]
    per_district = per_id.groupBy("owner", "own_district").agg(
        *[F.min(name).alias(name) for name in fields], *summary_aggs
    )
    field_aggs = {name: F.min(name) for name in fields} | {
        "local_student_id": F.min_by("local_student_id", "district")
    }
    per_survivor = per_district.groupBy("owner").agg(
        *[field_aggs[name]["value"].alias(name) for name in fields], *summary_aggs
    )

    id_counts = per_id.groupBy("owner").agg(
        F.count_distinct("student_id").alias("merged_ids")
    )
    is_changed = (F.col("rows") > 1) | is_distinct_from(
        F.col("stored"), record(master.columns)
    )
    students = per_survivor.join(id_counts, "owner").withColumnRenamed(
        "owner", "student_id"
    )
    return students.select(*master.columns, "merged_ids", is_changed.alias("changed"))


def merge_students(
    master: DataFrame,
    results: DataFrame,
    accommodations: DataFrame,
    tickets: DataFrame,
    output: str,
) -> DataFrame:
    """Atomically replace the ids retired by reassignment tickets with their survivor ids in all three stored tables.

    `<output>/tables` can be used as a data directory. Returns its student table with `merged_ids` and each student's
    row counts in the other two tables.
    """
    spark = master.sparkSession
    survivor_ids = broadcast_if_small(resolve_survivor_ids(tickets))

    def with_resolved_id(df: DataFrame) -> DataFrame:
        return lookup(df, survivor_ids, ["student_id"]).withColumn(
            "owner", F.coalesce("survivor_id", "student_id")
        )

    def read_tables(base_dir: str) -> list[DataFrame]:
        return [
            spark.read.parquet(literal_path(table_path(base_dir, table)))
            for table, _, _ in new_versions
        ]

    students = materialize(merge_student_records(master, survivor_ids))
    changed_ids = students.filter("changed").select(F.col("student_id").alias("owner"))
    master_backup = write_backup(
        semi_join(with_resolved_id(master), changed_ids, ["owner"]).drop("owner"),
        f"{output}/{STUDENT_MASTER.table}",
    )
    write_backup(
        lookup(accommodations, survivor_ids, ["student_id"], "inner"),
        f"{output}/{ACCOMMODATIONS.table}",
    )
    results_correction, expected_result_rows = merged_results(
        results, survivor_ids, f"{output}/{RESULTS.table}"
    )
    reassigned_accommodations = with_resolved_id(accommodations).withColumn(
        "student_id", F.col("owner")
    )
    new_versions = [
        (
            STUDENT_MASTER,
            students.select(*master.columns),
            master.count() - master_backup.count() + changed_ids.count(),
        ),
        (RESULTS, results_correction.table, expected_result_rows),
        (
            ACCOMMODATIONS,
            reassigned_accommodations.select(*accommodations.columns),
            accommodations.count(),
        ),
    ]

    with staged(spark, f"{output}/tables") as staging_dir:
        for table, df, _ in new_versions:
            df.write.parquet(table_path(staging_dir, table))
        for (table, _, expected_rows), written in zip(
            new_versions, read_tables(staging_dir), strict=True
        ):
            actual_rows, retired_count = (
                with_resolved_id(written)
                .agg(F.count("*"), F.count("survivor_id"))
                .first()
            )
            check_count(f"rows in {table.table}", actual_rows, expected_rows)
            check_count(f"retired ids in {table.table}", retired_count, 0)

    published_master, *child_tables = read_tables(f"{output}/tables")
    count_columns = ("result_count", "accommodation_count")
    tagged_rows = [
        df.select("student_id", F.lit(1).alias(name))
        for df, name in zip(child_tables, count_columns, strict=True)
    ]
    grouped = union_all(
        [students.select("student_id", "merged_ids"), *tagged_rows]
    ).groupBy("student_id")
    counts = grouped.agg(
        F.max("merged_ids").alias("merged_ids"),
        *[F.count(name).alias(name) for name in count_columns],
    )
    return published_master.join(counts, "student_id")


def student_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all duplicate students, and return the student table with result and accommodation counts."""
    inputs = [
        read_table(spark, data_dir, table)
        for table in (STUDENT_MASTER, RESULTS, ACCOMMODATIONS, CORRECTION_REQUESTS)
    ]
    return merge_students(*inputs, new_temp_path(spark, "merged-students"))
