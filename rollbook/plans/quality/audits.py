"""Spot checks: detect placeholder ids by frequency and draw samples for manual review."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup
from rollbook.operators.reduce import keep_first
from rollbook.operators.shaping import drop_null_rows, union_with_source
from rollbook.operators.sketches import build_sketches_by_key
from rollbook.sources.layouts import (
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    STUDENT_KEY,
    SUPPLEMENT,
)
from rollbook.sources.tables import read_extract

PLACEHOLDER_SHARE = 0.003
PLACEHOLDER_TOLERANCE = 0.001
# The error of a frequent-items sketch with m counters is less than this factor times row_count / m.
_SKETCH_ERROR_FACTOR = 3.5

AUDIT_SAMPLE_SIZE = 5


def find_frequent_students(
    extracts: Mapping[str, DataFrame],
    min_share: float = PLACEHOLDER_SHARE,
    tolerance: float = PLACEHOLDER_TOLERANCE,
) -> DataFrame:
    """For each `table_name`, return students with roughly `min_share` of its rows or more, with a `row_estimate`.

    The estimation error is at most `tolerance` times the row count. Each task emits one fixed-size sketch, so the
    ids themselves are never shuffled.
    """
    max_items = ceil(1 / (min_share - tolerance))
    num_counters = max(max_items, ceil(_SKETCH_ERROR_FACTOR / tolerance))
    key_json = F.to_json(F.array(*STUDENT_KEY)).alias("student")
    ids_by_table = {
        table: drop_null_rows(df, "local_student_id").select(key_json)
        for table, df in extracts.items()
    }
    sketches = build_sketches_by_key(
        union_with_source(ids_by_table, "table_name"),
        ["table_name"],
        build=F.expr(f"approx_top_k_accumulate(student, {num_counters})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {num_counters})"),
    )
    top_items = sketches.select(
        "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})"))
    )
    key_columns = [
        F.from_json("item", "array<string>")[index].alias(name)
        for index, name in enumerate(STUDENT_KEY)
    ]
    frequent_items = top_items.filter(F.col("count") >= min_share * F.col("row_count"))
    return frequent_items.select(
        "table_name", *key_columns, F.col("count").alias("row_estimate")
    )


def approx_placeholder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder ids whose records the jobs would incorrectly merge into a single student."""
    layouts = (HISTORY, EPISODES, ASSESSMENTS)
    return find_frequent_students(
        {layout.table: read_extract(spark, data_dir, layout) for layout in layouts}
    )


def sample_by_status(
    supplement: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` students per district and status code, with the `stratum_size`.

    Students are ranked by a seeded hash of their id, so the sample does not depend on row order. Spark keeps only
    each stratum's top-ranked rows in each task before the shuffle.
    """
    student_key = ("district", "per_id")
    stratum_key = ("district", "lep_status")
    population = keep_first(
        drop_null_rows(supplement, "per_id").select(
            *student_key, "row_id", "lep_status"
        ),
        student_key,
    )
    stratum_window = Window.partitionBy(*stratum_key).orderBy(
        F.xxhash64(F.lit(seed), *student_key), "per_id"
    )
    sampled = (
        population.withColumn("_draw", F.row_number().over(stratum_window))
        .filter(F.col("_draw") <= sample_size)
        .drop("_draw")
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    return lookup(sampled, stratum_sizes, stratum_key, nulls_match=True)


def status_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of students whose status should be verified against paper records."""
    return sample_by_status(read_extract(spark, data_dir, SUPPLEMENT))
