"""Exact and approximate aggregates of the stored test results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import is_distinct_from, first_match
from rollbook.operators.shaping import drop_null_rows
from rollbook.operators.sketches import merge_sketches, build_sketches_by_key
from rollbook.sources.layouts import STUDENT_MASTER, RESULTS
from rollbook.sources.storage import new_temp_path, publish
from rollbook.sources.tables import read_table

TYPE_YEAR_KEY = ("assessment_type", "test_year")

# A theta sketch retains the 2**14 smallest student ID hashes: at most 128 KiB, for a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14

PERCENTILE_RANKS = (1, 10, 25, 50, 75, 90, 99)
# A KLL sketch of this size retains about 12,000 scores, with a rank error below 0.1 percentage points.
QUANTILE_SKETCH_SIZE = 4000


def with_test_year(results: DataFrame) -> DataFrame:
    """Drop results with a null assessment type or date, and add a `test_year` column."""
    return drop_null_rows(results, "assessment_type", "assessment_date").withColumn(
        "test_year", F.year("assessment_date")
    )


def roll_up_scores(results: DataFrame, master: DataFrame) -> DataFrame:
    """Roll up result count, distinct students and mean score by type, year and district, with subtotals and a grand total.

    `detail_level` is the number of those three columns that a row is grouped by. Results are pre-aggregated per
    student, type and year. Flagging one of those rows per student, and one per student and type, turns the exact
    distinct counts into plain sums.
    """
    per_student = (
        with_test_year(results)
        .groupBy("student_id", *TYPE_YEAR_KEY)
        .agg(
            F.count("*").alias("results"),
            F.count("scale_score").alias("scores"),
            F.sum("scale_score").alias("points"),
        )
    )
    districts = master.groupBy("student_id").agg(F.min("district").alias("district"))
    previous_type = F.lag("assessment_type").over(
        Window.partitionBy("student_id").orderBy("assessment_type")
    )
    enriched = per_student.join(districts, "student_id", "left").withColumn(
        "previous_type", previous_type
    )

    def count_students_if(is_first_row: Column) -> Column:
        return F.count_if(F.col("student_id").isNotNull() & is_first_row)

    rollup_cols = (*TYPE_YEAR_KEY, "district")
    detail_level = len(rollup_cols) - F.bit_count(F.grouping_id())
    student_count = first_match(
        [
            (detail_level == 0, count_students_if(F.col("previous_type").isNull())),
            (
                detail_level == 1,
                count_students_if(
                    is_distinct_from(F.col("previous_type"), F.col("assessment_type"))
                ),
            ),
        ],
        default=F.count("student_id"),
    )
    totals = enriched.rollup(*rollup_cols).agg(
        detail_level.alias("detail_level"),
        F.sum("results").alias("result_count"),
        student_count.alias("student_count"),
        F.try_divide(F.sum("points"), F.sum("scores")).alias("mean_score"),
    )
    return totals.select(
        "detail_level", *rollup_cols, "result_count", "student_count", "mean_score"
    )


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results rolled up by test type, year and district."""
    return roll_up_scores(
        read_table(spark, data_dir, RESULTS),
        read_table(spark, data_dir, STUDENT_MASTER),
    )


def _union_student_sketches() -> Column:
    return F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)


def build_student_sketches(
    results: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Build a `row_count` and a theta `sketch` of student IDs per type and year, merged with any `earlier` summaries.

    A theta sketch depends only on the set of students, not on how the rows were partitioned or loaded.
    """
    valid_results = with_test_year(drop_null_rows(results, "student_id"))
    summaries = build_sketches_by_key(
        valid_results,
        TYPE_YEAR_KEY,
        F.theta_sketch_agg("student_id", SKETCH_LG_NOM_ENTRIES),
        _union_student_sketches(),
    )
    if earlier is None:
        return summaries
    return merge_sketches(
        summaries.unionByName(earlier), TYPE_YEAR_KEY, _union_student_sketches()
    )


def estimate_distinct_students(summaries: DataFrame) -> DataFrame:
    """Estimate distinct students per type and year, plus an all-years row per type with a null `test_year`."""
    return summaries.groupingSets(
        [TYPE_YEAR_KEY, ["assessment_type"]], *TYPE_YEAR_KEY
    ).agg(
        F.sum("row_count").alias("result_count"),
        F.theta_sketch_estimate(_union_student_sketches()).alias("student_estimate"),
    )


def approx_students_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per test type and year, then use the sketches to estimate the number of students tested."""
    summaries = publish(
        build_student_sketches(read_table(spark, data_dir, RESULTS)),
        new_temp_path(spark, "sketches"),
    )
    return estimate_distinct_students(summaries)


def estimate_percentiles(
    results: DataFrame, ranks: Sequence[int] = PERCENTILE_RANKS
) -> DataFrame:
    """Return an observed score near each percentile rank, per type and year. The KLL sketch is non-deterministic."""
    sketches = build_sketches_by_key(
        with_test_year(drop_null_rows(results, "scale_score")),
        TYPE_YEAR_KEY,
        build=F.kll_sketch_agg_bigint("scale_score", QUANTILE_SKETCH_SIZE),
        merge=F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([rank / 100 for rank in ranks])
    )
    score_by_rank = F.map_from_arrays(F.lit(list(ranks)), estimates.cast("array<int>"))
    percentiles = sketches.select(
        "*", F.explode(score_by_rank).alias("percentile_rank", "score_estimate")
    )
    return percentiles.select(
        *TYPE_YEAR_KEY,
        "percentile_rank",
        F.col("row_count").alias("score_count"),
        "score_estimate"
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles per test type and year, as a baseline for validating new files."""
    return estimate_percentiles(read_table(spark, data_dir, RESULTS))
