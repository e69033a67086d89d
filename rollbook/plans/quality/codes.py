"""Data profiling for the values that districts send."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.dates import timestamp_ntz_literal, parse_timestamp
from rollbook.functions.learners import DENIAL_CODE, ROSTER_STATUSES
from rollbook.functions.logic import any_of, is_distinct_from, first_match
from rollbook.operators.shaping import unpivot_fields, union_with_source
from rollbook.plans.consolidation.assessments import RANKED_LEVELS
from rollbook.plans.consolidation.history import HISTORY_DATE_FIELDS
from rollbook.sources.layouts import (
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    STUDENTS,
    SUPPLEMENT,
)
from rollbook.sources.tables import read_extract

# Codes recognized by the classification rules, by extract and field.
KNOWN_CODES = (
    (SUPPLEMENT, {"lep_status": tuple(ROSTER_STATUSES), "iep": ("Yes", "No")}),
    (STUDENTS, {"dyslexia_identified": ("Yes", "No")}),
    (HISTORY, {"lep_status": ("0", "1"), "refused_services": ("TRUE", "FALSE")}),
    (EPISODES, {"elp_designation": ("Y", "N")}),
    (ASSESSMENTS, {"oral_prof_level": tuple(RANKED_LEVELS)}),
)

# Date fields read by the jobs, by extract.
DATE_FIELDS = (
    (SUPPLEMENT, ("date_enrolled_district",)),
    (HISTORY, HISTORY_DATE_FIELDS),
    (EPISODES, ("start_date", "end_date")),
    (ASSESSMENTS, ("oral_test_date",)),
)


def count_rule_hits(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """For each district and rule, count the rows that match the rule and the rows for which it is the first match.

    All counts come from a single aggregation, and only the district totals are exploded into rows.
    """
    numbered_rules = list(enumerate(rules, 1))
    with_first_match = df.withColumn(
        "_deciding", first_match([(rule, number) for number, rule in numbered_rules])
    )
    hit_counts = [
        F.struct(
            F.lit(number).alias("rule_no"),
            F.count_if(rule).alias("matched_rows"),
            F.count_if(F.col("_deciding") == number).alias("decided_rows"),
        )
        for number, rule in numbered_rules
    ]
    return (
        with_first_match.groupBy("district")
        .agg(F.array(*hit_counts).alias("hits"))
        .select("district", F.inline("hits"))
    )


def roster_status_rules() -> list[Column]:
    """Return the roster status rules as given to districts: learner, denial, never assessed, other codes, default."""
    status = F.col("lep_status")
    permission = F.col("parent_permission_code")
    learner_code, *other_codes = ROSTER_STATUSES
    return [
        (status == learner_code) & is_distinct_from(permission, DENIAL_CODE),
        permission == DENIAL_CODE,
        status.isNull(),
        *(status == code for code in other_codes),
        F.lit(True),
    ]


def status_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each roster status rule matches and how often it is the first match."""
    return count_rule_hits(
        read_extract(spark, data_dir, SUPPLEMENT), roster_status_rules()
    )


def find_unknown_codes(
    extract: DataFrame, known_codes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each field and district, return the codes not in `known_codes`, with their count and first row id."""
    is_unknown = any_of(
        (F.col("field_name") == name) & ~F.col("value").isin(*codes)
        for name, codes in known_codes.items()
    )
    return (
        unpivot_fields(extract, list(known_codes))
        .filter(is_unknown)
        .groupBy("field_name", "district", F.col("value").alias("code_value"))
        .agg(F.count("*").alias("record_count"), F.min("row_id").alias("first_row_id"))
    )


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the codes in all extracts that no classification rule recognizes."""
    reports = {
        layout.table: find_unknown_codes(
            read_extract(spark, data_dir, layout), known_codes
        )
        for layout, known_codes in KNOWN_CODES
    }
    return union_with_source(reports, "table_name")


def count_date_formats(
    extract: DataFrame, fields: Sequence[str], as_of: datetime
) -> DataFrame:
    """For each date field and district, return counts by format, the count after `as_of`, and the date range."""
    raw_value = F.col("value")
    parsed = F.col("parsed")
    return (
        unpivot_fields(extract, fields)
        .withColumn("parsed", parse_timestamp(raw_value))
        .groupBy("field_name", "district")
        .agg(
            F.count_if(raw_value.isNull()).alias("missing_count"),
            F.count_if(parsed.isNotNull() & raw_value.contains("-")).alias("iso_count"),
            F.count_if(parsed.isNotNull() & raw_value.contains("/")).alias("us_count"),
            F.count_if(parsed.isNull() & raw_value.isNotNull()).alias(
                "unreadable_count"
            ),
            F.count_if(parsed > timestamp_ntz_literal(as_of)).alias("future_count"),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )
    )


def date_format_census(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the formats each district uses for the date fields that the jobs read."""
    reports = {
        layout.table: count_date_formats(
            read_extract(spark, data_dir, layout), fields, as_of
        )
        for layout, fields in DATE_FIELDS
    }
    return union_with_source(reports, "table_name")


def profile_fields(extract: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the exact null count, distinct count, maximum length and most frequent value per district and field."""
    value, row_count = F.col("value"), F.col("rows")
    return (
        unpivot_fields(extract, fields)
        .groupBy("district", "field_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("district", "field_name")
        .agg(
            F.sum(row_count).alias("record_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))[
                "value"
            ].alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def student_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in each district's student file."""
    return profile_fields(read_extract(spark, data_dir, STUDENTS), STUDENTS.fields)
