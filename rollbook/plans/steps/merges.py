"""Intermediate join and union results of the jobs, before classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.learners import valid_years
from rollbook.operators.joins import (
    join_group_aggregates,
    semi_join,
    anti_join,
    salted_join,
    suffix_overlapping_columns,
)
from rollbook.operators.reduce import priority_union
from rollbook.operators.shaping import split_on_null, union_all, union_with_source
from rollbook.plans.consolidation.episodes import get_latest_delivery
from rollbook.plans.consolidation.history import with_typed_dates
from rollbook.plans.consolidation.roster import (
    ROSTER_STUDENT_KEY,
    rename_supplement_key,
    merge_roster,
    filter_student_accounts,
)
from rollbook.plans.corrections.purge import filter_inactive_students, purge_preview
from rollbook.plans.records.directory import directory_sources
from rollbook.sources import layouts
from rollbook.sources.layouts import STUDENT_KEY
from rollbook.sources.tables import read_extract, read_table


def _join_to_demographics(
    spark: SparkSession, data_dir: str, other: DataFrame
) -> DataFrame:
    left, right = suffix_overlapping_columns(
        read_extract(spark, data_dir, layouts.DEMOGRAPHICS), other, ROSTER_STUDENT_KEY
    )
    return salted_join(left, right, ROSTER_STUDENT_KEY, "row_id_y", nulls_match=True)


def demographics_with_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each demographics row to all matching supplement rows, not just the first."""
    return _join_to_demographics(
        spark,
        data_dir,
        rename_supplement_key(read_extract(spark, data_dir, layouts.SUPPLEMENT)),
    )


def demographics_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each demographics row to all matching student accounts, keeping the record status from both files."""
    return _join_to_demographics(
        spark,
        data_dir,
        filter_student_accounts(read_extract(spark, data_dir, layouts.USERS)),
    )


def merged_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns that the roster job merges from its three input files."""
    input_layouts = (layouts.DEMOGRAPHICS, layouts.SUPPLEMENT, layouts.USERS)
    return merge_roster(
        *[read_extract(spark, data_dir, layout) for layout in input_layouts]
    )


def history_with_school_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history record with the student's maximum years in US schools and earliest school entry date."""
    aggregations = {
        "max_years": (F.max, valid_years(F.col("years_in_us_schools"))),
        "entry_date": (F.min, F.col("first_entry_dt")),
    }
    history = with_typed_dates(read_extract(spark, data_dir, layouts.HISTORY))
    return join_group_aggregates(history, STUDENT_KEY, aggregations).select(
        "row_id", *aggregations
    )


def previewed_accommodations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purge preview with only the columns of the accommodations table."""
    return purge_preview(spark, data_dir).drop("district")


def accommodations_by_purge_eligibility(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Label each accommodation `purgeable` if its student is inactive, and `protected` otherwise."""
    accommodations = read_table(spark, data_dir, layouts.ACCOMMODATIONS)
    inactive_students = filter_inactive_students(
        read_table(spark, data_dir, layouts.STUDENT_MASTER)
    )
    by_eligibility = {
        "purgeable": semi_join(accommodations, inactive_students, ["student_id"]),
        "protected": anti_join(accommodations, inactive_students, ["student_id"]),
    }
    return union_with_source(by_eligibility, "side")


def directory_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all candidate rows for the student directory, before deduplication."""
    input_layouts = (layouts.STUDENTS, layouts.USERS, layouts.EPISODES)
    return union_all(
        directory_sources(
            *[read_extract(spark, data_dir, layout) for layout in input_layouts]
        )
    )


def passthrough_episode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row the episode job takes pass-through columns from: a student's first episode, else their first row."""
    latest_delivery = get_latest_delivery(
        read_extract(spark, data_dir, layouts.EPISODES)
    )
    return priority_union(split_on_null(latest_delivery, "start_date"), STUDENT_KEY)
