"""Find program history held by other districts so that transferred English learners are not missed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.dates import OPEN_END_DATE, timestamp_ntz_literal
from rollbook.operators.joins import flag_matched, lookup
from rollbook.operators.shaping import drop_null_rows, union_all
from rollbook.plans.consolidation.history import summarize_history, drop_remarks
from rollbook.plans.consolidation.roster import (
    ROSTER_LAYOUTS,
    ROSTER_STUDENT_KEY,
    consolidate_roster,
)
from rollbook.sources.layouts import HISTORY, STUDENT_MASTER, STUDENT_KEY
from rollbook.sources.storage import materialize
from rollbook.sources.tables import read_extract, read_table

_STATE_ID_COLUMN = "state_student_id"


def find_transfers(
    roster: DataFrame, master: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return roster students who share a state id with learners in other districts, with the latest-starting match.

    Sources are aggregated by state id and district before the join to students, so a placeholder id shared by
    thousands of students does not cause a join explosion.
    """
    with_valid_ids = drop_null_rows(master, "local_student_id").filter(
        F.col(_STATE_ID_COLUMN) != ""
    )
    student_ids = materialize(
        with_valid_ids.select(*STUDENT_KEY, _STATE_ID_COLUMN).distinct()
    )
    latest_first = F.struct(
        (timestamp_ntz_literal(OPEN_END_DATE) - F.col("last_start")).alias("age"),
        *STUDENT_KEY,
        "first_start",
        "exit_date",
    )
    program_history = drop_null_rows(summaries, "first_start").select(
        *STUDENT_KEY, latest_first.alias("source")
    )
    sources = materialize(lookup(student_ids, program_history, STUDENT_KEY, "inner"))

    matches = lookup(
        student_ids,
        _aggregate_other_districts(student_ids, sources),
        [_STATE_ID_COLUMN, "district"],
        "inner",
    )
    by_student = union_all(
        [matches, _double_count_adjustments(student_ids, sources)]
    ).groupBy(*STUDENT_KEY)
    latest_sources = by_student.agg(F.sum("sources"), F.min("source")).toDF(
        *ROSTER_STUDENT_KEY, "source_count", "source"
    )
    return roster.join(latest_sources, list(ROSTER_STUDENT_KEY)).select(
        *ROSTER_STUDENT_KEY,
        "eb_status",
        "source_count",
        F.col("source.district").alias("source_district"),
        F.col("source.local_student_id").alias("source_local_id"),
        "source.first_start",
        "source.exit_date",
    )


def _aggregate_other_districts(student_ids: DataFrame, sources: DataFrame) -> DataFrame:
    """For each state id and district, return the number of `sources` in all other districts and the latest one."""
    by_district = union_all([student_ids, sources]).groupBy(
        _STATE_ID_COLUMN, "district"
    )
    district_stats = by_district.agg(
        F.count("source").alias("own_count"), F.min("source").alias("own")
    )
    state_id_window = Window.partitionBy(_STATE_ID_COLUMN)
    is_best_district = F.col("best.district") == F.col("district")
    second_best = F.min(F.when(~is_best_district, F.col("own"))).over(state_id_window)
    other_districts = district_stats.withColumn(
        "best", F.min("own").over(state_id_window)
    ).select(
        _STATE_ID_COLUMN,
        "district",
        (F.sum("own_count").over(state_id_window) - F.col("own_count")).alias(
            "sources"
        ),
        F.when(is_best_district, second_best).otherwise(F.col("best")).alias("source"),
    )
    return other_districts.filter(F.col("sources") > 0)


def _double_count_adjustments(student_ids: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a negative `sources` adjustment for each student-source pair that shares more than one state id.

    Such a pair must share an id other than the student's most frequent one. Pairs are joined on those rarer ids and
    only then checked for the most frequent id, which avoids a many-to-many join on a placeholder id.
    """
    multi_id_students = (
        student_ids.groupBy(*STUDENT_KEY).count().filter(F.col("count") > 1)
    )
    multi_id_sources = materialize(
        lookup(sources, multi_id_students, STUDENT_KEY, "semi").select(
            _STATE_ID_COLUMN, "source"
        )
    )
    id_counts = lookup(
        student_ids,
        multi_id_sources.groupBy(_STATE_ID_COLUMN).count(),
        [_STATE_ID_COLUMN],
        "inner",
    )
    most_frequent_ids = id_counts.groupBy(*STUDENT_KEY).agg(
        F.max(F.struct("count", _STATE_ID_COLUMN))[_STATE_ID_COLUMN].alias("commonest")
    )
    rarer_ids = lookup(id_counts, most_frequent_ids, STUDENT_KEY, "inner").filter(
        F.col(_STATE_ID_COLUMN) != F.col("commonest")
    )

    pairs = lookup(rarer_ids, multi_id_sources, [_STATE_ID_COLUMN], "inner").filter(
        "source.district != district"
    )
    pair_counts = (
        pairs.groupBy(*STUDENT_KEY, "source", "commonest")
        .count()
        .withColumnRenamed("commonest", _STATE_ID_COLUMN)
    )
    flagged = flag_matched(
        pair_counts, multi_id_sources, [_STATE_ID_COLUMN, "source"], "shares_commonest"
    )
    return flagged.select(
        *STUDENT_KEY,
        (1 - F.col("count") - F.col("shares_commonest").cast("int")).alias("sources"),
    )


def transfer_history_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every roster student with program history in another district."""
    roster = consolidate_roster(
        *[read_extract(spark, data_dir, layout) for layout in ROSTER_LAYOUTS], as_of
    )
    summaries = summarize_history(drop_remarks(read_extract(spark, data_dir, HISTORY)))
    return find_transfers(
        roster, read_table(spark, data_dir, STUDENT_MASTER), summaries
    )
