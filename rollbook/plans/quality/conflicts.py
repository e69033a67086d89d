"""Data quality checks for conflicting records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import OPEN_END_DATE
from rollbook.functions.logic import all_matches, is_true
from rollbook.operators.joins import lookup
from rollbook.operators.reduce import invert_sort_order
from rollbook.operators.shaping import columns_except, drop_null_rows, union_with_source
from rollbook.plans.consolidation.episodes import get_latest_delivery
from rollbook.plans.timeline import parse_episode_dates
from rollbook.sources.layouts import EPISODES, HISTORY, STUDENT_KEY, SUPPLEMENT
from rollbook.sources.tables import read_extract


def find_supplement_conflicts(supplement: DataFrame) -> DataFrame:
    """Return the first row's value and the conflicting values that deduplication drops, per student and field.

    Partial aggregation emits only each task's distinct values, so duplicate rows don't increase the shuffle size.
    """
    key_columns = ("district", "per_id")
    field_aggregates = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.min_by(name, "row_id").alias("kept_value"),
            F.collect_set(name).alias("sent_values"),
        )
        for name in columns_except(supplement, "row_id", *key_columns)
    ]
    duplicates = (
        drop_null_rows(supplement, "per_id")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("rows"), F.array(*field_aggregates).alias("fields"))
        .filter(F.col("rows") > 1)
    )
    return (
        duplicates.select(*key_columns, F.inline("fields"))
        .withColumn(
            "lost_values",
            F.sort_array(F.array_except("sent_values", F.array("kept_value"))),
        )
        .filter(F.size("lost_values") > 0)
        .drop("sent_values")
    )


def supplement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that the roster job drops by keeping only each student's first supplement row."""
    return find_supplement_conflicts(read_extract(spark, data_dir, SUPPLEMENT))


def find_episode_anomalies(history: DataFrame) -> DataFrame:
    """Return one row per record and anomaly: `end_without_start`, `end_before_start`, `overlap` or `left_open`.

    An episode overlaps if an earlier one, ordered by start date and `row_id`, ends after its start date. It is
    left open if it has no end date although another starts on a later day. Episodes are joined to one aggregate
    row per student and start date, which avoids a pairwise self-join.
    """
    start, end = F.col("start"), F.col("end")
    effective_end = F.coalesce(end, F.lit(OPEN_END_DATE))
    is_valid_range = is_true(start <= effective_end)
    episodes = parse_episode_dates(history)

    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("start")
    start_date_summary = (
        episodes.filter(is_valid_range)
        .groupBy(*STUDENT_KEY, "start")
        .agg(
            F.max(effective_end).alias("reach"),
            F.min(F.when(effective_end > start, F.col("row_id"))).alias(
                "first_lasting"
            ),
        )
        .select(
            *STUDENT_KEY,
            "start",
            "first_lasting",
            (
                F.max("reach").over(
                    student_window.rowsBetween(Window.unboundedPreceding, -1)
                )
                > start
            ).alias("covered"),
            F.lead("start").over(student_window).isNotNull().alias("followed"),
        )
    )
    anomalies = all_matches(
        [
            (start.isNull() & end.isNotNull(), "end_without_start"),
            (end < start, "end_before_start"),
            (
                is_valid_range
                & (F.col("covered") | (F.col("first_lasting") < F.col("row_id"))),
                "overlap",
            ),
            (end.isNull() & F.col("followed"), "left_open"),
        ]
    )
    return lookup(episodes, start_date_summary, [*STUDENT_KEY, "start"]).select(
        "row_id", F.explode(anomalies).alias("anomaly"), *STUDENT_KEY
    )


def history_episode_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history records with date anomalies that would distort a student's exit date."""
    return find_episode_anomalies(read_extract(spark, data_dir, HISTORY))


def find_cross_feed_disagreements(
    supplement: DataFrame, history: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return students who are current learners in one feed but not in another.

    The roster flag comes from the student's first row and the history flag from their last. The episode flag is
    true if the latest delivery has any open episode with a learner designation. A flag is null if the student
    is missing from that feed.
    """
    has_learner_status = is_true(F.col("lep_status") == "1")
    is_open_episode = is_true(
        (F.col("elp_designation") == "Y")
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNull()
    )
    # Per feed: its DataFrame, the learner predicate, and a sort key whose maximum selects the row to use.
    feeds = {
        "roster_learner": (
            supplement.withColumnRenamed("per_id", "local_student_id"),
            has_learner_status,
            invert_sort_order("row_id"),
        ),
        "history_learner": (history, has_learner_status, F.col("row_id")),
        "episode_learner": (
            get_latest_delivery(episodes),
            is_open_episode,
            is_open_episode.cast("bigint"),
        ),
    }
    status_dfs = {
        flag: drop_null_rows(df, "local_student_id").select(
            *STUDENT_KEY, is_learner.alias("learner"), sort_key.alias("order")
        )
        for flag, (df, is_learner, sort_key) in feeds.items()
    }
    students = (
        union_with_source(status_dfs, "flag")
        .groupBy(*STUDENT_KEY)
        .agg(
            *[
                F.max_by(
                    "learner", F.when(F.col("flag") == flag, F.col("order"))
                ).alias(flag)
                for flag in feeds
            ]
        )
    )
    return students.filter(F.greatest(*feeds) & ~F.least(*feeds))


def cross_feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report students whose learner status is inconsistent across a district's three feeds."""
    return find_cross_feed_disagreements(
        *[
            read_extract(spark, data_dir, layout)
            for layout in (SUPPLEMENT, HISTORY, EPISODES)
        ]
    )
