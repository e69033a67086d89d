"""Episode job: reduce each district's latest snapshot of program episodes to one classified row per student."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF, EPISODE_FILE_MASK, PROCESSED_MARKER
from rollbook.functions import learners
from rollbook.functions.dates import parse_timestamp
from rollbook.functions.logic import is_true
from rollbook.functions.text import matches_glob
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.ordered import forward_fill
from rollbook.operators.reduce import keep_last, record
from rollbook.operators.shaping import (
    columns_except,
    drop_null_rows,
    with_expensive_columns,
)
from rollbook.sources.deliveries import open_inputs
from rollbook.sources.files import FileSet
from rollbook.sources.layouts import EPISODES, STUDENT_KEY
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import TableSource, read_extract, table_path

DELIVERY_KEY = ("district", "modified_at", "file_name")

# Fields taken from the latest episode, which determines the student's status. Exported as `current_<name>`.
CLASSIFICATION_FIELDS = (
    "end_date",
    "years_in_us_schools",
    "elp_designation",
    "parent_permission_code",
)


@dataclass(frozen=True)
class EpisodeOptions:
    """District-configurable options for the episode job."""

    # Report a student's minimum start date instead of the maximum.
    earliest_start: bool = False
    # Compare dates as timestamps, with unparseable ones first. As strings, `9/1/2019` sorts after `10/1/2020`.
    by_calendar: bool = False
    # Forward-fill race within each student, so a null first row doesn't inherit the previous student's value.
    own_race_only: bool = False
    exit_rule: learners.ExitRule = learners.monitoring_status

    def comparable(self, raw_date: Column) -> Column:
        """Return the sort key for a date column, or null if the date is null."""
        if not self.by_calendar:
            return raw_date
        return F.when(
            raw_date.isNotNull(), F.struct(parse_timestamp(raw_date), raw_date)
        )


DEFAULT_OPTIONS = EpisodeOptions()


def list_deliveries(episodes: DataFrame, mask: str = EPISODE_FILE_MASK) -> DataFrame:
    """Return one row per delivery whose file name matches the mask."""
    return (
        episodes.filter(matches_glob(F.col("file_name"), mask))
        .select(*DELIVERY_KEY)
        .distinct()
    )


def delivery_order() -> Column:
    """Return the sort key for a district's deliveries. File names aren't chronological, so they only break ties."""
    return F.struct("modified_at", "file_name")


def get_latest_delivery(
    episodes: DataFrame, mask: str = EPISODE_FILE_MASK
) -> DataFrame:
    """Return the rows of each district's latest delivery whose file name matches the mask."""
    latest_deliveries = keep_last(
        list_deliveries(episodes, mask), ["district"], delivery_order()
    )
    return lookup(
        episodes,
        broadcast_if_small(materialize(latest_deliveries)),
        DELIVERY_KEY,
        "semi",
    )


def latest_episode_order(end: Column) -> Column:
    """Return a sort key that orders episodes by end date, with open episodes last and `row_id` as the tiebreaker."""
    return F.struct(end.isNull().alias("open"), end.alias("end"), "row_id")


def aggregate_episodes(
    delivery: DataFrame, options: EpisodeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reduce to one row per student in a single aggregation. Only rows with a start date count as episodes.

    Pass-through fields come from the student's first episode, or from their first row if they have no episodes.
    `lep_start_date` is the maximum start date by default, and the `current_` columns all come from the episode that
    ends last.
    """
    start = options.comparable(F.col("start_date"))
    end = options.comparable(F.col("end_date"))
    passthrough_cols = columns_except(delivery, *STUDENT_KEY, *EPISODES.loader_columns)
    students = delivery.groupBy(*STUDENT_KEY).agg(
        F.min_by(record(passthrough_cols), F.struct(start.isNull(), "row_id")).alias(
            "first"
        ),
        (F.min_by if options.earliest_start else F.max_by)("start_date", start).alias(
            "lep_start_date"
        ),
        F.max_by(
            record(CLASSIFICATION_FIELDS),
            F.when(start.isNotNull(), latest_episode_order(end)),
        ).alias("deciding"),
    )
    current_cols = [
        F.col("deciding")[name].alias(f"current_{name}")
        for name in CLASSIFICATION_FIELDS
    ]
    return students.select(*STUDENT_KEY, "first.*", "lep_start_date", *current_cols)


def classify_episodes(
    students: DataFrame,
    as_of: datetime,
    exit_rule: learners.ExitRule = learners.monitoring_status,
) -> DataFrame:
    """Add `learner_status` and `final_permission_code` to the aggregated episodes."""
    end = F.col("current_end_date")
    permission_code = F.col("current_parent_permission_code")
    status = learners.derive_episode_status(
        F.col("current_elp_designation"),
        end,
        permission_code,
        exit_rule(F.col("_ended_at"), as_of),
    )
    return (
        students.withColumn("_ended_at", parse_timestamp(end))
        .withColumn("learner_status", status)
        .withColumn(
            "final_permission_code",
            learners.final_permission_code(F.col("learner_status"), permission_code),
        )
        .drop("_ended_at")
    )


def forward_fill_race(
    delivery: DataFrame, options: EpisodeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Forward-fill `race` within each district's file, because districts only populate it when it changes."""
    return forward_fill(
        delivery,
        STUDENT_KEY if options.own_race_only else ["district"],
        {"race": F.col("race")},
    )


def consolidate_episodes(
    delivery: DataFrame, as_of: datetime, options: EpisodeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Forward-fill, aggregate and classify episodes. Expects one delivery per district."""
    return classify_episodes(
        aggregate_episodes(forward_fill_race(delivery, options), options),
        as_of,
        options.exit_rule,
    )


def export_episodes(
    spark: SparkSession,
    episodes: TableSource | FileSet,
    as_of: datetime,
    output: str,
    *,
    mask: str = EPISODE_FILE_MASK,
    options: EpisodeOptions = DEFAULT_OPTIONS,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the job, write CSV partitioned by district to `episodes-processed` under `output`, and return the rows.

    `headers` renames the output columns. Districts whose latest file is invalid are skipped, and the job raises an
    error after exporting the rest.
    """
    inputs = open_inputs(spark, [episodes], [EPISODES], mask)
    consolidated = consolidate_episodes(
        get_latest_delivery(*inputs.extracts, mask), as_of, options
    )
    return inputs.export(consolidated, f"{output}/episodes{PROCESSED_MARKER}", headers)


def episode_consolidation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export each district's latest delivery, and return each student's latest episode and status."""
    exported = export_episodes(
        spark, table_path(data_dir, EPISODES), as_of, new_temp_path(spark, "episodes")
    )
    classification_cols = [
        F.col(f"current_{name}").alias(name) for name in CLASSIFICATION_FIELDS
    ]
    return exported.select(
        *STUDENT_KEY,
        "race",
        "lep_start_date",
        *classification_cols,
        "learner_status",
        "final_permission_code",
    )


def aggregate_by_parsed_dates(delivery: DataFrame) -> DataFrame:
    """Return each student's earliest start and latest episode, comparing dates as timestamps.

    `text_order_wrong` flags students for whom comparing end dates as strings selects a different timestamp.
    """
    timestamp_cols = {
        "start": parse_timestamp(F.col("start_date")),
        "end": parse_timestamp(F.col("end_date")),
    }
    parsed = with_expensive_columns(delivery, timestamp_cols)
    students = (
        drop_null_rows(parsed, "local_student_id", "start")
        .groupBy(*STUDENT_KEY)
        .agg(
            F.min("start").alias("first_start"),
            F.max_by(
                F.struct("end", "parent_permission_code"),
                latest_episode_order(F.col("end")),
            ).alias("last"),
            F.max_by("end", F.when(F.col("end").isNotNull(), F.col("end_date"))).alias(
                "end_by_text"
            ),
        )
    )
    return students.select(
        *STUDENT_KEY,
        "first_start",
        F.col("last.end").alias("last_end"),
        "last.parent_permission_code",
        is_true(F.col("end_by_text") != F.col("last.end")).alias("text_order_wrong"),
    )


def episode_calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each district's latest delivery per student, comparing dates as timestamps."""
    return aggregate_by_parsed_dates(
        get_latest_delivery(read_extract(spark, data_dir, EPISODES))
    )
