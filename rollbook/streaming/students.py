"""Per-student tables, updated incrementally from streams of history records and episode snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import EPISODE_FILE_MASK
from rollbook.functions.text import matches_glob
from rollbook.operators.joins import lookup, semi_join
from rollbook.operators.reduce import keep_last
from rollbook.operators.shaping import drop_null_rows, union_all
from rollbook.plans.consolidation.episodes import DELIVERY_KEY, delivery_order
from rollbook.plans.consolidation.history import with_typed_dates
from rollbook.plans.timeline import final_exit_date
from rollbook.sources.layouts import EPISODES, HISTORY, STUDENT_KEY
from rollbook.sources.storage import new_temp_path
from rollbook.streaming.runner import Arrivals, RunningStream, cached
from rollbook.streaming.sinks import UpsertSink

# Number of district buckets in the current-students table. It cannot be changed for an existing table.
DISTRICT_BUCKETS = 256


def start_history_summary(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> RunningStream:
    """Start a stream that upserts one row per changed student into the `summary` table under `output`.

    The state holds each student's latest start and end dates, so a later re-entry clears the exit date.
    """
    summary_df = (
        with_typed_dates(
            drop_null_rows(arrivals.read(spark, HISTORY), "local_student_id")
        )
        .groupBy(*STUDENT_KEY)
        .agg(
            F.max("row_id").alias("last_row_id"),
            F.max_by("lep_status", "row_id").alias("lep_status"),
            F.max_by("parent_permission_codes", "row_id").alias(
                "parent_permission_codes"
            ),
            F.count("*").alias("record_count"),
            F.min("first_entry_dt").alias("entry_date"),
            F.min("lep_start_date").alias("first_start"),
            final_exit_date(F.col("lep_start_date"), F.col("lep_end_date")).alias(
                "exit_date"
            ),
        )
    )
    sink = UpsertSink(f"{output}/summary", summary_df.schema, STUDENT_KEY)
    return RunningStream(
        arrivals.start(summary_df, output, sink.apply), lambda: sink.read(spark)
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full program history and return the resulting summary table."""
    arrivals = Arrivals.of_table(data_dir, HISTORY)
    return start_history_summary(
        spark, arrivals, new_temp_path(spark, "history-summary")
    ).finish()


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Aggregate by student and delivery. Input rows may be single records or previous aggregates."""
    return partials_df.groupBy(*STUDENT_KEY, "file_name", "modified_at").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("open_episodes").alias("open_episodes"),
        F.max_by("elp_designation", "last_row_id").alias("elp_designation"),
        F.max("last_row_id").alias("last_row_id"),
    )


def start_current_episodes(
    spark: SparkSession, arrivals: Arrivals, output: str, mask: str = EPISODE_FILE_MASK
) -> RunningStream:
    """Start a stream that syncs the `students` table under `output` with each district's latest delivery.

    A delivery may span micro-batches. A newer delivery deletes students missing from it, and an older one is
    ignored. Records with a null student ID also count when determining the latest delivery, so they are stored
    as a single row that is filtered out on read.
    """
    is_open = F.col("start_date").isNotNull() & F.col("end_date").isNull()
    partials_df = (
        arrivals.read(spark, EPISODES)
        .filter(matches_glob(F.col("file_name"), mask))
        .withColumns(
            {
                "record_count": F.lit(1),
                "open_episodes": is_open.cast("int"),
                "last_row_id": F.col("row_id"),
            }
        )
        .select(
            *DELIVERY_KEY,
            "local_student_id",
            "record_count",
            "open_episodes",
            "elp_designation",
            "last_row_id",
        )
    )
    sink = UpsertSink(
        f"{output}/students",
        _merge_partial_aggregates(partials_df).schema,
        STUDENT_KEY,
        buckets=DISTRICT_BUCKETS,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_merge_partial_aggregates(batch_df)) as incoming_df:
            existing_df = semi_join(
                sink.read(spark, touched_by=incoming_df), incoming_df, ["district"]
            )
            combined_df = union_all([incoming_df, existing_df])
            latest_deliveries_df = keep_last(
                combined_df.select(*DELIVERY_KEY), ["district"], delivery_order()
            )
            upserts_df = _merge_partial_aggregates(
                lookup(combined_df, latest_deliveries_df, DELIVERY_KEY, "semi")
            )
            sink.apply(
                upserts_df,
                batch_id,
                deletes=lookup(existing_df, latest_deliveries_df, DELIVERY_KEY, "anti"),
            )

    query = arrivals.start(partials_df, output, merge_batch)
    return RunningStream(
        query,
        lambda: drop_null_rows(sink.read(spark), "local_student_id").drop(
            "last_row_id"
        ),
    )


def stream_current_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all episode snapshots and return each district's current students."""
    arrivals = Arrivals.of_table(data_dir, EPISODES)
    return start_current_episodes(
        spark, arrivals, new_temp_path(spark, "current-episodes")
    ).finish()
