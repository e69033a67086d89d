"""Streaming jobs that monitor accommodation changes for erroneous edits and apply incoming purge tickets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import floor_to_interval
from rollbook.operators.intervals import merge_intervals
from rollbook.operators.joins import lookup, semi_join
from rollbook.operators.reduce import earliest
from rollbook.operators.shaping import drop_null_rows, union_all
from rollbook.plans.corrections.purge import (
    filter_inactive_students,
    find_rows_to_purge,
)
from rollbook.plans.corrections.tickets import filter_by_kind
from rollbook.sources.layouts import ACCOMMODATIONS, STUDENT_MASTER, CORRECTION_REQUESTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_table
from rollbook.streaming.runner import Arrivals, RunningStream, cached
from rollbook.streaming.sinks import AppendSink, UpsertSink

ALERT_EDIT_THRESHOLD = 3
ALERT_WINDOW_KEY = ("district", "accommodation_code", "window_start")

SESSION_GAP_MINUTES = 30
EDITOR_KEY = ("last_changed_by",)
SESSION_KEY = (*EDITOR_KEY, "session_start")


def _aggregate_edits(
    edits: DataFrame, keys: Sequence[str] = ALERT_WINDOW_KEY
) -> DataFrame:
    return edits.groupBy(*keys).agg(
        F.sum("edit_count").alias("edit_count"),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
    )


def inactive_students(master: DataFrame) -> DataFrame:
    """Return one row per student with an inactive master record, using the minimum `district` of those records."""
    return (
        filter_inactive_students(master)
        .groupBy("student_id")
        .agg(F.min("district").alias("district"))
    )


def count_inactive_edits(changes: DataFrame, inactive: DataFrame) -> DataFrame:
    """Count edits for `inactive_students` by district, accommodation and clock hour.

    Edits are pre-aggregated per student to limit join skew: a catch-all student ID yields only a few rows per hour.
    """
    edit_time = F.col("last_changed")
    edits = drop_null_rows(changes, "last_changed", "accommodation_code").withColumns(
        {
            "window_start": floor_to_interval(edit_time, 60),
            "edit_count": F.lit(1),
            "first_edit": edit_time,
            "last_edit": edit_time,
        }
    )
    student_counts = _aggregate_edits(
        edits, ["student_id", "accommodation_code", "window_start"]
    )
    return _aggregate_edits(lookup(student_counts, inactive, ["student_id"], "inner"))


def start_edit_alerts(
    spark: SparkSession,
    arrivals: Arrivals,
    master: DataFrame,
    output: str,
    min_edits: int = ALERT_EDIT_THRESHOLD,
) -> RunningStream:
    """Upsert hourly windows with at least `min_edits` edits for inactive students into `alerts` under `output`.

    The `hours` table holds counts for all windows, since a late edit may push one over the threshold.
    """
    changes = arrivals.read(spark, ACCOMMODATIONS).select(
        "student_id", "accommodation_code", "last_changed"
    )
    inactive = materialize(inactive_students(master))
    schema = count_inactive_edits(changes, inactive).schema
    hours_sink, alerts_sink = (
        UpsertSink(f"{output}/{name}", schema, ALERT_WINDOW_KEY)
        for name in ("hours", "alerts")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_inactive_edits(batch_df, inactive)) as batch_counts:
            is_recent = F.col("window_start") >= earliest(batch_counts, "window_start")

            def read_affected_windows() -> DataFrame:
                return semi_join(
                    hours_sink.read(spark).filter(is_recent),
                    batch_counts,
                    ALERT_WINDOW_KEY,
                )

            hours_sink.apply(
                _aggregate_edits(union_all([batch_counts, read_affected_windows()])),
                batch_id,
            )
            alerts_sink.apply(
                read_affected_windows().filter(F.col("edit_count") >= min_edits),
                batch_id,
            )

    return RunningStream(
        arrivals.start(changes, output, merge_batch), lambda: alerts_sink.read(spark)
    )


def stream_inactive_edit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all accommodation changes and return the alerts."""
    arrivals = Arrivals.of_table(data_dir, ACCOMMODATIONS)
    master = read_table(spark, data_dir, STUDENT_MASTER)
    return start_edit_alerts(
        spark, arrivals, master, new_temp_path(spark, "edit-alerts")
    ).finish()


def _build_partial_sessions(changes: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each editor's changes into time buckets of `gap_minutes`.

    Changes in one bucket always share a session, so at the default gap even a bulk job yields at most 48 rows a day.
    """
    time_buckets = changes.groupBy(
        *EDITOR_KEY, floor_to_interval(F.col("last_changed"), gap_minutes).alias("slot")
    ).agg(
        F.min("last_changed").alias("session_start"),
        F.max("last_changed").alias("session_end"),
        F.count("*").alias("edit_count"),
    )
    return time_buckets.drop("slot")


def _merge_partial_sessions(partial_sessions: DataFrame, gap: Column) -> DataFrame:
    intervals = partial_sessions.withColumnsRenamed(
        {"session_start": "start", "session_end": "end"}
    )
    merged = merge_intervals(intervals, EDITOR_KEY, gap, weight=F.col("edit_count"))
    return merged.select(*EDITOR_KEY, "start", "end", "weight").toDF(
        *SESSION_KEY, "session_end", "edit_count"
    )


def start_editor_sittings(
    spark: SparkSession,
    arrivals: Arrivals,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> RunningStream:
    """Sessionize each editor's changes into `sessions` under `output`, splitting on gaps over `gap_minutes`.

    Each batch is merged with the stored sessions it could overlap or extend. When a late change merges a session
    into an earlier one, the later row is deleted, which a session window without a watermark cannot do.
    """
    changes = drop_null_rows(
        arrivals.read(spark, ACCOMMODATIONS), *EDITOR_KEY, "last_changed"
    ).select(*EDITOR_KEY, "last_changed")
    sink = UpsertSink(
        f"{output}/sessions",
        _build_partial_sessions(changes, gap_minutes).schema,
        SESSION_KEY,
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap_minutes)) as batch_sessions:
            is_merge_candidate = (
                F.col("session_end") >= earliest(batch_sessions, "session_start") - gap
            )
            stored_sessions = semi_join(
                sink.read(spark).filter(is_merge_candidate), batch_sessions, EDITOR_KEY
            )
            sink.apply(
                _merge_partial_sessions(
                    union_all([batch_sessions, stored_sessions]), gap
                ),
                batch_id,
                deletes=stored_sessions,
            )

    return RunningStream(
        arrivals.start(changes, output, merge_batch), lambda: sink.read(spark)
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all accommodation changes and return each editor's sessions."""
    arrivals = Arrivals.of_table(data_dir, ACCOMMODATIONS)
    return start_editor_sittings(
        spark, arrivals, new_temp_path(spark, "sittings")
    ).finish()


def start_purges(
    spark: SparkSession,
    arrivals: Arrivals,
    accommodations: DataFrame,
    master: DataFrame,
    output: str,
) -> RunningStream:
    """Apply incoming purge tickets to `accommodations` under `output`, first appending the purged rows to `backup`.

    The first run seeds the table from the input and assigns each row a surrogate key. After that, each batch
    writes only the deleted rows and their keys.
    """
    keyed_df = accommodations.withColumn("row_key", F.monotonically_increasing_id())
    sink = UpsertSink(f"{output}/accommodations", keyed_df.schema, ["row_key"])
    seed_batch_id = -1
    if not sink.has(spark, seed_batch_id):
        sink.apply(keyed_df, seed_batch_id)
    backup_sink = AppendSink(
        f"{output}/backup",
        keyed_df.withColumn("request_id", F.lit(None).cast("bigint")).schema,
    )
    inactive = materialize(
        filter_inactive_students(master)
        .select("student_id", "district", "student_active")
        .distinct()
    )

    def purge_batch(tickets: DataFrame, batch_id: int) -> None:
        candidates = sink.read(spark).filter(
            F.col("last_changed")
            >= earliest(tickets, "changed_on").cast("timestamp_ntz")
        )
        backup_sink.append(find_rows_to_purge(candidates, inactive, tickets), batch_id)
        sink.apply(
            candidates.filter(F.lit(False)),
            batch_id,
            deletes=backup_sink.read(spark, batch_id),
        )

    query = arrivals.start(
        filter_by_kind(arrivals.read(spark, CORRECTION_REQUESTS), "purge"),
        output,
        purge_batch,
    )
    return RunningStream(query, lambda: sink.read(spark).drop("row_key"))


def stream_purge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tickets and return the remaining accommodations."""
    stored_tables = [
        read_table(spark, data_dir, table) for table in (ACCOMMODATIONS, STUDENT_MASTER)
    ]
    arrivals = Arrivals.of_table(data_dir, CORRECTION_REQUESTS)
    return start_purges(
        spark, arrivals, *stored_tables, new_temp_path(spark, "purge-stream")
    ).finish()
