"""Streaming ingestion and deduplication of oral assessment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_timestamp
from rollbook.functions.logic import first_match
from rollbook.functions.text import base_name, recode
from rollbook.operators.joins import flag_unmatched
from rollbook.plans.consolidation.assessments import RANKED_LEVELS, filter_unprocessed
from rollbook.plans.timeline import parse_test_dates
from rollbook.sources.layouts import ASSESSMENTS, STUDENT_MASTER, STUDENT_KEY
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_table
from rollbook.streaming.runner import Arrivals, RunningStream, cached
from rollbook.streaming.sinks import AppendSink

# Columns that identify a unique result. The score distinguishes same-day retakes.
RESULT_DEDUP_KEY = (*STUDENT_KEY, "test_day", "oral_scaled_score", "oral_prof_level")


def validate_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Validate unprocessed records, adding `source_file`, `test_date`, `performance_level` and `verdict`."""
    derived_columns = {
        "source_file": base_name(F.col("file_path")),
        "test_date": parse_timestamp(F.col("oral_test_date")),
        "performance_level": recode(F.col("oral_prof_level"), RANKED_LEVELS),
    }
    verdict = first_match(
        [
            (F.col("local_student_id").isNull(), "missing_id"),
            (F.col("test_date").isNull(), "bad_date"),
            (F.col("_unknown"), "unknown_student"),
        ],
        default="accepted",
    )
    flagged_df = flag_unmatched(
        filter_unprocessed(records), master, STUDENT_KEY, "_unknown"
    )
    return (
        flagged_df.withColumns(derived_columns)
        .withColumn("verdict", verdict)
        .drop("_unknown")
    )


def start_intake(
    spark: SparkSession, arrivals: Arrivals, master: DataFrame, output: str
) -> RunningStream:
    """Route each unprocessed record exactly once to the `accepted` or `quarantine` table under `output`."""
    records = arrivals.read(spark, ASSESSMENTS)
    student_keys = materialize(master.select(*STUDENT_KEY).distinct())
    schema = validate_records(records, student_keys).schema
    accepted_sink = AppendSink(f"{output}/accepted", schema)
    quarantine_sink = AppendSink(f"{output}/quarantine", schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_records(batch_df, student_keys)) as validated_df:
            accepted_sink.append(
                validated_df.filter(F.col("verdict") == "accepted"), batch_id
            )
            quarantine_sink.append(
                validated_df.filter(F.col("verdict") != "accepted"), batch_id
            )

    query = arrivals.start(records, output, route_batch)
    return RunningStream(
        query, lambda: accepted_sink.read(spark).union(quarantine_sink.read(spark))
    )


def stream_assessment_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all oral assessment records and return the union of the accepted and quarantined rows."""
    arrivals = Arrivals.of_table(data_dir, ASSESSMENTS)
    master = read_table(spark, data_dir, STUDENT_MASTER)
    routed_df = start_intake(
        spark, arrivals, master, new_temp_path(spark, "assessment-intake")
    ).finish()
    return routed_df.select(
        "row_id",
        *STUDENT_KEY,
        "source_file",
        "test_date",
        "performance_level",
        "verdict",
    )


def start_deduplication(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> RunningStream:
    """Append the first occurrence of each `RESULT_DEDUP_KEY` to the `results` table under `output`.

    The streaming state tracks the first and latest batch timestamps per key; a result is new when they are equal.
    Unlike `dropDuplicates`, this aggregation combines duplicates map-side, before the shuffle.
    """
    new_results = (
        parse_test_dates(arrivals.read(spark, ASSESSMENTS))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*RESULT_DEDUP_KEY)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter(F.col("first_seen") == F.col("last_seen"))
        .select(*RESULT_DEDUP_KEY)
    )
    sink = AppendSink(f"{output}/results", new_results.schema)
    return RunningStream(
        arrivals.start(new_results, output, sink.append), lambda: sink.read(spark)
    )


def stream_assessment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all oral assessment records and return the deduplicated results."""
    arrivals = Arrivals.of_table(data_dir, ASSESSMENTS)
    return start_deduplication(
        spark, arrivals, new_temp_path(spark, "distinct-results")
    ).finish()
