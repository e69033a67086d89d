"""Backfill the daily roster exports for past dates, for example after a business rule is corrected."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import format_date
from rollbook.functions.logic import any_of, first_match
from rollbook.operators.joins import broadcast_if_small, lookup, semi_join
from rollbook.plans.consolidation.roster import (
    ROSTER_LAYOUTS,
    ROSTER_STUDENT_KEY,
    classify_roster,
    merge_roster,
)
from rollbook.sources.deliveries import (
    Inbox,
    bad_files,
    decode_chosen,
    exports_due,
    extract_of,
    list_inbox,
)
from rollbook.sources.inbox import file_sort_key
from rollbook.sources.layouts import INBOX
from rollbook.sources.own_columns import with_headers, write_own_columns
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import read_table

RUN_KEY = ("district", "run_date")
FILE_ID_COLUMNS = {"roster": "roster_file_id", "supplement": "supplement_file_id"}

# Each run is evaluated as of noon on its run date, expressed as a day offset from this timestamp.
_REFERENCE_NOON = datetime(2000, 1, 1, 12)


def plan_runs(
    listing: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Plan one run per district and `day` with a roster or supplement file, using the latest files as of that day."""
    feed = F.col("feed")
    running_window = Window.partitionBy("district").orderBy("day")
    daily_files = (
        listing.filter(feed.isin(*FILE_ID_COLUMNS))
        .groupBy("district", F.col("modified_at").cast("date").alias("day"))
        .agg(
            *[
                F.max(F.when(feed == name, file_sort_key(listing))).alias(name)
                for name in FILE_ID_COLUMNS
            ]
        )
    )
    latest_file_ids = [
        F.max(name).over(running_window)["file_id"].alias(id_col)
        for name, id_col in FILE_ID_COLUMNS.items()
    ]
    runs = daily_files.select(
        "district",
        "day",
        format_date(F.col("day"), separator="").alias("run_date"),
        *latest_file_ids,
    )
    return runs.filter(
        F.col("day").between(first_day.isoformat(), last_day.isoformat())
    )


def backfill_roster(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    log: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Overwrite the roster exports under `output` for all runs in a date range, using a single query plan.

    Writes a new table at `log` with each run's files and `outcome`: `no_input`, `failed` (with its `problems`) or
    `done`. Only successful runs overwrite their export, and they do so even if the result has no students. Each file
    is decoded once, however many runs use it. Returns the exported rows with their run's `day` and file ids.
    """
    listing = list_inbox(spark, inbox)
    runs = materialize(plan_runs(listing, first_day, last_day))
    run_files = runs.withColumn(
        "file_id", F.explode(F.array(*FILE_ID_COLUMNS.values()))
    )
    pages = materialize(
        decode_chosen(inbox, semi_join(listing, run_files, ["file_id"]))
    )

    file_errors = bad_files(pages).select(
        "file_id", F.concat_ws(": ", "file_name", "reason").alias("problem")
    )
    outcome = first_match(
        [
            (any_of(map(F.isnull, FILE_ID_COLUMNS.values())), "no_input"),
            (F.size("problems") > 0, "failed"),
        ],
        default="done",
    )
    problems = F.sort_array(F.collect_list("problem")).alias("problems")
    run_log = (
        lookup(run_files, file_errors, ["file_id"])
        .groupBy(*runs.columns)
        .agg(problems)
        .withColumn("outcome", outcome)
    )
    run_log = materialize(run_log)

    successful_runs = run_log.filter(F.col("outcome") == "done").select(*runs.columns)
    input_files = broadcast_if_small(
        successful_runs.select(
            *RUN_KEY, F.explode(F.array(*FILE_ID_COLUMNS.values())).alias("file_id")
        )
    )
    run_pages = lookup(pages, input_files, ["district", "file_id"], "inner")
    merged = merge_roster(
        *[extract_of(run_pages, layout, RUN_KEY) for layout in ROSTER_LAYOUTS],
        [*ROSTER_STUDENT_KEY, "run_date"],
    )
    classified = classify_roster(
        merged,
        _REFERENCE_NOON,
        F.datediff(F.to_date("run_date", "yyyyMMdd"), F.lit(_REFERENCE_NOON.date())),
    )
    exports = with_headers(
        exports_due(run_pages, ROSTER_LAYOUTS, RUN_KEY),
        classified.drop("run_date").columns,
        None,
    )
    exported = write_own_columns(classified, exports, output, ["run_date"])
    publish(run_log, log)
    return lookup(exported, broadcast_if_small(successful_runs), RUN_KEY, "inner")


def roster_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the roster exports for every date in the inbox, and return each student's status per run date."""
    output_dir = new_temp_path(spark, "roster-backfill")
    exported = backfill_roster(
        spark,
        read_table(spark, data_dir, INBOX),
        f"{output_dir}/exports",
        f"{output_dir}/log",
    )
    derived_cols = ("eb_status", "days_in_district", "early_education")
    return exported.select(
        "district",
        F.col("day").alias("run_date"),
        "sourced_id",
        *FILE_ID_COLUMNS.values(),
        *derived_cols,
    )
