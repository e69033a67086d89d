"""Prepare test results for the importer: conform them, match them to the student master, and export CSV by district.

An output directory contains `export`, `quarantine`, `faults` and `report`, plus checkpoints in `work`. Each is
committed with a single rename and skipped if it already exists, so the job is idempotent: a rerun with the same
directory repeats only the unfinished steps and never exports a record twice.
"""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import InvalidInputError
from rollbook.functions.logic import first_match
from rollbook.functions.text import column, matches_glob
from rollbook.operators.counting import count_distinct_by_key
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import drop_null_rows, rename_columns, union_all
from rollbook.plans.consolidation.assessments import (
    ASSESSMENT_FILE_KEY,
    ERROR_COUNT_COLUMNS,
    ORAL_TEST_MAPPING,
    NUM_SCORE_SLOTS,
    STANDARD_LAYOUT,
    ColumnMapping,
    ScoreSlot,
    conform_assessments,
    constant_columns,
    validation_errors,
    parse_valid_files,
    read_unprocessed_pages,
)
from rollbook.sources.deliveries import FILE, Inbox
from rollbook.sources.exports import DISTRICT_PARTITION, EXPORT_OPTIONS, folder_writer
from rollbook.sources.layouts import INBOX, STUDENT_MASTER
from rollbook.sources.storage import (
    exists,
    literal_path,
    ensure_dir,
    new_temp_path,
    publish_once,
    staged,
)
from rollbook.sources.tables import TableSource, open_stored, read_table


def load_mappings(path: str) -> list[ColumnMapping]:
    """Load mappings from a JSON array with one object per test, keyed by `ColumnMapping` and `ScoreSlot` fields.

    An omitted id, grade or date column is treated as absent from the files.
    """
    unmapped_defaults = dict.fromkeys(("local_id", "state_id", "grade", "test_date"))
    try:
        mappings = [
            ColumnMapping(
                **unmapped_defaults
                | config
                | {"slots": tuple(ScoreSlot(**slot) for slot in config["slots"])}
            )
            for config in json.loads(Path(path).read_text("utf-8"))
        ]
    except (ValueError, TypeError, KeyError) as error:
        raise InvalidInputError(f"{path} isn't a list of mappings: {error}") from None
    if not mappings or any(
        len(mapping.slots) > NUM_SCORE_SLOTS for mapping in mappings
    ):
        raise InvalidInputError(
            f"{path} must have at least one mapping, each with at most {NUM_SCORE_SLOTS} scores"
        )
    return mappings


def match_students(
    records: DataFrame, master: DataFrame, mapping: ColumnMapping
) -> DataFrame:
    """Match records to the student master by district and id.

    Adds the number of matching students as `candidate_count` and their minimum id as `stored_student_id`. If a
    record has both ids, a match on the local id takes precedence.
    """
    match_cols = []
    for master_col, source_col in mapping.ids.items():
        id_counts = count_distinct_by_key(
            drop_null_rows(master, "district", master_col),
            ["district", master_col],
            "student_id",
        )
        match_cols.append(f"_by_{master_col}")
        candidates = id_counts.select(
            "district", master_col, F.struct("least", "count")
        ).toDF("district", source_col, match_cols[-1])
        records = lookup(records, candidates, ["district", source_col])
    match = F.coalesce(
        *match_cols, F.lit(None).cast("struct<least: bigint, count: bigint>")
    )
    result_cols = {
        "stored_student_id": match["least"],
        "candidate_count": F.coalesce(match["count"], F.lit(0)),
    }
    return records.withColumns(result_cols).drop(*match_cols)


def import_records(
    records: DataFrame,
    master: DataFrame,
    mapping: ColumnMapping,
    output: str,
    headers: Mapping[str, str] | None = None,
    file_key: Sequence[str] = ASSESSMENT_FILE_KEY,
) -> DataFrame:
    """Export valid records, quarantine invalid ones, and write per-file error counts to `faults`.

    Returns all records in the standard layout, with their file key, `stored_student_id`, `candidate_count`, `faults`
    and a `verdict`: the first of `missing_id`, `bad_date`, `unknown_student` and `accepted` that applies.
    """
    spark = records.sparkSession
    errors = F.col("faults")
    verdict = first_match(
        [
            (F.array_contains(errors, "missing_id"), "missing_id"),
            (
                F.arrays_overlap(errors, F.lit(["missing_date", "unreadable_date"])),
                "bad_date",
            ),
            (F.size(errors) > 0, "unknown_student"),
        ],
        default="accepted",
    )

    def validate_records() -> DataFrame:
        matched = match_students(records, master, mapping)
        with_errors = matched.withColumn(
            "faults", validation_errors(mapping, None, F.col("candidate_count") == 0)
        )
        extra_cols = [*file_key, "stored_student_id", "candidate_count", "faults"]
        return conform_assessments(with_errors, mapping, beside=extra_cols).withColumn(
            "verdict", verdict
        )

    # Export an earlier attempt's checkpoint as is, since that attempt may have used a different mapping.
    constants = (
        {} if exists(spark, f"{output}/work/screened") else constant_columns(mapping)
    )
    validated = publish_once(spark, f"{output}/work/screened", validate_records)
    is_accepted = F.col("verdict") == "accepted"
    _export_once(
        validated.filter(is_accepted),
        constants,
        mapping.carried,
        f"{output}/export",
        headers,
    )
    publish_once(spark, f"{output}/quarantine", lambda: validated.filter(~is_accepted))
    agg_exprs = [
        F.count_if(is_accepted).alias("accepted_records"),
        F.count_if(~is_accepted).alias("quarantined_records"),
        F.count_distinct(
            F.when(is_accepted, F.struct("student_local_id", "student_state_id"))
        ).alias("student_count"),
        *[
            F.count_if(F.array_contains(errors, error)).alias(name)
            for error, name in ERROR_COUNT_COLUMNS.items()
        ],
        F.bool_and(is_accepted).alias("passed"),
    ]
    publish_once(
        spark, f"{output}/faults", lambda: validated.groupBy(*file_key).agg(*agg_exprs)
    )
    return validated


def _export_once(
    conformed: DataFrame,
    constants: dict[str, Column],
    carried: Sequence[str],
    path: str,
    headers: Mapping[str, str] | None,
) -> None:
    """Write the full standard layout as CSV, unless `path` already exists.

    Most of the columns are `constants`, so they are added only after the shuffle and sort.
    """

    def to_export_layout(df: DataFrame) -> DataFrame:
        with_constants = df.withColumn(
            "district", F.col(DISTRICT_PARTITION)
        ).withColumns(constants)
        return rename_columns(
            with_constants.select(
                *STANDARD_LAYOUT, *map(column, carried), DISTRICT_PARTITION
            ),
            headers,
        )

    spark = conformed.sparkSession
    if not exists(spark, path):
        export_rows = conformed.select("*", F.col("district").alias(DISTRICT_PARTITION))
        with staged(spark, path) as staging_dir:
            ensure_dir(spark, staging_dir)
            folder_writer(export_rows, [DISTRICT_PARTITION], to_export_layout).options(
                **EXPORT_OPTIONS
            ).csv(staging_dir)


def _constants_by_mapping(
    mappings: Sequence[ColumnMapping], mapping_index: Column
) -> dict[str, Column]:
    """Return the columns that are constant in every mapping, selecting each row's value by `mapping_index`."""
    constants = [constant_columns(mapping) for mapping in mappings]
    common_cols = [
        name
        for name in STANDARD_LAYOUT
        if all(name in columns for columns in constants)
    ]
    return {
        name: F.array(*[columns[name] for columns in constants])[mapping_index]
        for name in common_cols
    }


def _file_outcomes(pages: DataFrame, invalid_files: DataFrame) -> DataFrame:
    """Return each file with its `outcome` and `reason` from `invalid_files`. The outcome defaults to `done`."""
    files = (
        pages.select(*FILE)
        .distinct()
        .join(invalid_files.select("file_id", "outcome", "reason"), "file_id", "left")
    )
    return files.fillna({"outcome": "done"})


def run_assessment_inbox(
    spark: SparkSession,
    inbox: Inbox,
    master: TableSource,
    output: str,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import all unprocessed files that match the mapping's mask, and return a report with one row per file.

    Each file's `outcome` is `damaged`, `missing_columns` or `done`, independent of the other files. Counts are null
    unless the outcome is `done`.
    """
    pages = publish_once(
        spark,
        f"{output}/work/inputs",
        lambda: read_unprocessed_pages(spark, inbox, mapping.mask),
    )

    def import_and_report() -> DataFrame:
        records, invalid_files = parse_valid_files(pages, mapping.layout())
        import_records(
            records,
            open_stored(spark, master, STUDENT_MASTER),
            mapping,
            output,
            headers,
            ["district", "file_id"],
        )
        file_counts = spark.read.parquet(literal_path(f"{output}/faults")).drop(
            "district", "passed"
        )
        is_done = F.col("outcome") == "done"
        count_cols = {
            name: F.when(is_done, F.coalesce(name, F.lit(0)))
            for name in file_counts.drop("file_id").columns
        }
        return (
            _file_outcomes(pages, invalid_files)
            .join(file_counts, "file_id", "left")
            .withColumns(count_cols)
        )

    return publish_once(spark, f"{output}/report", import_and_report)


def assessment_inbox_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the inbox's unprocessed oral test files, and return each file's outcome and counts."""
    inputs = [read_table(spark, data_dir, table) for table in (INBOX, STUDENT_MASTER)]
    report = run_assessment_inbox(
        spark, *inputs, new_temp_path(spark, "assessment-inbox")
    )
    count_cols = ("accepted_records", "quarantined_records", "student_count")
    return report.select("file_id", "district", "file_name", "outcome", *count_cols)


def import_mapped_tests(
    spark: SparkSession,
    inbox: Inbox,
    mappings: Sequence[ColumnMapping],
    output: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export the unprocessed files of several tests, using the first mapping whose mask matches each file.

    Records are not validated. Returns a report with each file's `outcome`: `no_mapping`, `damaged`,
    `missing_columns` or `done`.
    """
    pages = publish_once(
        spark,
        f"{output}/work/inputs",
        lambda: read_unprocessed_pages(spark, inbox, "*"),
    )
    mask_conditions = [
        matches_glob(F.col("file_name"), mapping.mask) for mapping in mappings
    ]
    mapping_index = first_match(
        [(condition, index) for index, condition in enumerate(mask_conditions)]
    )
    no_mapping_cols = {
        "outcome": F.lit("no_mapping"),
        "reason": F.lit("no mapping's mask fits the name"),
    }
    conformed_dfs = []
    invalid_file_dfs = [
        pages.filter(mapping_index.isNull())
        .select("file_id")
        .distinct()
        .withColumns(no_mapping_cols)
    ]
    for index, mapping in enumerate(mappings):
        records, invalid_files = parse_valid_files(
            pages.filter(mapping_index == index), mapping.layout()
        )
        records = records.withColumn("_mapping_no", F.lit(index))
        conformed_dfs.append(
            conform_assessments(records, mapping, beside=["district", "_mapping_no"])
        )
        invalid_file_dfs.append(invalid_files)
    passthrough_cols = list(
        dict.fromkeys(name for mapping in mappings for name in mapping.carried)
    )
    constants = _constants_by_mapping(mappings, F.col("_mapping_no"))
    _export_once(
        union_all(conformed_dfs),
        constants,
        passthrough_cols,
        f"{output}/export",
        headers,
    )
    return publish_once(
        spark,
        f"{output}/report",
        lambda: _file_outcomes(pages, union_all(invalid_file_dfs)),
    )
