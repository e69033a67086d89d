"""Assessment job: map test vendors' files to the importer's seven-score layout and validate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ASSESSMENT_FILE_MASK, PROCESSED_MARKER
from rollbook.errors import NoInput
from rollbook.functions.dates import parse_timestamp
from rollbook.functions.logic import all_matches, all_of, any_of
from rollbook.functions.text import (
    base_name,
    column,
    matches_glob,
    upper_with_prefix,
    recode,
    whole_score,
)
from rollbook.operators.joins import broadcast_if_small, flag_unmatched, lookup
from rollbook.operators.shaping import (
    conform_to_layout,
    drop_null_rows,
    rename_columns,
    union_all,
)
from rollbook.sources.deliveries import (
    Inbox,
    bad_files,
    decode_chosen,
    list_inbox,
    numbered_records,
    stop_if_any,
)
from rollbook.sources.files import FileSet
from rollbook.sources.layouts import ASSESSMENTS, STUDENT_MASTER, Layout
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import (
    TableSource,
    open_extract,
    open_stored,
    read_extract,
    read_table,
    table_path,
)

ASSESSMENT_FILE_KEY = ("district", "file_path", "modified_at")

# The columns the importer expects, in order.
NUM_SCORE_SLOTS = 7
STANDARD_LAYOUT = (
    "student_local_id",
    "student_state_id",
    "student_grade_level",
    "test_grade_level",
    "test_date",
    "test_name",
    "test_type_name",
    "test_subject_name",
    *(
        f"score{slot}_{part}"
        for slot in range(1, NUM_SCORE_SLOTS + 1)
        for part in ("label", "type", "value")
    ),
    "test_id",
    "test_type_id",
    "test_subject_id",
    "district_db_name",
    "source_file",
)
# Tests are identified by name, so these ids are always exported as 0.
UNASSIGNED_IDS = {"test_id": "0", "test_type_id": "0", "test_subject_id": "0"}

# Maps the oral test's proficiency levels to the rank-prefixed labels the importer expects.
RANKED_LEVELS = {
    "Beginning": "1 - Beginning",
    "Intermediate": "2 - Intermediate",
    "Early Intermediate": "3 - Early Intermediate",
    "Early Advanced": "4 - Early Advanced",
    "Advanced": "5 - Advanced",
}

# Maps each validation error to the report column that counts it.
ERROR_COUNT_COLUMNS = {
    "missing_id": "missing_ids",
    "unknown_student": "unknown_students",
    "missing_date": "missing_dates",
    "unreadable_date": "unreadable_dates",
}


@dataclass(frozen=True)
class ScoreSlot:
    """Source mapping for one score. `kind` is `Scale` for numeric scores and `Level` otherwise."""

    label: str
    kind: str
    source: str
    recoded: Mapping[str, str] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the recoded score as a string column."""
        return recode(column(self.source), self.recoded)


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from one test's source columns to the standard layout.

    Each source names an assessment extract field or, failing that, a CSV header. A `None` source leaves its target
    column null. Files may have a local id, a state id or both. `carried` lists pass-through columns, which are
    appended unchanged after the standard layout.
    """

    test_name: str
    test_type_name: str
    test_subject_name: str
    slots: tuple[ScoreSlot, ...]
    local_id: str | None = "local_student_id"
    state_id: str | None = None
    grade: str | None = "grade_assessed"
    test_date: str | None = "oral_test_date"
    database_prefix: str = "DB-"
    mask: str = ASSESSMENT_FILE_MASK
    default_date: str | None = None
    carried: tuple[str, ...] = ()

    @property
    def ids(self) -> dict[str, str]:
        """The source column of each mapped id, keyed by its column name in the student master."""
        id_sources = {
            "local_student_id": self.local_id,
            "state_student_id": self.state_id,
        }
        return {
            master_col: source_col
            for master_col, source_col in id_sources.items()
            if source_col
        }

    def date(self, default_date: str | None = None) -> Column:
        """Return the raw test date. If no date column is mapped, use `default_date`, then the mapping's default."""
        return source_or_default(self.test_date, default_date or self.default_date)

    def layout(self) -> Layout:
        """Return the CSV layout for files containing the mapped columns."""
        source_cols = [
            self.local_id,
            self.state_id,
            self.grade,
            self.test_date,
            *(slot.source for slot in self.slots),
        ]
        required_cols = [name for name in (*source_cols, *self.carried) if name]
        return replace(
            ASSESSMENTS,
            headers={
                name: ASSESSMENTS.headers.get(name, name) for name in required_cols
            },
        )


# Mapping for the oral language test files that districts send.
ORAL_TEST_MAPPING = ColumnMapping(
    test_name="IPT",
    test_type_name="IPT I-Oral Spanish",
    test_subject_name="SLA",
    slots=(
        ScoreSlot("Scale Score", "Scale", "oral_scaled_score"),
        ScoreSlot("Performance Level", "Level", "oral_prof_level", RANKED_LEVELS),
        ScoreSlot("Percentile Score", "Scale", "oral_percentile"),
        ScoreSlot("Oral Raw Score", "Scale", "oral_raw_score"),
        ScoreSlot("Score Level", "Level", "oral_score_level"),
        ScoreSlot("NCE Score", "Scale", "oral_plac_nce"),
        ScoreSlot("Oral Levels Taken", "Level", "oral_levels_taken"),
    ),
)


@dataclass(frozen=True)
class ConformanceResult:
    """Job output: the records in the standard layout and the per-file validation report."""

    records: DataFrame
    report: DataFrame


def is_unprocessed(path: Column, mask: str = ASSESSMENT_FILE_MASK) -> Column:
    """Check that the file name matches the mask and that no part of the path contains the processed marker."""
    return matches_glob(base_name(path), mask) & ~path.contains(PROCESSED_MARKER)


def filter_unprocessed(df: DataFrame, mask: str = ASSESSMENT_FILE_MASK) -> DataFrame:
    """Keep the rows whose `file_path` refers to an unprocessed file."""
    return df.filter(is_unprocessed(F.col("file_path"), mask))


def source_or_default(source_col: str | None, default: str | None = None) -> Column:
    """Return the source column, or `default` as a string literal if no column is mapped."""
    return column(source_col) if source_col else F.lit(default).cast("string")


def score_columns(mapping: ColumnMapping) -> dict[str, Column]:
    """Build each score slot's label, type and value columns. Label and type are set even if the value is null."""
    columns = {}
    for slot_no, slot in enumerate(mapping.slots, 1):
        parts = {
            "label": F.lit(slot.label),
            "type": F.lit(slot.kind),
            "value": slot.value(),
        }
        columns |= {f"score{slot_no}_{part}": value for part, value in parts.items()}
    return columns


def mapped_columns(
    mapping: ColumnMapping, default_date: str | None = None
) -> dict[str, Column]:
    """Build an expression for each standard layout column that the mapping populates."""
    return {
        "student_local_id": source_or_default(mapping.local_id),
        "student_state_id": source_or_default(mapping.state_id),
        "student_grade_level": source_or_default(mapping.grade),
        "test_grade_level": source_or_default(mapping.grade),
        "test_date": mapping.date(default_date),
        "test_name": F.lit(mapping.test_name),
        "test_type_name": F.lit(mapping.test_type_name),
        "test_subject_name": F.lit(mapping.test_subject_name),
        "district_db_name": upper_with_prefix(
            mapping.database_prefix, F.col("district")
        ),
        **{name: F.lit(value) for name, value in UNASSIGNED_IDS.items()},
        **score_columns(mapping),
    }


def constant_columns(mapping: ColumnMapping) -> dict[str, Column]:
    """Return the layout columns that are constant within a district: names, labels and unmapped columns."""
    sources = {
        "student_local_id": mapping.local_id,
        "student_state_id": mapping.state_id,
        "student_grade_level": mapping.grade,
        "test_grade_level": mapping.grade,
        "test_date": mapping.test_date,
    }
    mapped_cols = [name for name, source_col in sources.items() if source_col]
    score_value_cols = [
        f"score{slot_no}_value" for slot_no in range(1, len(mapping.slots) + 1)
    ]
    varying_cols = {*mapped_cols, *score_value_cols, *mapping.carried, "source_file"}
    exprs = mapped_columns(mapping)
    null_string = source_or_default(None)
    return {
        name: exprs.get(name, null_string)
        for name in STANDARD_LAYOUT
        if name not in varying_cols
    }


def conform_assessments(
    records: DataFrame,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
    default_date: str | None = None,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Project records to `row_id`, the standard layout, and the carried and `beside` columns, without a shuffle."""
    exprs = {
        "row_id": F.col("row_id"),
        **mapped_columns(mapping, default_date),
        "source_file": (
            F.col("file_name")
            if "file_name" in records.columns
            else base_name(F.col("file_path"))
        ),
        **{name: column(name) for name in (*mapping.carried, *beside)},
    }
    return conform_to_layout(records, ["row_id", *STANDARD_LAYOUT], exprs)


def validation_errors(
    mapping: ColumnMapping, default_date: str | None, is_unmatched: Column
) -> Column:
    """Return an array of all the `ERROR_COUNT_COLUMNS` errors that apply to a record.

    `is_unmatched` is true when none of the record's ids is in the student master.
    """
    has_id = any_of(
        column(source_col).isNotNull() for source_col in mapping.ids.values()
    )
    raw_date = mapping.date(default_date)
    return all_matches(
        [
            (~has_id, "missing_id"),
            (has_id & is_unmatched, "unknown_student"),
            (raw_date.isNull(), "missing_date"),
            (
                raw_date.isNotNull() & parse_timestamp(raw_date).isNull(),
                "unreadable_date",
            ),
        ]
    )


def with_validation_errors(
    records: DataFrame,
    master: DataFrame,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
    default_date: str | None = None,
) -> DataFrame:
    """Add validation errors as `faults`. A student is known if any id matches the master within the district."""
    flag_cols = {master_col: f"_unknown_{master_col}" for master_col in mapping.ids}
    for master_col, source_col in mapping.ids.items():
        master_ids = master.select("district", F.col(master_col).alias(source_col))
        records = flag_unmatched(
            records, master_ids, ["district", source_col], flag_cols[master_col]
        )
    errors = validation_errors(
        mapping, default_date, all_of(map(F.col, flag_cols.values()))
    )
    return records.withColumn("faults", errors).drop(*flag_cols.values())


def validate_assessment_files(
    records: DataFrame,
    master: DataFrame,
    quarantine_path: str,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
    default_date: str | None = None,
) -> DataFrame:
    """Write invalid records to `quarantine_path` and return per-file counts of each error type.

    Errors are counted from the quarantine output, so the student master lookup runs only once.
    """
    invalid = publish(
        with_validation_errors(records, master, mapping, default_date).filter(
            F.size("faults") > 0
        ),
        quarantine_path,
    )
    is_input_row = F.col("faults").isNull()
    return (
        union_all(
            [
                records.select(*ASSESSMENT_FILE_KEY),
                invalid.select(*ASSESSMENT_FILE_KEY, "faults"),
            ]
        )
        .groupBy(*ASSESSMENT_FILE_KEY)
        .agg(
            F.count_if(is_input_row).alias("record_count"),
            *[
                F.count_if(F.array_contains("faults", error)).alias(name)
                for error, name in ERROR_COUNT_COLUMNS.items()
            ],
            (F.count_if(is_input_row) - F.count("faults")).alias("clean_records"),
            (F.count("faults") == 0).alias("passed"),
        )
    )


def read_unprocessed_pages(
    spark: SparkSession, inbox: Inbox, mask: str = ASSESSMENT_FILE_MASK
) -> DataFrame:
    """Read the pages of all unprocessed assessment files. Raise `NoInput` if there are no such files."""
    unprocessed_files = filter_unprocessed(
        list_inbox(spark, inbox).filter(F.col("feed") == ASSESSMENTS.feed), mask
    )
    if unprocessed_files.isEmpty():
        raise NoInput(f"no unprocessed assessment file fits {mask}")
    return decode_chosen(inbox, unprocessed_files)


def parse_valid_files(pages: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Parse materialized pages and return the records of the valid files, along with the `bad_files` result."""
    invalid_files = bad_files(pages, [layout])
    return (
        numbered_records(
            lookup(
                pages,
                broadcast_if_small(invalid_files.select("file_id")),
                ["file_id"],
                "anti",
            ),
            layout,
        ),
        invalid_files,
    )


def run_conformance(
    spark: SparkSession,
    assessments: TableSource | FileSet,
    master: TableSource,
    output: str,
    *,
    mask: str = ASSESSMENT_FILE_MASK,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
    default_date: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> ConformanceResult:
    """Run the assessment job and write `records`, `report` and `quarantine` under `output`.

    `default_date` is the test date for a mapping without a date column, and `headers` renames the output columns.
    Invalid records remain in `records`; the report shows which files are safe to load. Files that are corrupt or
    missing a mapped column are skipped, and the job raises an error after writing the rest.
    """
    if isinstance(assessments, FileSet):
        pages = materialize(
            read_unprocessed_pages(spark, {ASSESSMENTS.feed: assessments}, mask)
        )
        records, invalid_files = parse_valid_files(pages, mapping.layout())
    else:
        records = filter_unprocessed(
            open_extract(spark, assessments, mapping.layout()), mask
        )
        invalid_files = None
        if records.isEmpty():
            raise NoInput(f"no unprocessed assessment file with records fits {mask}")
    report = validate_assessment_files(
        records,
        open_stored(spark, master, STUDENT_MASTER),
        f"{output}/quarantine",
        mapping,
        default_date,
    )
    conformed = rename_columns(
        conform_assessments(records, mapping, default_date), headers
    )
    result = ConformanceResult(
        report=publish(report, f"{output}/report"),
        records=publish(conformed, f"{output}/records"),
    )
    stop_if_any(invalid_files)
    return result


def assessment_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and validate all unprocessed oral test files, and return the populated layout columns."""
    inputs = [table_path(data_dir, table) for table in (ASSESSMENTS, STUDENT_MASTER)]
    return run_conformance(
        spark, *inputs, new_temp_path(spark, "assessments")
    ).records.drop("student_state_id")


def assessment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, unknown students and invalid dates in each unprocessed file."""
    records = filter_unprocessed(read_extract(spark, data_dir, ASSESSMENTS))
    return validate_assessment_files(
        records,
        read_table(spark, data_dir, STUDENT_MASTER),
        new_temp_path(spark, "assessment-quarantine"),
    )


def unpivot_scores(
    records: DataFrame, mapping: ColumnMapping = ORAL_TEST_MAPPING
) -> DataFrame:
    """Unpivot to one row per record and non-null score. `score_number` is set only for integer `Scale` scores."""
    slot_structs = [
        F.struct(
            F.lit(slot_no).alias("slot_no"),
            F.lit(slot.label).alias("score_label"),
            F.lit(slot.kind).alias("score_type"),
            slot.value().alias("score_value"),
        )
        for slot_no, slot in enumerate(mapping.slots, 1)
    ]
    scores = drop_null_rows(
        records.select("row_id", F.inline(F.array(*slot_structs))), "score_value"
    )
    return scores.withColumn(
        "score_number",
        F.when(F.col("score_type") == "Scale", whole_score(F.col("score_value"))),
    )


def assessment_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of all unprocessed oral tests in long format, one score per row."""
    return unpivot_scores(
        filter_unprocessed(read_extract(spark, data_dir, ASSESSMENTS))
    )
