"""Command-line interface. Each command handler takes the Spark session and the parsed arguments."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import discover_jobs
from rollbook.defaults import AS_OF, EPISODE_FILE_MASK
from rollbook.errors import JobError
from rollbook.plans.consolidation.assessments import (
    ORAL_TEST_MAPPING,
    ColumnMapping,
    run_conformance,
)
from rollbook.plans.consolidation.backfill import backfill_roster
from rollbook.plans.consolidation.episodes import EpisodeOptions, export_episodes
from rollbook.plans.consolidation.history import HistoryOptions, export_history
from rollbook.plans.consolidation.imports import (
    import_mapped_tests,
    load_mappings,
    run_assessment_inbox,
)
from rollbook.plans.consolidation.nightly import run_nightly
from rollbook.plans.consolidation.roster import export_roster
from rollbook.plans.corrections.duplicates import merge_histories, remove_duplicates
from rollbook.plans.corrections.merging import merge_students
from rollbook.plans.corrections.purge import (
    Edit,
    apply_purge_tickets,
    purge_accommodations,
)
from rollbook.plans.corrections.reassignment import (
    Reassignment,
    apply_tickets,
    reassign_results,
    replay_tickets,
)
from rollbook.plans.corrections.upserts import upsert_oral_results, upsert_students
from rollbook.plans.intake.anomalies import hold_back_deliveries
from rollbook.plans.intake.checks import validate_deliveries
from rollbook.session import get_session
from rollbook.sources.deliveries import Inbox
from rollbook.sources.exports import sent_headers
from rollbook.sources.files import DISTRICT_FOLDER, FileSet
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    ASSESSMENTS,
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    INBOX,
    STUDENT_MASTER,
    RESULTS,
    STUDENTS,
    SUPPLEMENT,
    CORRECTION_REQUESTS,
    USERS,
    Layout,
    StoredTable,
)
from rollbook.sources.storage import cleanup_intermediates, publish
from rollbook.sources.tables import TableSource, open_extract, open_stored
from rollbook.streaming.accommodations import (
    start_edit_alerts,
    start_editor_sittings,
    start_purges,
)
from rollbook.streaming.assessments import start_deduplication, start_intake
from rollbook.streaming.inbox import start_feed_watch
from rollbook.streaming.runner import Arrivals
from rollbook.streaming.students import start_current_episodes, start_history_summary

# Command name -> (job, input tables), for jobs that take only tables and an output directory.
TABLE_JOBS = {
    "validate-inbox": (validate_deliveries, [INBOX]),
    "hold-back": (hold_back_deliveries, [INBOX]),
    "apply-tickets": (apply_tickets, [RESULTS, CORRECTION_REQUESTS]),
    "replay-tickets": (replay_tickets, [RESULTS, CORRECTION_REQUESTS]),
    "purge-tickets": (
        apply_purge_tickets,
        [ACCOMMODATIONS, STUDENT_MASTER, CORRECTION_REQUESTS],
    ),
    "remove-duplicates": (remove_duplicates, [RESULTS]),
    "merge-histories": (merge_histories, [RESULTS, CORRECTION_REQUESTS]),
    "merge-students": (
        merge_students,
        [STUDENT_MASTER, RESULTS, ACCOMMODATIONS, CORRECTION_REQUESTS],
    ),
    "upsert-students": (upsert_students, [STUDENT_MASTER, STUDENTS]),
    "upsert-results": (upsert_oral_results, [RESULTS, ASSESSMENTS, STUDENT_MASTER]),
}

# Stream name -> (start function, static tables passed after the streaming source).
STREAMS = {
    "assessment-intake": (start_intake, [STUDENT_MASTER]),
    "assessment-dedup": (start_deduplication, []),
    "history-summary": (start_history_summary, []),
    "current-episodes": (start_current_episodes, []),
    "edit-alerts": (start_edit_alerts, [STUDENT_MASTER]),
    "editor-sittings": (start_editor_sittings, []),
    "purges": (start_purges, [ACCOMMODATIONS, STUDENT_MASTER]),
    "feed-watch": (start_feed_watch, []),
}

_TABLE_HELP = "a table's name or Parquet path"
_EXTRACT_HELP = (
    f"{_TABLE_HELP}, or delivered files such as /inbox/{DISTRICT_FOLDER}/*.csv"
)


def _resolve_extract_source(given: Namespace, name: str) -> TableSource | FileSet:
    source = getattr(given, name)
    if given.district is None and DISTRICT_FOLDER not in source:
        return source
    return FileSet(source, given.district)


def _resolve_headers(given: Namespace, *layouts: Layout) -> dict[str, str] | None:
    return sent_headers(*layouts) if given.sent_headers else None


def roster(spark: SparkSession, given: Namespace) -> None:
    """Merge the three roster files and classify the students."""
    inputs = [
        _resolve_extract_source(given, name)
        for name in ("demographics", "supplement", "users")
    ]
    export_roster(
        spark,
        *inputs,
        given.as_of,
        given.output,
        headers=_resolve_headers(given, DEMOGRAPHICS, SUPPLEMENT, USERS),
    )


def history(spark: SparkSession, given: Namespace) -> None:
    """Update the student file from the program history."""
    inputs = [_resolve_extract_source(given, name) for name in ("students", "history")]
    options = HistoryOptions(given.active_only, given.exit_pattern)
    headers = _resolve_headers(given, STUDENTS, HISTORY)
    export_history(
        spark, *inputs, given.as_of, given.output, options=options, headers=headers
    )


def episodes(spark: SparkSession, given: Namespace) -> None:
    """Aggregate each district's latest episode file to one row per student."""
    source = _resolve_extract_source(given, "episodes")
    headers = _resolve_headers(given, EPISODES)
    options = EpisodeOptions(
        given.earliest_start, given.by_calendar, given.own_race_only
    )
    export_episodes(
        spark,
        source,
        given.as_of,
        given.output,
        mask=given.mask,
        options=options,
        headers=headers,
    )


def _resolve_inbox(given: Namespace) -> Inbox:
    return given.inbox_files or {feed: FileSet(path) for feed, path in given.folders}


def _build_column_mapping(given: Namespace) -> ColumnMapping:
    [mapping, *extra_mappings] = (
        load_mappings(given.mapping) if given.mapping else [ORAL_TEST_MAPPING]
    )
    if extra_mappings:
        raise JobError(f"{given.command} takes one mapping; import-tests takes several")
    return mapping


def assessments(spark: SparkSession, given: Namespace) -> None:
    """Map an assessment's unprocessed files to the standard schema and validate them."""
    mapping = _build_column_mapping(given)
    if given.default_date:
        mapping = replace(mapping, test_date=None, default_date=given.default_date)
    inputs = (_resolve_extract_source(given, "assessments"), given.student_master)
    mask = given.mask or mapping.mask
    run_conformance(
        spark,
        *inputs,
        given.output,
        mask=mask,
        mapping=mapping,
        headers=dict(given.headers),
    )


def assessment_inbox(spark: SparkSession, given: Namespace) -> None:
    """Export the accepted records from all unprocessed assessment files. Rerun with the same --output to resume."""
    inputs = _resolve_inbox(given), given.student_master
    report_df = run_assessment_inbox(
        spark, *inputs, given.output, _build_column_mapping(given), dict(given.headers)
    )
    report_df.groupBy("outcome").count().show()


def import_tests(spark: SparkSession, given: Namespace) -> None:
    """Export the files of multiple assessments, using each assessment's entry in a mapping file."""
    files = {ASSESSMENTS.feed: FileSet(given.files, given.district)}
    report_df = import_mapped_tests(
        spark, files, load_mappings(given.mapping), given.output, dict(given.headers)
    )
    report_df.groupBy("outcome").count().show()


def nightly(spark: SparkSession, given: Namespace) -> None:
    """Run the three consolidation jobs on the inbox. Rerun with the same --as-of to resume."""
    log_df = run_nightly(
        spark,
        _resolve_inbox(given),
        given.as_of,
        given.work,
        given.output,
        as_sent=given.sent_headers,
    )
    log_df.groupBy("job", "outcome").count().orderBy("job", "outcome").show()


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill the daily roster exports, rebuilding each from that day's files."""
    backfill_roster(
        spark,
        _resolve_inbox(given),
        given.output,
        given.log,
        given.first_day,
        given.last_day,
    )


def reassign(spark: SparkSession, given: Namespace) -> None:
    """Reassign a student's results for the given date and test types to another student."""
    reassignment = Reassignment(
        given.from_student, given.to_student, given.date, given.types, given.editor
    )
    reassign_results(spark, given.test_results, reassignment, given.output).audit.show()


def purge(spark: SparkSession, given: Namespace) -> None:
    """Delete inactive students' accommodations that match the given code and last-modified date."""
    criteria = Edit(given.code, given.day)
    result = purge_accommodations(
        spark, given.accommodations, given.student_master, criteria, given.output
    )
    print(f"deleted {result.backup.count()} rows")


def _open_tables(
    spark: SparkSession, given: Namespace, tables: Sequence[Layout | StoredTable]
) -> list[DataFrame]:
    return [
        (open_extract if isinstance(table, Layout) else open_stored)(
            spark, getattr(given, table.table), table
        )
        for table in tables
    ]


def table_job(spark: SparkSession, given: Namespace) -> None:
    """Run one of `TABLE_JOBS`."""
    job, tables = TABLE_JOBS[given.command]
    job(*_open_tables(spark, given, tables), given.output)


def stream(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update tables from incoming Parquet files. Rerun with the same --output to resume."""
    start_stream, tables = STREAMS[given.stream]
    start_stream(
        spark,
        Arrivals(given.arrivals, given.interval),
        *_open_tables(spark, given, tables),
        given.output,
    ).finish()


def run(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in job or report on a directory of tables and write the result as Parquet."""
    job = discover_jobs()[given.name]
    if given.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            raise JobError(f"{given.name} takes no as-of time")
        job = partial(job, as_of=given.as_of)
    publish(job(spark, given.data), given.output)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_command(
    subparsers,
    name: str,
    handler: Callable,
    tables: Sequence[Layout | StoredTable] = (),
    job: Callable | None = None,
) -> ArgumentParser:
    """Add a subcommand with one argument per table. Help text comes from the docstring of `job`, or else `handler`."""
    parser = subparsers.add_parser(
        name,
        help=_get_docstring_summary(job or handler),
        description=_get_docstring_summary(job or handler),
    )
    parser.set_defaults(action=handler)
    for table in tables:
        parser.add_argument(
            f"--{table.table.replace('_', '-')}", required=True, help=_TABLE_HELP
        )
    parser.add_argument("--output", required=True, help="the folder to write to")
    return parser


def _add_extract_arguments(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=True, help=_EXTRACT_HELP)
    parser.add_argument(
        "--district", help="the inputs are delivered files of this one district"
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_inbox_arguments(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inbox-files", help=_TABLE_HELP)
    source_group.add_argument(
        "--folders",
        type=_pair,
        nargs="+",
        help=f"such as roster=/inbox/{DISTRICT_FOLDER}/*.zip",
    )
    return parser


def _add_mapping_arguments(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--mapping",
        required=required,
        help="a JSON file that says how the files fill the layout",
    )
    parser.add_argument(
        "--headers",
        type=_pair,
        nargs="+",
        default=[],
        help="such as test_date=TestDate",
    )


def _add_export_command(
    subparsers, handler: Callable, *extracts: str
) -> ArgumentParser:
    parser = _add_command(subparsers, handler.__name__, handler)
    _add_extract_arguments(parser, *extracts)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default now",
    )
    parser.add_argument(
        "--sent-headers",
        action="store_true",
        help="write fields under the districts' headers",
    )
    return parser


def _add_consolidation_commands(subparsers) -> None:
    _add_export_command(subparsers, roster, "demographics", "supplement", "users")

    parser = _add_export_command(subparsers, history, "students", "history")
    parser.add_argument(
        "--active-only", action="store_true", help="export only active students"
    )
    parser.add_argument(
        "--exit-pattern",
        help="blank the years in US schools where the status matches this",
    )

    parser = _add_export_command(subparsers, episodes, "episodes")
    parser.add_argument(
        "--mask", default=EPISODE_FILE_MASK, help="the names of the files that count"
    )
    parser.add_argument(
        "--earliest-start",
        action="store_true",
        help="report the least start, not the greatest",
    )
    parser.add_argument(
        "--by-calendar", action="store_true", help="compare dates as times, not as text"
    )
    parser.add_argument(
        "--own-race-only",
        action="store_true",
        help="never fill a race from another student",
    )

    parser = _add_command(subparsers, "assessments", assessments, [STUDENT_MASTER])
    _add_extract_arguments(parser, "assessments")
    _add_mapping_arguments(parser)
    parser.add_argument(
        "--mask", help="the names of the files that count; by default the mapping's"
    )
    parser.add_argument(
        "--default-date", help="the files have no date column; give all tests this date"
    )

    parser = _add_command(subparsers, "import-tests", import_tests)
    _add_mapping_arguments(parser, required=True)
    parser.add_argument(
        "--files", required=True, help=f"such as /inbox/{DISTRICT_FOLDER}/*"
    )
    parser.add_argument("--district", help="the files are of this one district")


def _add_inbox_commands(subparsers) -> None:
    _add_mapping_arguments(
        _add_inbox_arguments(
            _add_command(
                subparsers, "assessment-inbox", assessment_inbox, [STUDENT_MASTER]
            )
        )
    )

    parser = _add_inbox_arguments(_add_command(subparsers, "nightly", nightly))
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="the time that names the run",
    )
    parser.add_argument(
        "--work", required=True, help="the folder for the run's progress and log"
    )
    parser.add_argument(
        "--sent-headers",
        action="store_true",
        help="write fields under the districts' headers",
    )

    parser = _add_inbox_arguments(_add_command(subparsers, "backfill", backfill))
    parser.add_argument("--log", required=True, help="a new folder for the run log")
    parser.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    parser.add_argument("--last-day", type=date.fromisoformat, default=date.max)


def _add_correction_commands(subparsers) -> None:
    parser = _add_command(subparsers, "reassign", reassign, [RESULTS])
    parser.add_argument("--from-student", type=int, required=True)
    parser.add_argument("--to-student", type=int, required=True)
    parser.add_argument(
        "--date",
        type=datetime.fromisoformat,
        required=True,
        help="the tests' exact date or time",
    )
    parser.add_argument("--types", type=int, nargs="+", required=True)
    parser.add_argument(
        "--editor", required=True, help="who is recorded as having made the change"
    )

    parser = _add_command(subparsers, "purge", purge, [ACCOMMODATIONS, STUDENT_MASTER])
    parser.add_argument(
        "--code", type=int, required=True, help="the kind of accommodation"
    )
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the day of the last change",
    )


def _add_stream_commands(subparsers) -> None:
    stream_subparsers = subparsers.add_parser(
        "stream", help=stream.__doc__
    ).add_subparsers(dest="stream", required=True)
    for name, (start_stream, tables) in STREAMS.items():
        parser = _add_command(stream_subparsers, name, stream, tables, start_stream)
        parser.add_argument(
            "--arrivals", required=True, help="the folder in which files arrive"
        )
        parser.add_argument(
            "--interval",
            help="such as '10 minutes'; by default take in what is there and stop",
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="rollbook",
        description="Consolidate, check and correct student records on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    _add_consolidation_commands(subparsers)
    _add_inbox_commands(subparsers)
    _add_correction_commands(subparsers)
    for name, (job, tables) in TABLE_JOBS.items():
        _add_command(subparsers, name, table_job, tables, job)
    _add_stream_commands(subparsers)

    run_parser = _add_command(subparsers, "run", run)
    run_parser.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="one of the names that `list` shows",
    )
    run_parser.add_argument("--data", required=True, help="the folder of tables")
    run_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help=f"by default {AS_OF}"
    )

    subparsers.add_parser("list", help="Show the ready-made jobs and reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:36} {_get_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        args.action(spark, args)
    except JobError as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_intermediates(spark)
    return 0
