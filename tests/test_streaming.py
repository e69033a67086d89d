"""Tests that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.defaults import AS_OF
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    INBOX,
    STUDENT_MASTER,
    CORRECTION_REQUESTS,
)
from rollbook.sources.storage import publish
from rollbook.sources.tables import read_table, table_path
from rollbook.streaming import accommodations, assessments, inbox, sinks, sql, students
from rollbook.streaming.runner import Arrivals
from rollbook.streaming.sinks import UpsertSink
from tests.builders import make_arrow_table, records, collect_sorted
from tests.comparison import assert_matches_sql, connect_duckdb

NUM_BATCHES = 3

# Each case is (start function, streaming source table, static input tables, reference SQL for the final result).
STREAM_CASES = [
    (
        assessments.start_intake,
        ASSESSMENTS,
        [STUDENT_MASTER],
        sql.STREAM_ASSESSMENT_INTAKE,
    ),
    (assessments.start_deduplication, ASSESSMENTS, [], sql.STREAM_ASSESSMENT_DEDUP),
    (students.start_history_summary, HISTORY, [], sql.STREAM_HISTORY_UPSERT),
    (students.start_current_episodes, EPISODES, [], sql.STREAM_CURRENT_EPISODES),
    (
        accommodations.start_edit_alerts,
        ACCOMMODATIONS,
        [STUDENT_MASTER],
        sql.STREAM_INACTIVE_EDIT_ALERTS,
    ),
    (
        accommodations.start_editor_sittings,
        ACCOMMODATIONS,
        [],
        sql.STREAM_EDITOR_SESSIONS,
    ),
    (
        accommodations.start_purges,
        CORRECTION_REQUESTS,
        [ACCOMMODATIONS, STUDENT_MASTER],
        sql.STREAM_PURGE_REQUESTS,
    ),
    (inbox.start_feed_watch, INBOX, [], sql.STREAM_FEED_FRESHNESS),
]


def split_into_batch_files(data_dir, table, source_dir) -> Arrivals:
    """Randomly split a table's rows into files and return a source that reads one file per micro-batch."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    shuffled_indices = Random(1).sample(range(len(arrow_table)), len(arrow_table))
    source_dir.mkdir()
    for batch_id in range(NUM_BATCHES):
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_id::NUM_BATCHES]),
            source_dir / f"{batch_id}.parquet",
        )
    return Arrivals(str(source_dir), files_per_batch=1)


def run_with_restarts(start_stream, monkeypatch):
    """Run a stream to completion, failing and restarting it after every write, before it checkpoints its progress."""

    def publish_and_fail(df, path, **options):
        publish(df, path, **options)
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(sinks, "publish", publish_and_fail)
    for num_restarts in count():
        try:
            result_df = start_stream().finish()
        except (StreamingQueryException, InterruptedError) as error:
            assert "stopped on purpose" in str(error)
        else:
            assert num_restarts >= NUM_BATCHES
            return result_df


@pytest.mark.parametrize(
    ("start", "arriving", "stored", "statement"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_result_is_unaffected_by_batching_and_restarts(
    spark, data_dir, tmp_path, monkeypatch, start, arriving, stored, statement
):
    source = split_into_batch_files(data_dir, arriving, tmp_path / "in")
    static_dfs = [read_table(spark, data_dir, table) for table in stored]
    result_df = run_with_restarts(
        lambda: start(spark, source, *static_dfs, f"{tmp_path}/out"), monkeypatch
    )
    if start is inbox.start_feed_watch:
        result_df = inbox.flag_overdue(result_df, AS_OF)
    with connect_duckdb(data_dir) as connection:
        expected_columns = connection.sql(statement).columns
    assert_matches_sql(result_df.select(*expected_columns), statement, data_dir)


def test_purged_rows_are_backed_up_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = split_into_batch_files(awkward_dir, CORRECTION_REQUESTS, tmp_path / "in")
    accommodations_df = read_table(spark, awkward_dir, ACCOMMODATIONS)
    master_df = read_table(spark, awkward_dir, STUDENT_MASTER)
    remaining_df = run_with_restarts(
        lambda: accommodations.start_purges(
            spark, source, accommodations_df, master_df, f"{tmp_path}/out"
        ),
        monkeypatch,
    )
    backup_df = spark.read.parquet(f"{tmp_path}/out/backup").select(
        *accommodations_df.columns
    )
    assert not backup_df.isEmpty() and collect_sorted(
        remaining_df.union(backup_df)
    ) == collect_sorted(accommodations_df)


def test_intake_separates_accepted_and_quarantined_records(spark, sample_dir, tmp_path):
    master_df = read_table(spark, sample_dir, STUDENT_MASTER)
    assessments.start_intake(
        spark, Arrivals.of_table(sample_dir, ASSESSMENTS), master_df, str(tmp_path)
    ).finish()
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select("verdict").distinct()
        for name in ("accepted", "quarantine")
    )
    assert collect_sorted(accepted_df) == [("accepted",)]
    assert collect_sorted(quarantined_df) == [
        ("bad_date",),
        ("missing_id",),
        ("unknown_student",),
    ]


def test_upsert_sink_matches_dict_semantics_across_snapshots(spark, tmp_path):
    def to_df(pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    sink = UpsertSink(str(tmp_path), to_df([]).schema, ["key"], snapshot_after=2)
    rng, expected = Random(1), {}
    for batch_id in range(8):
        upserts, deletes = (
            [(key, batch_id) for key in rng.sample([None, *"abcde"], 2)]
            for _ in range(2)
        )
        sink.apply(to_df(upserts), batch_id, to_df(deletes))
        sink.apply(to_df([("passed again", batch_id)]), batch_id)
        expected = {
            key: value for key, value in expected.items() if key not in dict(deletes)
        } | dict(upserts)
        assert sorted(collect_sorted(sink.read(spark)), key=str) == sorted(
            expected.items(), key=str
        )
    assert sorted(path.name for path in tmp_path.glob("snapshot_*")) == [
        "snapshot_0",
        "snapshot_3",
        "snapshot_6",
    ]


def test_single_district_batch_reads_only_its_own_bucket(spark, tmp_path):
    def ingest(file_name, *rows):
        pq.write_table(
            make_arrow_table(EPISODES, records("district local_student_id", *rows)),
            tmp_path / "in" / file_name,
        )
        students.start_current_episodes(
            spark, Arrivals(f"{tmp_path}/in"), f"{tmp_path}/out"
        ).query.awaitTermination()

    (tmp_path / "in").mkdir()
    ingest("1.parquet", ("north", "1"), ("south", "2"))
    path_by_district = {
        pq.ParquetFile(path).read()["district"][0].as_py(): path
        for path in tmp_path.glob("out/*/*/*/*.parquet")
    }
    # Corrupt the other district's file so that reading it would fail the batch.
    path_by_district["south"].write_bytes(b"unreadable")
    ingest("2.parquet", ("north", "1"))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/students/changes_1"),
        "district record_count",
    ) == [("north", 2)]
