"""Tests for exports, archives and version tables that persist across runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollbook.plans.consolidation.episodes import DELIVERY_KEY
from rollbook.plans.quality.codes import count_rule_hits
from rollbook.plans.records.exports import archive_deliveries, export_by_entry_date
from rollbook.plans.records.history import history_distinct_records
from rollbook.plans.records.versions import (
    VersionHistory,
    update_version_history,
    build_version_history,
)
from rollbook.sources.layouts import EPISODES, HISTORY, SUPPLEMENT
from rollbook.sources.tables import read_extract, read_table
from tests.builders import read_exported_rows, make_df, collect_sorted


@pytest.mark.parametrize("newest_first", [True, False])
def test_sorted_export_file_name_order_matches_line_numbers(
    spark, configure, sample_dir, tmp_path, newest_first
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    history_df = read_table(spark, sample_dir, HISTORY)
    export_by_entry_date(
        history_df, f"{tmp_path}/out", newest_first, files_per_folder=2
    )

    rows = read_exported_rows(tmp_path / "out")
    dates = sorted(
        (row["entry_date"] for row in rows if row["entry_date"]), reverse=newest_first
    )
    assert [
        len(list(directory.glob("*.csv")))
        for directory in (tmp_path / "out").glob("ranges=000000000?")
    ] == [2] * 4
    assert [int(row["line_no"]) for row in rows] == list(
        range(1, history_df.count() + 1)
    )
    assert [row["entry_date"] for row in rows] == dates + [""] * (
        len(rows) - len(dates)
    )


def test_rearchiving_overwrites_date_partition_with_latest_delivery(spark, tmp_path):
    def archive(*deliveries):
        rows = [(name, datetime(2022, 2, day, hour)) for name, day, hour in deliveries]
        archived_df = archive_deliveries(
            make_df(spark, EPISODES, "file_name modified_at", *rows),
            f"{tmp_path}/archive",
        )
        return collect_sorted(archived_df, "run_date file_name")

    assert archive(("a", 1, 8), ("b", 2, 8), ("c", 2, 7)) == [
        ("20220201", "a"),
        ("20220202", "b"),
    ]
    first_day_files = sorted(
        tmp_path.glob("archive/district=north/run_date=20220201/*")
    )
    for delivery in (("later", 2, 9), ("later", 2, 9), ("earlier", 2, 6)):
        assert archive(delivery) == [("20220201", "a"), ("20220202", "later")]
    assert (
        first_day_files
        and sorted(tmp_path.glob("archive/district=north/run_date=20220201/*"))
        == first_day_files
    )


def test_out_of_order_incremental_updates_match_full_rebuild(spark, data_dir, tmp_path):
    episodes_df = read_extract(spark, data_dir, EPISODES)
    batch_col = F.pmod(F.xxhash64(*DELIVERY_KEY), F.lit(3))
    build_version_history(episodes_df.filter(batch_col == 0), f"{tmp_path}/0")
    for step, batch_id in enumerate((1, 2, 1), 1):
        previous = VersionHistory.read(spark, f"{tmp_path}/{step - 1}")
        updated = update_version_history(
            previous, episodes_df.filter(batch_col == batch_id), f"{tmp_path}/{step}"
        )
    rebuilt = build_version_history(episodes_df, f"{tmp_path}/rebuilt")
    assert collect_sorted(updated.versions) == collect_sorted(rebuilt.versions)
    assert collect_sorted(updated.deliveries) == collect_sorted(rebuilt.deliveries)


def test_distinct_records_are_written_with_all_columns(spark, awkward_dir, tmp_path):
    history_distinct_records(spark, awkward_dir, f"{tmp_path}/kept")
    columns = ["district", *HISTORY.fields]
    expected_df = read_extract(spark, awkward_dir, HISTORY).select(*columns).distinct()
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/kept").select(*columns)
    ) == collect_sorted(expected_df)


def test_count_rule_hits_accepts_arbitrary_rules(spark):
    df = make_df(
        spark, SUPPLEMENT, "iep lep_status", ("Yes", "1"), ("No", "1"), (None, None)
    )
    hits_df = count_rule_hits(
        df, [F.col("iep") == "Yes", F.col("lep_status") == "1", F.lit(False)]
    )
    assert collect_sorted(hits_df) == [
        ("north", 1, 1, 1),
        ("north", 2, 2, 1),
        ("north", 3, 0, 0),
    ]
