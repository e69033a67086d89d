"""Tests for approximate aggregations and sampling, compared with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rollbook.plans.quality.audits import (
    approx_placeholder_ids,
    sample_by_status,
    status_audit_sample,
)
from rollbook.plans.reports.scores import (
    PERCENTILE_RANKS,
    approx_score_percentiles,
    approx_students_tested,
    estimate_distinct_students,
    build_student_sketches,
)
from rollbook.sources.layouts import ASSESSMENTS, EPISODES, HISTORY, RESULTS, SUPPLEMENT
from rollbook.sources.tables import read_extract, read_table
from tests.builders import collect_sorted
from tests.comparison import connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def aggregate_by_type_and_year(
    data_dir: str,
    agg_expr: str,
    non_null_column: str,
    year_grouping: str = "year(assessment_date)",
) -> dict:
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            f"""SELECT assessment_type, year(assessment_date), {agg_expr} FROM test_results
            WHERE assessment_type IS NOT NULL AND assessment_date IS NOT NULL AND {non_null_column} IS NOT NULL
            GROUP BY assessment_type, {year_grouping}"""
        )
        return {
            (assessment_type, year): value
            for assessment_type, year, value in groups.fetchall()
        }


def test_distinct_student_estimates_are_within_three_percent(spark, data_dir):
    exact_counts = aggregate_by_type_and_year(
        data_dir,
        "[count(*), count(DISTINCT student_id)]",
        "student_id",
        "ROLLUP (year(assessment_date))",
    )
    estimates = approx_students_tested(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for assessment_type, year, result_count, estimate in estimates:
        assert [result_count, estimate] == [
            exact_counts[assessment_type, year][0],
            pytest.approx(exact_counts[assessment_type, year][1], rel=0.03),
        ]


def test_incremental_sketches_match_full_load_and_have_bounded_size(spark):
    results = spark.range(300_000).select(
        (F.col("id") % 200_000).alias("student_id"),
        F.lit(77).alias("assessment_type"),
        F.lit("2021-05-01").cast("timestamp_ntz").alias("assessment_date"),
        (F.col("id") < 170_000).alias("loaded_first"),
    )
    merged_sketches = build_student_sketches(
        results.filter("NOT loaded_first"),
        earlier=build_student_sketches(results.filter("loaded_first")),
    )
    estimates = collect_sorted(estimate_distinct_students(merged_sketches))
    assert estimates == collect_sorted(
        estimate_distinct_students(build_student_sketches(results.repartition(3)))
    )
    assert estimates[0] == (77, None, 300_000, pytest.approx(200_000, rel=0.03))
    assert len(merged_sketches.first().sketch) < 129 * 1024


def test_estimates_are_independent_of_row_order(spark, large_dir):
    reordered_df = (
        read_table(spark, large_dir, RESULTS)
        .orderBy(F.xxhash64("result_id"))
        .coalesce(1)
    )
    assert collect_sorted(
        estimate_distinct_students(build_student_sketches(reordered_df))
    ) == collect_sorted(approx_students_tested(spark, large_dir))


def test_approx_percentiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    scores_by_group = aggregate_by_type_and_year(
        data_dir, "list_sort(list(scale_score))", "scale_score"
    )
    estimates = collect_sorted(approx_score_percentiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*group, rank) for group in sorted(scores_by_group) for rank in PERCENTILE_RANKS
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[1], row[4]))
    for assessment_type, year, rank, score_count, estimate in estimates:
        scores = scores_by_group[assessment_type, year]
        assert score_count == len(scores) and estimate in scores
        assert bisect_left(scores, estimate) <= len(scores) * (rank + 0.2) / 100 + 1
        assert bisect_right(scores, estimate) >= len(scores) * (rank - 0.2) / 100 - 1


def test_detects_all_frequent_ids_and_no_rare_ids(spark, data_dir):
    estimated_counts = {
        row[:3]: row[3]
        for row in collect_sorted(approx_placeholder_ids(spark, data_dir))
    }
    assert estimated_counts
    for layout in (HISTORY, EPISODES, ASSESSMENTS):
        non_null_id_df = read_extract(spark, data_dir, layout).filter(
            "local_student_id IS NOT NULL"
        )
        exact_counts = Counter(
            collect_sorted(non_null_id_df, "district local_student_id")
        )
        total = exact_counts.total()
        for student_key, row_count in exact_counts.items():
            estimate = estimated_counts.pop((layout.table, *student_key), None)
            if estimate is None:
                assert row_count < 0.004 * total
            else:
                assert (
                    row_count >= 0.002 * total
                    and abs(estimate - row_count) <= 0.001 * total
                )
    assert not estimated_counts


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    supplement = read_extract(spark, data_dir, SUPPLEMENT)
    strata, seen = defaultdict(list), set()
    for row_id, district, per_id, status in collect_sorted(
        supplement, "row_id district per_id lep_status"
    ):
        if per_id is not None and (district, per_id) not in seen:
            seen.add((district, per_id))
            strata[district, status].append((per_id, row_id))

    sample = collect_sorted(status_audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter((row[0], row[3]) for row in sample) == {
        key: min(5, len(members)) for key, members in strata.items()
    }
    assert all(
        stratum_size == len(strata[district, status])
        for district, _, _, status, stratum_size in sample
    )
    relative_positions = [
        (strata[district, status].index((per_id, row_id)) + 0.5) / stratum_size
        for district, per_id, row_id, status, stratum_size in sample
    ]
    assert mean(relative_positions) == pytest.approx(0.5, abs=0.04)
    assert collect_sorted(sample_by_status(supplement.repartition(5))) == sample
    assert collect_sorted(sample_by_status(supplement, seed=1)) != sample
