"""Tests for the physical plan properties that determine whether a job scales to very large tables."""

import io
import re
from contextlib import redirect_stdout
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.catalog import discover_jobs
from rollbook.operators.joins import (
    broadcast_if_small,
    lookup,
    salted_join,
    salted_lookup,
)

QUERY_FUNCTIONS = discover_jobs()


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(QUERY_FUNCTIONS[name](spark, sample_dir))


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(300_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    "name",
    [
        "merged_roster",
        "history_student_summary",
        "history_newest_episode",
        "history_best_known_record",
        "deciding_fields",
        "student_directory_union",
        "roster_key_reconciliation",
        "cross_feed_disagreements",
        "untested_learners",
        "status_rule_hits",
    ],
)
def test_aggregations_shuffle_once_after_partial_aggregation(plan, name):
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan(name))
    assert len(shuffle_inputs) == 1 and "partial_" in shuffle_inputs[0]


@pytest.mark.parametrize(
    "name",
    [
        "history_rows_with_student_dates",
        "race_forward_fill",
        "episode_fill_within_student",
        "history_episode_anomalies",
        "program_spells",
        "monthly_learner_census",
        "program_status_at_test",
        "proficiency_transitions",
        "status_audit_sample",
    ],
)
def test_windows_do_not_shuffle_all_raw_rows_of_a_key_to_one_partition(plan, name):
    plan_text = plan(name)
    window_exchanges = re.findall(
        r"Window \[(?:.*\n)*?.*Exchange (.*)\n((?:.*(?:Project|Filter) .*\n)*.*)",
        plan_text,
    )
    assert window_exchanges and "SinglePartition" not in plan_text
    for partitioning, source in window_exchanges:
        assert (
            "_block" in partitioning
            or "Aggregate" in source
            or "WindowGroupLimit" in source
        )


@pytest.mark.parametrize(
    "name",
    [
        "roster_statuses",
        "history_service_attributes",
        "episode_statuses",
        "enrolment_times",
    ],
)
def test_rules_and_date_parsing_use_no_python_udfs(plan, name):
    assert not re.search("Python|Arrow|Pandas", plan(name))


@pytest.mark.parametrize(
    ("name", "dates"), [("monthly_learner_census", 2), ("proficiency_transitions", 1)]
)
def test_date_used_in_filter_is_parsed_only_once(plan, name, dates):
    assert plan(name).count("regexp_replace") == dates


def test_predicate_pushdown_and_column_pruning(plan):
    pushed_filters = "".join(
        re.findall(r"PushedFilters: \[(.*?)\]", plan("purge_preview"))
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(accommodation_code,1)",
            "LessThan(last_changed,2022-02-16",
        )
    )
    assert "remarks" not in plan("history_student_summary") + plan("program_spells")
    assert "file_bytes" not in plan("files_as_of")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_against_aggregate_uses_aqe_skew_join(configure, skewed, how):
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], how).agg(
        F.sum("id")
    )
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_salted_join_distributes_right_side_hot_key(spark, configure, skewed):
    configure({"spark.sql.adaptive.enabled": False})
    joined_df = salted_join(spark.range(1).toDF("key"), skewed, ["key"], "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000


def test_salted_lookup_distributes_hot_key_from_single_input_partition(
    spark, configure, skewed
):
    configure({"spark.sql.adaptive.enabled": False})
    matched_df = salted_lookup(
        skewed.coalesce(1), spark.range(1).toDF("key"), ["key"], "semi", ["id"]
    )
    partition_sizes = [
        size for _, size in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000


def test_batch_purge_does_not_shuffle_full_table(spark, sample_dir, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    QUERY_FUNCTIONS["batch_purge"](spark, sample_dir)
    plan_nodes = [
        line
        for line in "".join(plans).splitlines()
        if not re.search("- (Project|Filter) ", line)
    ]
    scan_parents = [
        parent
        for parent, line in pairwise(plan_nodes)
        if "accommodations.parquet" in line
    ]
    assert len(scan_parents) == 2 and all(
        "BroadcastHashJoin" in parent for parent in scan_parents
    )
    assert re.search(r"SortMergeJoin .*_salt.*LeftOuter", "".join(plans))


def test_broadcasts_only_tables_within_size_limit(spark, skewed):
    lookup_df = spark.range(1000).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup(skewed, broadcast_if_small(lookup_df), ["key"], "semi")
    )
    assert "Broadcast" not in get_query_plan(
        lookup(
            skewed, broadcast_if_small(lookup_df, limit_bytes=10_000), ["key"], "semi"
        )
    )
