"""Tests for per-key distinct counts, compared with Spark's built-in count_distinct."""

import pytest
from pyspark.sql import functions as F

from rollbook.operators.counting import count_distinct_by_key
from tests.builders import collect_sorted
from tests.test_plans import get_query_plan


@pytest.mark.parametrize("hot_rows", [0, 2000])
def test_counts_are_exact_and_only_hot_keys_need_second_shuffle(spark, hot_rows):
    edge_cases = {
        "repeated": [3, 3, 1, 1, 2],
        "partly null": [None, 5, None, -5],
        "all null": [None, None],
        None: [1, 2],
    }
    values_by_key = (
        edge_cases
        | {f"key {i}": [i] for i in range(4000)}
        | {"hot": [n // 2 for n in range(hot_rows)]}
    )
    df = spark.createDataFrame(
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key string, id bigint",
    )
    actual_df = count_distinct_by_key(df, ["key"], "id")
    expected_df = df.groupBy("key").agg(F.min("id"), F.count_distinct("id"))
    assert ("count(distinct" in get_query_plan(actual_df)) == bool(hot_rows)
    assert actual_df.dtypes == [
        ("key", "string"),
        ("least", "bigint"),
        ("count", "bigint"),
    ]
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            count_distinct_by_key(
                spark.createDataFrame([], "key string, id bigint"), ["key"], "id"
            )
        )
        == []
    )
