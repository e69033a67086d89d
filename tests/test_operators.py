"""Test the generic operators against brute-force reference implementations on random rows."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.errors import MissingColumnsError
from rollbook.operators.changes import delete_matching, update_where
from rollbook.operators.contraction import local_offers
from rollbook.operators.graph import connected_components, resolve_chains
from rollbook.operators.intervals import find_best_covering_interval, merge_intervals
from rollbook.operators.joins import (
    join_group_aggregates,
    flag_matched,
    flag_unmatched,
    join_first_rows,
    lookup,
    salted_join,
)
from rollbook.operators.ordered import (
    forward_fill,
    nulls_last,
    add_global_row_number,
    add_running_aggregates,
    with_lag_columns,
)
from rollbook.operators.reduce import (
    deduplicate_with_counts,
    keep_first,
    keep_last,
    priority_union,
)
from rollbook.operators.shaping import conform_to_layout, drop_columns
from rollbook.operators.similarity import LONG_TEXT_THRESHOLD, find_similar_pairs
from tests.builders import collect_sorted

KEYED_SCHEMA = "row_id bigint, key string, value int"


@pytest.fixture(params=[1, 2])
def random(request) -> Random:
    return Random(request.param)


def make_keyed_rows(random: Random, count: int = 200) -> list[tuple]:
    """Generate unordered rows matching `KEYED_SCHEMA`, with a hot key, a null key and many null values."""
    ids = random.sample(range(-5000, 5000), count)
    keys = random.choices(
        ["hot", "a", "b", "c", None], weights=[5, 1, 1, 1, 1], k=count
    )
    return [
        (row_id, key, random.choice([None] * 6 + [1, 2, 3]))
        for row_id, key in zip(ids, keys, strict=True)
    ]


def test_keep_first_and_last_return_whole_rows_regardless_of_partitioning(
    spark, random
):
    rows = make_keyed_rows(random)
    df = spark.createDataFrame(rows, KEYED_SCHEMA).repartition(random.randint(2, 7))
    for deduplicate, reference_fn in ((keep_first, min), (keep_last, max)):
        expected = sorted(
            reference_fn(row for row in rows if row[1] == key)
            for key in {row[1] for row in rows}
        )
        assert collect_sorted(deduplicate(df, ["key"])) == expected
        assert (
            collect_sorted(deduplicate(deduplicate(df, ["key"]), ["key"])) == expected
        )


def test_deduplicate_with_counts_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(5, "a", None), (2, "a", None), (3, "a", 1)], KEYED_SCHEMA
    )
    assert collect_sorted(deduplicate_with_counts(df), "row_id last_row_id copies") == [
        (2, 5, 2),
        (3, 3, 1),
    ]


def test_priority_union_takes_whole_row_from_highest_priority_table(spark):
    primary_df = spark.createDataFrame([(9, "a", None)], KEYED_SCHEMA)
    fallback_df = spark.createDataFrame(
        [(1, "a", 1, "x"), (3, "b", 3, "y"), (2, "b", 2, "z")],
        f"{KEYED_SCHEMA}, note string",
    )
    assert collect_sorted(
        priority_union([primary_df, fallback_df], ["key"]), "key value note"
    ) == [("a", None, None), ("b", 2, "z")]


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert collect_sorted(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted(
        lookup(df, lookup_df, ["key"], "inner", nulls_match=True)
    ) == [(None, 2), ("a", 1)]
    assert collect_sorted(
        flag_matched(df, lookup_df.union(lookup_df), ["key"], "known").filter("known")
    ) == [("a", True)]
    assert collect_sorted(
        flag_unmatched(df, lookup_df.union(lookup_df), ["key"], "unknown").filter(
            "NOT unknown"
        )
    ) == [("a", False)]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_left_join(spark, random, nulls_match):
    left_rows = [*make_keyed_rows(random, 30), (9999, "unmatched", 1)]
    right_rows = make_keyed_rows(random)
    expected = Counter()
    for row_id, key, _ in left_rows:
        matched_ids = [
            right_row[0]
            for right_row in right_rows
            if right_row[1] == key and (key is not None or nulls_match)
        ]
        expected.update((row_id, right_id) for right_id in matched_ids or [None])
    right_df = spark.createDataFrame(
        right_rows, "partner bigint, key string, other int"
    )
    joined_df = salted_join(
        spark.createDataFrame(left_rows, KEYED_SCHEMA),
        right_df,
        ["key"],
        "partner",
        nulls_match=nulls_match,
    )
    assert Counter(collect_sorted(joined_df, "row_id partner")) == expected


def test_join_first_rows_joins_three_tables_without_fan_out(spark):
    base_df = spark.createDataFrame(
        [(2, "a", 20), (1, "a", 10), (3, None, 30), (4, "b", 40)], KEYED_SCHEMA
    )
    second_df = spark.createDataFrame(
        [(7, "a", None), (8, "a", 8), (9, None, 9), (1, "z", 1)], KEYED_SCHEMA
    )
    third_df = spark.createDataFrame(
        [(1, "b", "x"), (2, "b", "y")], "row_id bigint, key string, `No. 1` string"
    )
    joined_df = join_first_rows([base_df, second_df, third_df], ["key"])
    assert joined_df.columns == ["key", "value_x", "value_y", "No. 1"]
    assert collect_sorted(joined_df) == [
        (None, 30, 9, None),
        ("a", 10, None, None),
        ("b", 40, None, "x"),
    ]


def test_group_aggregates_are_joined_to_every_row_of_group(spark, random):
    rows = make_keyed_rows(random)
    aggregates = {"least": (F.min, F.col("row_id")), "size": (F.sum, F.lit(1))}
    groups = {key: [row[0] for row in rows if row[1] == key] for _, key, _ in rows}
    expected = [
        (
            (*row, min(groups[row[1]]), len(groups[row[1]]))
            if row[1]
            else (*row, None, None)
        )
        for row in rows
    ]
    assert collect_sorted(
        join_group_aggregates(
            spark.createDataFrame(rows, KEYED_SCHEMA), ["key"], aggregates
        )
    ) == sorted(expected)


@pytest.mark.parametrize("block_bits", [0, 7, 16])
def test_blockwise_forward_fill_matches_single_pass(spark, random, block_bits):
    rows = make_keyed_rows(random)
    last_value_by_key, expected = {}, []
    for row_id, key, value in sorted(rows):
        if value is not None:
            last_value_by_key[key] = value
        expected.append((row_id, key, last_value_by_key.get(key)))
    filled_df = forward_fill(
        spark.createDataFrame(rows, KEYED_SCHEMA),
        ["key"],
        {"value": F.col("value")},
        block_bits=block_bits,
    )
    assert collect_sorted(filled_df) == expected


def test_running_sums_carry_across_blocks(spark, random):
    rows = make_keyed_rows(random)
    running_sums_df = add_running_aggregates(
        spark.createDataFrame(rows, KEYED_SCHEMA),
        ["key"],
        {"seen": (F.sum, F.lit(1))},
        F.col("row_id"),
        8,
    )
    expected = [
        (row_id, sum(other[1] == key and other[0] <= row_id for other in rows))
        for row_id, key, _ in rows
    ]
    assert collect_sorted(running_sums_df, "row_id seen") == sorted(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_global_row_numbers_span_partitions_with_nulls_last(
    spark, configure, random, descending
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = make_keyed_rows(random)
    numbered_df = add_global_row_number(
        spark.createDataFrame(rows, KEYED_SCHEMA),
        [nulls_last(F.col("value"), descending), "row_id"],
        "line",
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is None,
            (row[2] or 0) * (-1 if descending else 1),
            row[0],
        ),
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [(row.line, row.row_id) for row in numbered_df.collect()] == [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_lag_columns_are_partitioned_by_key(spark, random):
    rows = make_keyed_rows(random)
    preceding_ids = {
        row_id: [other[0] for other in rows if other[1] == key and other[0] < row_id]
        for row_id, key, _ in rows
    }
    lagged_df = with_lag_columns(
        spark.createDataFrame(rows, KEYED_SCHEMA), ["key"], ["row_id"], ["row_id"]
    )
    assert dict(collect_sorted(lagged_df, "row_id previous_row_id")) == {
        row_id: max(ids) for row_id, ids in preceding_ids.items() if ids
    }


def random_intervals(random: Random, count: int) -> list[tuple]:
    starts = [random.randrange(600) for _ in range(count)]
    lengths = random.choices([0, 1, 2, 5, 17, 64], k=count)
    return [
        (interval_id, random.choice("ab"), start, start + lengths[interval_id])
        for interval_id, start in enumerate(starts)
    ]


def test_merges_overlapping_and_adjacent_intervals(spark, random):
    intervals = random_intervals(random, 60)
    expected = []
    for key in "ab":
        key_intervals = [
            (start, end)
            for _, interval_key, start, end in intervals
            if interval_key == key
        ]
        covered = {
            point for start, end in key_intervals for point in range(start, end + 1)
        }
        run_starts = sorted(point for point in covered if point - 1 not in covered)
        run_ends = sorted(point for point in covered if point + 1 not in covered)
        for run_number, (run_start, run_end, previous_end) in enumerate(
            zip(run_starts, run_ends, [None, *run_ends], strict=False), 1
        ):
            expected.append(
                (
                    key,
                    run_number,
                    run_start,
                    run_end,
                    sum(run_start <= start <= run_end for start, _ in key_intervals),
                    previous_end,
                )
            )
    df = spark.createDataFrame(intervals, "id int, key string, start int, end int")
    assert collect_sorted(merge_intervals(df, ["key"], F.lit(1))) == expected


def test_finds_best_covering_interval_for_every_point(spark, random):
    intervals = [
        *random_intervals(random, 120),
        (-1, "a", 300, 70000),
        (500, "b", 40, 30),
        (501, "d", 9, 8),
    ]
    points = [(key, point) for key in "abcd" for point in range(700)]
    covering_ids = {
        (key, point): [
            interval_id
            for interval_id, interval_key, start, end in intervals
            if interval_key == key and start <= point <= end
        ]
        for key, point in points
    }
    result_df = find_best_covering_interval(
        spark.createDataFrame(points * 2, "key string, point int"),
        spark.createDataFrame(intervals, "id int, key string, start int, end int"),
        ["key"],
        rank=F.col("id"),
    )
    min_start_by_key = {
        key: min(
            start for _, interval_key, start, _ in intervals if interval_key == key
        )
        for key in "abd"
    }
    assert collect_sorted(result_df) == [
        (key, point, min_start_by_key[key], max(covering_ids[key, point], default=None))
        for key, point in points
        if key in min_start_by_key
    ]


def test_resolves_chains_of_any_length_and_returns_null_for_cycles(spark, random):
    successors = {
        node: node + 1 for node in range(1000, 1000 + random.randint(65, 140))
    }
    successors |= {node: random.randrange(110) for node in range(100)}
    successors |= {200: 201, 201: 202, 202: 200, 203: 200, 300: 301, 301: None}

    def follow_chain(node):
        for hops in range(len(successors) + 1):
            if successors.get(node) is None:
                return node, hops
            node = successors[node]
        return None, None

    edges_df = spark.createDataFrame(
        list(successors.items()), "node bigint, successor bigint"
    )
    assert collect_sorted(resolve_chains(edges_df)) == [
        (node, *follow_chain(node)) for node in sorted(successors)
    ]


def reference_connected_components(edges: list[tuple]) -> list[set]:
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return components


@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=25)
)
def test_local_contraction_maps_each_node_to_lowest_hash_node_in_component(edges):
    def hash_node(node):
        return node * 7 % 23

    rows = [
        {"a": a, "b": b, "hash_a": hash_node(a), "hash_b": hash_node(b)}
        for a, b in edges
    ]
    [result_batch] = local_offers([pa.RecordBatch.from_pylist(rows)])
    expected = {
        node: min(component, key=hash_node)
        for component in reference_connected_components(edges)
        for node in component
    }
    assert {row["node"]: row["offer"] for row in result_batch.to_pylist()} == expected


@pytest.mark.parametrize("few_partitions", [True, False])
@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_match_reference(
    spark, configure, random, few_partitions, edges_per_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": few_partitions})
    path = random.sample(range(1000, 2000), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((-1, leaf) for leaf in range(3000, 3050)),
        (5000, 5000),
        (5001, None),
    ]
    edges += [(random.randrange(200), random.randrange(200)) for _ in range(120)]
    expected = reference_connected_components(
        [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    )

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    actual = dict(
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(actual.values()) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[j] + (left_char != right_char),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("small_block", [1, 1000])
def test_finds_all_text_pairs_within_max_edit_distance(spark, random, small_block):
    alphabet = "ab𝔠 "
    texts = set()
    for length in (
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        13,
        14,
        20,
        45,
        LONG_TEXT_THRESHOLD,
        LONG_TEXT_THRESHOLD + 2,
        61,
        75,
    ):
        original = "".join(random.choices(alphabet, k=length))
        for _ in range(22):
            variant = original
            for _ in range(random.randrange(4)):
                position = random.randrange(len(variant) + 1)
                variant = (
                    variant[:position]
                    + random.choice(["", *alphabet])
                    + variant[position + random.randrange(2) :]
                )
            texts.add(variant)
    candidate_pairs = [
        (left, right)
        for left, right in combinations(sorted(texts), 2)
        if abs(len(left) - len(right)) <= 2
    ]
    expected = [
        (1, *pair, distance)
        for pair in candidate_pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    df = spark.createDataFrame(
        [*((1, text) for text in texts), (2, "a"), (None, "a"), (None, "b")],
        "block int, name string",
    )
    assert (
        collect_sorted(find_similar_pairs(df, ["block"], "name", small_block))
        == expected
    )


def test_update_where_evaluates_against_original_row(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], KEYED_SCHEMA)
    updated_df = update_where(
        df, F.col("key") == "a", {"key": "b", "value": F.col("row_id") + 9}
    )
    assert updated_df.dtypes == df.dtypes
    assert collect_sorted(updated_df) == [(1, "b", 10), (2, "b", 2), (3, None, 3)]


def test_delete_matching_keeps_rows_with_null_condition_or_key(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (2, "a", 2), (3, "a", None), (4, None, 1), (5, "b", 1)],
        KEYED_SCHEMA,
    )
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted(
        delete_matching(df, F.col("value") == 1, keys_df, ["key"]), "row_id"
    ) == [(2,), (3,), (4,), (5,)]


def test_conform_to_layout_null_fills_missing_columns_and_appends_extras(spark):
    conformed_df = conform_to_layout(
        spark.range(1), ["a", "b"], {"extra": F.lit(1), "b": F.lit("x")}
    )
    assert conformed_df.dtypes == [("a", "string"), ("b", "string"), ("extra", "int")]
    assert collect_sorted(conformed_df) == [(None, "x", 1)]


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="gone"):
        drop_columns(spark.range(1), ["id", "gone"])
