"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import sql
from rollbook.llm.queries import nearest_embeddings
from rollbook.llm.threshold_search import SortedListIndex, find_top_k_inner_products
from tests.builders import collect_sorted
from tests.llm.corpora import assert_matches_reference_sql, get_query_plan, write_tables

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
small_vectors = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        eligible = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in eligible
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@given(
    small_vectors,
    small_vectors,
    st.integers(1, 6),
    st.sampled_from([np.float64, object]),
)
def test_sorted_list_index_finds_top_k_with_many_ties(vectors, queries, k, dtype):
    index = SortedListIndex(np.array(vectors, dtype))
    for batch in (queries, queries[:1]):
        for query, rows, scores in zip(
            batch, *index.best(np.array(batch, dtype), k), strict=True
        ):
            expected = sorted(
                (-score, row) for row, score in enumerate(np.array(vectors) @ query)
            )[:k]
            assert sorted(zip(-scores, rows, strict=True)) == expected


def test_search_terminates_early_once_threshold_is_exceeded():
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 3)).round()
    index = SortedListIndex(vectors)
    query = np.array([[5.0, -2.0, 0.0]])
    assert sorted(index.best(query, 5)[1][0]) == sorted(vectors @ query[0])[-5:]
    assert index.scores_computed < 1_000


@pytest.mark.parametrize("largest", [2, 10**9])
def test_tiled_search_matches_brute_force(spark, largest):
    rng = Random(1)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 3, 4, 4, 4]))
            ],
        )
        for vec_id in rng.sample(range(-(10**18), 10**18), 300)
    ]
    queries = [*rows[:40], (7, [1, 0, 0, 0, 9])]
    queries_df = spark.createDataFrame(queries, VECTOR_SCHEMA)
    candidates_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = find_top_k_inner_products(
        queries_df, candidates_df, 4, shard_components=200, block_components=70
    )
    assert collect_sorted(result_df) == brute_force_top_k(queries, rows, 4)
    assert "Broadcast" not in get_query_plan(
        result_df
    ) and "Join" not in get_query_plan(result_df)


def test_query_matches_reference_sql(spark, large_dir):
    assert_matches_reference_sql(
        nearest_embeddings(spark, large_dir),
        sql.NEAREST_EMBEDDINGS,
        large_dir,
        "embeddings",
    )


def run_search(spark, data_dir, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return collect_sorted(
        nearest_embeddings(spark, write_tables(data_dir, embeddings=table))
    )


def test_skips_invalid_vectors_and_deduplicates_ids(spark, tmp_path):
    invalid_rows = [
        (100, None),
        (150, [1, None]),
        (200, [math.nan, 1]),
        (3, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (0, [1, -0.001]),
        (0, [1, -0.001]),
        (-50, []),
        (1, [0.5, 1]),
        (1, [2, 2]),
    ]
    assert run_search(spark, tmp_path, invalid_rows + valid_rows) == [
        (-50, 1, 0, 0),
        (-50, 2, 1, 0),
        (0, 1, 1, 256 * 128 - 256),
        (0, 2, -50, 0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1]), (2, [1])]], ids=["empty", "alone", "no query"]
)
def test_returns_no_rows_without_query_candidate_pairs(spark, tmp_path, rows):
    assert run_search(spark, tmp_path, rows) == []
