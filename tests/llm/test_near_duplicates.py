"""Tests for near-duplicate grouping against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import crowded_links, minhash, sql
from rollbook.llm.minhash import MinHashConfig, compute_shingle_sets, compute_signatures
from rollbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rollbook.llm.queries import near_duplicate_components
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_matches_reference_sql,
    assert_rows,
    documents,
    lower,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)

parametrize_task_nodes = pytest.mark.parametrize(
    "task_nodes", [512, 1], ids=["in tasks", "as crowds"]
)


def shingles(text: str | None) -> set:
    tokens = words(lower(text or ""))
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_groups(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and roots[id_a] != roots[id_b]
            and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
        ):
            low, high = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    """Replace, insert or delete a few words. The same edits recur across copies, so they overlap in many ways."""
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(0, len(tokens), 7)
        tokens[position : position + rng.choice([0, 1, 1, 6])] = rng.sample(
            "xyz", rng.randrange(3)
        )
    return tokens


def make_near_duplicate_corpus() -> list[tuple]:
    rng, token_lists = Random(1), []
    for cluster, length in enumerate((20, 60, 130, 130)):
        base_tokens = [f"w{cluster}-{i}" for i in range(length)]
        token_lists += [
            apply_random_edits(rng, base_tokens, rng.randrange(cluster == 3, 5))
            for _ in range(50)
        ]
    token_lists += [
        [f"chain{i}" for i in range(start, start + 100)] for start in range(0, 180, 6)
    ]
    # Pair sets of 85, 84, 80 and 79 shingles with supersets of 100, so similarity is at or just below each threshold.
    for size in (85, 84, 80, 79):
        token_lists += [
            [f"edge{size}-{i}" for i in range(count + 4)] for count in (100, size)
        ]
    texts = [
        *map(" ".join, token_lists),
        "One  TWO",
        "one\ttwo\n",
        "two one",
        "É",
        "é",
        "a " * 7,
        "a " * 5,
        "",
        "",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@parametrize_task_nodes
@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, task_nodes, percent):
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(percent), task_nodes
    )
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "first.doc_id").toDF(*"abc"),
        brute_force_groups(rows, percent),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = near_duplicate_components(spark, sample_dir)
    assert_matches_reference_sql(
        result_df, sql.NEAR_DUPLICATE_COMPONENTS, sample_dir, "documents"
    )


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = Random(1)
    rows = []
    pair_counts = []
    original_confirmed = crowded_links._confirmed
    for doc_id in range(1500):
        edited_positions = set(rng.sample(range(150), doc_id % 6))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}" if i in edited_positions else f"w{i}"
                    for i in range(150)
                ),
            )
        )

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(crowded_links, "_confirmed", confirmed_spy)
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    base_set = shingles(rows[0][1])
    expected = [
        (doc_id,)
        for doc_id, text in rows
        if 5 * len(base_set & shingles(text)) >= 4 * len(base_set | shingles(text))
    ]
    assert collect_sorted(groups_df.filter("first.doc_id = 0"), "doc_id") == expected
    assert 0 < sum(pair_counts) < 2 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    long_text = rows[5][1]
    near_duplicates = [
        (9500, long_text + " more", "en", "b"),
        (None, long_text.replace("the ", "THE  "), None, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows + near_duplicates))
    expected_df = add_conflicting_columns(documents(spark, dict.fromkeys(rows)))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df, map(tuple, expected_df.collect()))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert (
        collect_sorted(drop_near_duplicates(documents(spark, rows)), "doc_id text")
        == rows
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    config = MinHashConfig(universe_bits=10)
    [shingle_hashes] = compute_shingle_sets(
        pa.array([" ".join(map(str, range(3000)))[:400]]), 5
    )
    rng = np.random.RandomState(config.seed)
    initial_permutation = rng.permutation(1024)
    ranks = rng.permutation(1024)
    positions = initial_permutation[(shingle_hashes >> 54).astype(int)]
    shifts = range(1, config.bands * config.band_rows + 1)
    assert compute_signatures([shingle_hashes], config)[0].tolist() == [
        np.roll(ranks, -shift)[positions].min() for shift in shifts
    ]


@pytest.mark.parametrize("size", [100, 3 * minhash._SHINGLE_BATCH_SIZE])
def test_hash_and_band_collision_rates_follow_jaccard_similarity(size):
    config = MinHashConfig()
    rng = np.random.default_rng(1)
    unions = rng.integers(2**64, size=(60, size), dtype=np.uint64)
    offset = size // 10
    collisions = compute_signatures(
        list(unions[:, offset:]), config
    ) == compute_signatures(list(unions[:, :-offset]), config)
    assert collisions.mean() == pytest.approx(0.8, abs=0.02)
    assert collisions.reshape(-1, config.band_rows).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.03
    )
