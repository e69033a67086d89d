"""Test fuzzy name matching for duplicate student detection. All student records are synthetic."""

import re
from datetime import date
from itertools import combinations
from random import Random

import pytest

from rollbook.operators.similarity import SMALL_BLOCK_THRESHOLD, find_similar_pairs
from rollbook.plans.identity.look_alikes import find_duplicate_candidates
from rollbook.sources.layouts import STUDENT_MASTER
from tests.builders import make_df, collect_sorted
from tests.test_operators import edit_distance
from tests.test_plans import get_query_plan

STUDENT_COLUMNS = "student_id district birth_date given_name family_name"
BIRTH_DATE = date(2012, 5, 1)


def get_final_plan(df) -> str:
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def make_students_with_same_birth_date(spark, count):
    students = [
        (student_id, "north", BIRTH_DATE, "A", f"{student_id // 2}" * 3)
        for student_id in range(count)
    ]
    return make_df(spark, STUDENT_MASTER, STUDENT_COLUMNS, *students)


@pytest.mark.parametrize("small_block", [0, 20, 1000])
def test_finds_all_similar_id_pairs_in_small_and_large_blocks(spark, small_block):
    random = Random(1)
    names = [
        None,
        *("".join(random.choices("ab𝔠", k=random.randrange(7))) for _ in range(25)),
    ]
    blocks = [1] * 60 + [2] * 9 + [3] * 9 + [4] + [None] * 25
    rows = [
        (block, random.choice(names), random.choice([None, *range(-3, 30)]))
        for block in blocks
    ]
    rows += rows[::3]
    min_distances = {}
    for (left_block, left_name, left_id), (
        right_block,
        right_name,
        right_id,
    ) in combinations((r for r in rows if None not in r), 2):
        if (
            left_block == right_block
            and left_id != right_id
            and (distance := edit_distance(left_name, right_name)) <= 2
        ):
            pair = min(left_id, right_id), max(left_id, right_id)
            min_distances[pair] = min(distance, min_distances.get(pair, distance))
    df = spark.createDataFrame(rows, "block int, name string, id bigint")
    pairs_df = find_similar_pairs(df, ["block"], "name", small_block, owner="id")
    assert collect_sorted(pairs_df) == sorted(
        (*pair, distance) for pair, distance in min_distances.items()
    )


def test_ignores_incomplete_rows_and_deduplicates_pairs(spark):
    base_rows = [
        (1, "north", BIRTH_DATE, "Ana", "Lee"),
        (1, "north", BIRTH_DATE, "Anna", "Lee"),
        (2, "north", BIRTH_DATE, " ANNA ", "lee"),
    ]
    base_rows += [
        (3, "north", BIRTH_DATE, "Anna", "Li"),
        (4, "south", BIRTH_DATE, "Ana", "Lee"),
        (None, "north", BIRTH_DATE, "Ana", "Lee"),
    ]
    incomplete_rows = [(None, BIRTH_DATE, "Ana", "Lee"), ("north", None, "Ana", "Lee")]
    incomplete_rows += [
        ("north", BIRTH_DATE, " ", "Lee"),
        ("north", BIRTH_DATE, "Ana", None),
    ]
    master_df = make_df(
        spark,
        STUDENT_MASTER,
        STUDENT_COLUMNS,
        *base_rows,
        *base_rows,
        *[(student_id, *row) for student_id in (5, 6) for row in incomplete_rows],
    )
    assert collect_sorted(find_duplicate_candidates(master_df)) == [
        (1, 2, 0),
        (1, 3, 2),
        (2, 3, 2),
    ]
    assert (
        collect_sorted(find_duplicate_candidates(make_df(spark, STUDENT_MASTER))) == []
    )


def test_small_birth_date_block_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_final_plan(
        find_duplicate_candidates(make_students_with_same_birth_date(spark, 100))
    )
    assert (
        len(re.findall("Exchange hashpartitioning.*birth_date", plan)) == 1
        and "SortMergeJoin" not in plan
    )


def test_rows_are_deduplicated_before_pairing(spark):
    pairs_df = find_duplicate_candidates(
        make_df(
            spark,
            STUDENT_MASTER,
            STUDENT_COLUMNS,
            *[(n, "north", BIRTH_DATE, "Ana", "Lee") for n in (1, 2) * 100],
        )
    )
    assert "collect_set" in get_final_plan(pairs_df) and collect_sorted(pairs_df) == [
        (1, 2, 0)
    ]


def test_skewed_birth_date_block_is_repartitioned_across_tasks(spark):
    plan = get_final_plan(
        find_duplicate_candidates(
            make_students_with_same_birth_date(spark, SMALL_BLOCK_THRESHOLD + 1)
        )
    )
    assert "Window" not in plan and re.search(
        r"Exchange hashpartitioning\(.*text.*REPARTITION_BY_NUM", plan
    )
