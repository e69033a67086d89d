"""Tests for cross-document line deduplication, checked against an in-memory reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from rollbook.llm import sql
from rollbook.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from rollbook.llm.queries import shared_line_removal
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_matches_reference_sql,
    assert_rows,
    make_document_table,
    documents,
    lower,
    make_edge_case_rows,
    get_query_plan,
    write_tables,
    add_conflicting_columns,
)

NOTICE = "All rights reserved, worldwide."


def remove_shared_lines_reference(
    rows: list[tuple], config: LineDedupConfig = LineDedupConfig()
) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    def should_keep(line: str, doc_id: int) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < config.min_length
            or len(doc_ids) < config.min_documents
            or doc_id == max(doc_ids)
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in rows
    ]


def make_boilerplate_corpus() -> list[tuple]:
    rng = Random(1)
    frequent_lines = [
        NOTICE,
        f"\t {NOTICE.upper()}\r",
        f"\u00a0{NOTICE}",
        "",
        "𝔞" * 19,
        "𝔞" * 20,
        "É" * 25,
        "é" * 25,
    ]

    def generate_line() -> str:
        return (
            rng.choice(frequent_lines)
            if rng.random() < 0.3
            else f"a line that few have, {rng.randrange(700)}"
        )

    doc_ids = rng.sample(range(999), 400)
    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(14))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("partitions", [1, 23])
@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(0, 1), LineDedupConfig(21, 5)]
)
def test_keeps_duplicate_lines_only_in_document_with_highest_id(
    spark, partitions, rule
):
    rows = make_boilerplate_corpus()
    deduped_df = drop_duplicate_lines(
        documents(spark, rows).repartition(partitions), rule
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in remove_shared_lines_reference(rows, rule)
    ]
    assert_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    "rows",
    [None, [], [*make_boilerplate_corpus(), (-1, None)]],
    ids=["sample", "empty", "made"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, rows):
    data_dir = (
        sample_dir
        if rows is None
        else write_tables(tmp_path, documents=make_document_table(rows))
    )
    assert_matches_reference_sql(
        shared_line_removal(spark, data_dir),
        sql.SHARED_LINE_REMOVAL,
        data_dir,
        "documents",
    )


def test_bitmaps_are_run_length_encoded_and_use_range_partitioning_on_hash(spark):
    rows = [
        (1, "\n".join(["a", "b", *[NOTICE] * 50_000, "c"])),
        (2, f"{NOTICE}\nd\n{NOTICE}"),
        (3, NOTICE),
        (4, "e"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted(bitmaps_df, "doc_id flips") == [
        (1, [2, 50_002]),
        (2, [0, 1, 2, 3]),
    ]
    assert "rangepartitioning(hash" in get_query_plan(bitmaps_df)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    other_line = "Another line that is long enough."
    rows = [
        (1, NOTICE),
        (1, NOTICE),
        (2, NOTICE),
        (None, other_line),
        (-5, other_line),
        (-4, other_line),
        (-4, other_line),
    ]
    expected = [*rows[:3], (None, ""), (-5, ""), *rows[-2:]]
    docs_df = add_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df,
        map(
            tuple,
            add_conflicting_columns(
                documents(spark, expected + make_edge_case_rows())
            ).collect(),
        ),
    )
