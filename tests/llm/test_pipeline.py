"""Tests for the corpus pipeline, checking each stage on the output of the previous one."""

import re
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from rollbook.llm import queries
from rollbook.llm.__main__ import main
from rollbook.llm.corpus import read_corpus_table
from rollbook.sources.storage import materialize
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_document_table,
    make_edge_case_rows,
    get_query_plan,
    write_tables,
    read_stored_rows,
)
from tests.llm.test_line_dedup import remove_shared_lines_reference
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_tokens import assert_valid_packing


def test_each_stage_correctly_transforms_previous_output(spark, sample_dir):
    stage_dfs = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted(df, "doc_id text") for df in stage_dfs[1:-1]
    )

    passes_quality = dict(
        collect_sorted(queries.quality_verdicts(spark, sample_dir), "doc_id kept")
    )
    assert filtered == sorted(
        row
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
        if passes_quality[row[0]]
    )
    assert line_deduped == remove_shared_lines_reference(filtered) != filtered
    root_ids = {root_id for _, _, root_id in brute_force_groups(line_deduped, 80)}
    assert (
        doc_deduped
        == [row for row in line_deduped if row[0] in root_ids]
        != line_deduped
    )
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    mixed_words, deduped_words = (
        sum(len(text.split()) for _, text in rows) for rows in (mixed, doc_deduped)
    )
    assert mixed_words == pytest.approx(1.5 * deduped_words, rel=0.01)
    assert_valid_packing(stage_dfs[-1].collect(), mixed)


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], set()), (make_edge_case_rows(), {None, -(2**63), 9006, 9008, 2**63 - 1})],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, rows, survivors
):
    pieces_df = run(spark, write_tables(tmp_path, documents=make_document_table(rows)))
    assert {piece.doc_id for piece in pieces_df.collect()} == survivors


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.shared_line_removal,
        queries.quality_verdicts,
        queries.url_verdicts,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    plans.append(get_query_plan(query(spark, sample_dir)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_cli_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    args = ["shared_line_removal", "--data", sample_dir, "--output", f"{tmp_path}/out"]
    assert (main(args), main(args)) == (0, 1)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        read_stored_rows(sample_dir, "documents", "doc_id")
    )
