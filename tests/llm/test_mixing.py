"""Tests for source mixing: targets against exact fractions, and samplers against their expected distributions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import (
    NUM_URNS,
    MixConfig,
    round_robin_weights,
    mix_documents,
    weights_by_source,
    plan_mix,
    compute_shard_quotas,
)
from rollbook.llm.queries import source_mix
from rollbook.llm.sampling import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    permute_index,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_document_table,
    documents,
    make_edge_case_rows,
    get_query_plan,
    write_tables,
    read_stored_rows,
    add_conflicting_columns,
    words,
)


def number(value: int):
    return F.lit(value).cast("bigint")


def compute_exact_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while capped := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def make_skewed_rows(num_rows: int, num_sources: int) -> list[tuple]:
    rng = Random(1)
    sources = [
        "hot" if i % 3 == 0 else f"s{rng.randrange(num_sources)}"
        for i in range(num_rows)
    ]
    return [
        (doc_id, "w " * rng.randint(1, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "corpus", ["sample", "odd", "many sources", "no words", "empty"]
)
def test_each_source_is_within_half_a_document_of_its_target(
    spark, sample_dir, tmp_path, corpus
):
    rows = {
        "sample": read_stored_rows(
            sample_dir, "documents", "doc_id", "text", "lang", "source"
        ),
        "odd": make_edge_case_rows() + make_skewed_rows(300, 4),
        "many sources": make_skewed_rows(3000, 2 * NUM_URNS),
        "no words": [(1, None, "en", None), (2, " ", "en", "a")],
        "empty": [],
    }[corpus]
    mixed_rows = source_mix(
        spark, write_tables(tmp_path, documents=make_document_table(rows))
    ).collect()
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    targets = compute_exact_targets(source_sizes)

    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_shard_quotas_assign_each_block_once_and_are_balanced(spark):
    config = MixConfig(volume=1.5, max_epochs=2, block_words=4, min_shards=37)
    plan = plan_mix(
        documents(spark, make_skewed_rows(3000, 4)),
        round_robin_weights([3, 1, 2]),
        config,
    )
    quotas = np.array([quota for _, quota in collect_sorted(plan.sources, "urn quota")])
    shards, counts, starts = map(
        np.array,
        zip(
            *collect_sorted(
                compute_shard_quotas(plan.sources, config), "shard counts starts"
            )
        ),
    )

    assert "SortMergeJoin [coalesce(urn" in get_query_plan(plan.draws)
    assert shards.tolist() == list(range(37)) and (counts.sum(axis=0) == quotas).all()
    assert (starts == counts.cumsum(axis=0) - counts).all() and np.ptp(
        counts.sum(axis=1)
    ) <= 1
    # Proportional allocation would give a chi-square near 0, and biased sampling one far above the degrees of freedom.
    chi_square = ((counts - quotas / 37) ** 2 / (quotas / 37)).sum()
    assert 0.6 < chi_square / (36 * (len(quotas) - 1)) < 1.5


def test_mix_preserves_columns_and_is_independent_of_partitioning(spark, configure):
    docs_df = add_conflicting_columns(
        documents(spark, make_skewed_rows(900, 3) + make_edge_case_rows())
    )
    weights = weights_by_source({"hot": 1, "s0": 3, None: 1})
    config = MixConfig(volume=0.2, max_epochs=3, block_words=20, min_shards=4)

    def collect_shards(df) -> dict[int, list]:
        mixed_df = mix_documents(df, weights, config, shard_column="part")
        rows_by_shard = defaultdict(list)
        assert mixed_df.columns == [*docs_df.columns, "part"]
        for row in mixed_df.collect():
            rows_by_shard[row.part].append(tuple(row)[:-1])
        return rows_by_shard

    baseline = collect_shards(docs_df)
    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_shards(docs_df.repartition(7)) == baseline and len(baseline) == 4
    row_counts = Counter(row for shard in baseline.values() for row in shard)
    assert (
        set(row_counts) <= set(map(tuple, docs_df.collect()))
        and max(row_counts.values()) == 3
    )
    assert {row[3] for row in row_counts} == {"hot", "s0", None}
    for shard in baseline.values():
        assert 0.5 < [row[3] for row in shard[:80]].count("s0") / 80 < 0.95


@pytest.mark.parametrize(
    ("total", "marked", "drawn"),
    [(30, 12, 9), (10, 8, 7), (5, 5, 2), (9, 4, 0), (0, 0, 0)],
)
def test_hypergeometric_samples_match_exact_distribution(spark, total, marked, drawn):
    sample_col = sample_hypergeometric(
        number(total), number(marked), number(drawn), F.col("id")
    )
    outcome_counts = dict(
        spark.range(20_000)
        .select(sample_col.alias("outcome"))
        .groupBy("outcome")
        .count()
        .collect()
    )
    for outcome, count in outcome_counts.items():
        probability = (
            math.comb(marked, outcome)
            * math.comb(total - marked, drawn - outcome)
            / math.comb(total, drawn)
        )
        assert probability > 0 and count / 20_000 == pytest.approx(
            probability, abs=0.012
        )


def test_samples_from_billions_of_blocks_have_expected_sum_mean_and_std(spark):
    counts = [6 * 10**9, 0, 1, 4 * 10**9 - 1]
    sample_size = 10**6
    sample_col = sample_multivariate_hypergeometric(
        F.array(*map(number, counts)), number(sample_size), F.col("id")
    )
    samples = np.array(
        [row[0] for row in spark.range(200).select(sample_col).collect()]
    )
    assert (samples.sum(axis=1) == sample_size).all() and (samples <= counts).all()
    assert samples[:, 0].mean() == pytest.approx(0.6 * sample_size, abs=150)
    assert samples[:, 0].std() == pytest.approx(math.sqrt(0.24 * sample_size), rel=0.2)


@pytest.mark.parametrize("count", [1, 2, 1000, 1021])
def test_permute_index_produces_uncorrelated_permutation(spark, count):
    permuted = [
        row[0]
        for row in spark.range(count)
        .select(permute_index(F.col("id"), number(count), F.lit(5)))
        .collect()
    ]
    assert sorted(permuted) == list(range(count))
    assert count < 3 or abs(np.corrcoef(permuted, range(count))[0, 1]) < 0.1
