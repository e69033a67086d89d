"""Tests for the quality rules against a pure-Python reference. The low-quality texts are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from rollbook.llm.quality_rules import (
    ProfilingConfig,
    assess_quality,
    drop_low_quality_documents,
    build_language_profiles,
)
from rollbook.llm.queries import quality_verdicts
from tests.builders import collect_sorted
from tests.llm.corpora import (
    COMMON_WORDS,
    assert_rows,
    make_document_table,
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    write_tables,
    read_stored_rows,
    add_conflicting_columns,
    words,
)


def compute_reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * num_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def distance(counts: list[int], reference_probs: tuple[float, ...]) -> float:
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def make_repetitive_rows() -> list[tuple]:
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<>",
        "𝔞",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        " ".join(rng.choices("ab", k=count)) for count in range(8) for _ in range(5)
    ]
    texts += [
        " ".join(unique_words[:49]),
        *(" ".join(unique_words + ["x"] * count) for count in (0, 50, 51)),
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("corpus", ["sample", "made", "empty"])
def test_base_metrics_match_reference(spark, sample_dir, tmp_path, corpus):
    synthetic = {"made": make_repetitive_rows() + make_edge_case_rows(), "empty": []}
    rows = (
        synthetic[corpus]
        if corpus in synthetic
        else read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang")
    )
    verdicts_df = quality_verdicts(
        spark, write_tables(tmp_path, documents=make_document_table(rows))
    )
    assert_rows(
        verdicts_df.select(*verdicts_df.columns[:7]),
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_keeps_clean_documents_and_drops_most_low_quality_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts = quality_verdicts(spark, sample_dir).collect()
    clean_kept = [
        row.kept
        for row in verdicts
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in verdicts if labels.get(row.doc_id) == 0]
    assert sum(clean_kept) >= 0.995 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id in range(60)
        for lang in ("en", "de")
    ]
    uppercase_rows = [
        (doc_id, generate_text(rng, 400).upper(), "en") for doc_id in range(15)
    ]
    return build_language_profiles(
        documents(spark, [*rows, *uppercase_rows, (0, "too little", "xx")]),
        ProfilingConfig(common_words=16),
    )


def test_profiles_contain_common_words_and_ignore_low_quality_text(profiles):
    assert {profile.lang: set(profile.common_words) for profile in profiles} == {
        lang: set(common_words) for lang, common_words in COMMON_WORDS.items()
    }
    for profile in profiles:
        assert (
            sum(profile.word_shares) == pytest.approx(1)
            and profile.class_shares[0] > 0.95
        )
    assert profiles[1].word_shares[-1] == pytest.approx(1 - 0.35 * 10 / 12, abs=0.02)


def test_distances_match_jensen_shannon_reference(spark, profiles):
    text, en_profile = generate_text(Random(2), 120) + " 12 #é 漢", profiles[0]
    [row] = assess_quality(documents(spark, [(1, text)]), profiles).collect()
    word_counts = [words(text).count(word) for word in en_profile.common_words]
    class_counts = [sum(map(str.isupper, text)), text.count("."), 2, 1]
    assert row.word_distance == pytest.approx(
        distance(
            [*word_counts, len(words(text)) - sum(word_counts)], en_profile.word_shares
        )
    )
    assert row.class_distance == pytest.approx(
        distance(
            [len(text) - sum(class_counts), *class_counts], en_profile.class_shares
        )
    )


def test_histograms_reject_wrong_language_keyword_stuffing_and_symbol_noise(
    spark, profiles
):
    rng = Random(3)
    english = generate_text(rng, 300)
    german = generate_text(rng, 300, "de")
    keyword_text = " ".join(
        word
        for word in words(generate_text(rng, 500))
        if word not in COMMON_WORDS["en"]
    )
    symbol_text = " ".join(
        word if word in COMMON_WORDS["en"] else f"{word}###" for word in words(english)
    )
    cases = [
        (english, "en"),
        (german, None),
        (german, "xx"),
        (german, "en"),
        (keyword_text, "en"),
        (symbol_text, "en"),
    ]
    verdicts_df = assess_quality(
        documents(spark, [(doc_id, *case) for doc_id, case in enumerate(cases)]),
        profiles,
    )
    expected = [
        (True, "en"),
        (True, "de"),
        (True, "de"),
        (False, "en"),
        (False, "en"),
        (False, "en"),
    ]
    assert [
        row[1:] for row in collect_sorted(verdicts_df, "row.doc_id kept profile_lang")
    ] == expected
    assert "Exchange" not in get_query_plan(verdicts_df)


def test_language_without_profile_is_assessed_by_character_classes_only(
    spark, profiles
):
    german = generate_text(Random(4), 300, "de")
    en_profiles = [profile for profile in profiles if profile.lang == "en"]
    docs_df = documents(
        spark, [(1, german, "de"), (2, german.upper(), "de"), (3, german, None)]
    )
    assert collect_sorted(assess_quality(docs_df, en_profiles), "row.doc_id kept") == [
        (1, True),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize("profiled", [True, False])
def test_filters_edge_case_rows_independently_and_preserves_columns(
    spark, profiles, profiled
):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = drop_low_quality_documents(docs_df, profiles if profiled else [])
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df,
        [tuple(row) for row in docs_df.collect() if len(words(row.text)) >= 50],
    )
