"""Tests for the quality and toxicity classifiers. All insults and threats are synthetic and target no one."""

import math
import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import quality_classifier
from rollbook.llm.abuse_grammar import (
    TRANSDUCER_CASCADE,
    Lexicon,
    Role,
    clause_machine,
    match_clauses,
)
from rollbook.llm.arrays import Words
from rollbook.llm.examples import sample_labelled_examples
from rollbook.llm.quality_classifier import (
    TrainingConfig,
    train_quality_model,
    with_quality_score,
)
from rollbook.llm.queries import quality_scores, toxicity_scores
from rollbook.llm.toxicity import train_toxicity_model, with_toxicity_score
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_document_table,
    documents,
    make_label_table,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    write_tables,
    read_stored_rows,
    add_conflicting_columns,
    words,
)

QUALITY = (quality_scores, "quality", 3, 1)
TOXICITY = (toxicity_scores, "toxic", 5, 0)
parametrize_classifiers = pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [QUALITY, TOXICITY],
    ids=["quality", "toxicity"],
)


def is_held_out(doc_id, folds, fold) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


@given(
    st.lists(
        st.text("ab \t\n\v\x00\x1c\u00a0é", max_size=40) | st.text("ab", max_size=40),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    hashes = tokenized.hashes().tolist()
    assert np.diff(tokenized.bounds).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@parametrize_classifiers
def test_held_out_precision_and_recall_meet_threshold_for_both_classes(
    spark, large_dir, query, label, folds, fold
):
    true_labels = dict(read_stored_rows(large_dir, "labels", "doc_id", label))
    scored_rows = query(spark, large_dir).collect()
    assert sorted((row.doc_id,) for row in scored_rows) == sorted(
        read_stored_rows(large_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, folds, fold) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    for class_label in (0, 1):
        true_positives = outcomes.count((class_label, class_label))
        assert true_positives >= 0.9 * sum(
            actual == class_label for actual, _ in outcomes
        )
        assert true_positives >= 0.9 * sum(
            predicted == class_label for _, predicted in outcomes
        )


@parametrize_classifiers
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if is_held_out(doc_id, folds, fold)
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in read_stored_rows(
            sample_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    document_table = make_document_table(
        reversed(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    modified_dir = write_tables(
        tmp_path, documents=document_table, labels=make_label_table(labels)
    )
    before, after = (
        dict(collect_sorted(query(spark, data_dir), "doc_id score"))
        for data_dir in (sample_dir, modified_dir)
    )
    assert after == pytest.approx(before)


@parametrize_classifiers
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, tmp_path, query, label, folds, fold
):
    labels = [
        (None, 1, 1),
        (9001, 0, 0),
        (9002, None, None),
        (9004, 7, -1),
        (9006, 1, 0),
        (9008, 0, 1),
        (9008, 1, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=make_document_table(make_edge_case_rows()),
        labels=make_label_table(labels),
    )
    scored_rows = query(spark, data_dir).collect()
    assert sorted((row.doc_id for row in scored_rows), key=str) == sorted(
        (row[0] for row in make_edge_case_rows()), key=str
    )
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id, folds, fold)
        for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )


@pytest.mark.parametrize(
    ("query", "untrained"), [(quality_scores, 0.5), (toxicity_scores, 0.018)]
)
@pytest.mark.parametrize("rows", [[], [(1, "a plain text")]])
def test_uses_untrained_model_when_there_are_no_labels(
    spark, tmp_path, query, untrained, rows
):
    data_dir = write_tables(
        tmp_path, documents=make_document_table(rows), labels=make_label_table([])
    )
    assert [round(row.score, 3) for row in query(spark, data_dir).collect()] == [
        untrained
    ] * len(rows)


def test_sampling_deduplicates_texts_and_respects_max_examples(spark):
    docs_df = documents(
        spark,
        [
            (1, "same"),
            (2, "same"),
            *[(doc_id, f"text {doc_id}") for doc_id in range(3, 50)],
        ],
    )
    labels_df = spark.createDataFrame(
        make_label_table([(doc_id, doc_id % 2, 0) for doc_id in range(1, 50)])
    )
    assert (
        dict(
            collect_sorted(
                sample_labelled_examples(docs_df, labels_df, "quality"), "text label"
            )
        )["same"]
        == 0.5
    )
    assert (
        sample_labelled_examples(
            docs_df, labels_df.filter("doc_id > 2"), "quality", max_examples=10
        ).count()
        == 10
    )


def test_ftrl_update_matches_published_algorithm():
    config = TrainingConfig(learning_rate=0.5, rate_smoothing=1, l1=0.3, l2=0.2)
    rng = Random(1)
    z = [0.0] * 6
    n = [0.0] * 6
    state = np.zeros((2, 6))
    for _ in range(200):
        example, label = {
            feature: rng.random() for feature in rng.sample(range(6), 3)
        }, rng.randrange(2)
        weights = {
            i: (
                0
                if abs(z[i]) <= 0.3
                else -(z[i] - math.copysign(0.3, z[i]))
                / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
            )
            for i in example
        }
        error = (
            1 / (1 + math.exp(-sum(weights[i] * value for i, value in example.items())))
            - label
        )
        for i, value in example.items():
            z[i] += (
                error * value
                - (math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i]))
                / 0.5
                * weights[i]
            )
            n[i] += (error * value) ** 2
        quality_classifier._ftrl_update(
            *state,
            np.array(list(example)),
            np.array(list(example.values())),
            label,
            config,
        )
    assert np.allclose(state, [z, n])


def test_sharded_training_learns_sparse_bigram_model(spark):
    """Both classes use the same unigrams, so only bigram features can separate them."""
    rng = Random(1)
    phrases = ("read not do ", "do not read ")
    rows = [
        (doc_id, generate_text(rng, 20) + " " + phrases[doc_id % 2] * 3)
        for doc_id in range(600)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(
        make_label_table([(doc_id, doc_id % 2, 0) for doc_id in range(400)])
    )
    model = train_quality_model(
        sample_labelled_examples(docs_df, labels_df, "quality"),
        TrainingConfig(l1=0.5, examples_per_shard=100),
    )
    scored_df = with_quality_score(docs_df, model)
    assert sorted(scored_df.columns) == sorted(
        docs_df.columns
    ) and "Exchange" not in get_query_plan(scored_df)
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in collect_sorted(scored_df, "doc_id score")
    )
    assert 0 < np.count_nonzero(model.weights) < 200


def test_composed_transducer_weight_matches_sequential_cascade():
    rng, roles = Random(1), list(Role)[:-1]
    long_clauses = [
        rng.choices(roles, [6, 0, 2, 2, 2, 2, 1, 0.3], k=14) for _ in range(2000)
    ]
    for clause in [*product(roles, repeat=4), *long_clauses]:
        symbols, expected_weight = clause, 0
        for transducer in TRANSDUCER_CASCADE:
            state, output_symbols = transducer.start, []
            for symbol in symbols:
                state, output, weight = transducer.arc(state, symbol)
                output_symbols.append(output)
                expected_weight += weight
            symbols = output_symbols
        assert clause_machine().weigh(clause) == pytest.approx(expected_weight)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an IDIOT!", 1),
        ("'idiot'###", 1),
        ("You’re an idiot", 4),
        ("you stupid, worthless idiot", 7),
        ("You are not a stupid idiot.", 0),
        ("Not now. Idiot", 1),
        ("not wrong but stupid", 1),
        ("Thank you. The idiot left.", 1),
        ('They said: "you are an idiot"', 0.1),
        ("They said so. You are an idiot", 4),
        ("I will hurt you", 3.5),
        ("I will never hurt you", 0),
        ("Ich werde dich töten", 3.5),
        ("This will kill the process", 0.5),
        ("You can kill the process", 0),
        ("idiotic scumble", 0),
        ("you zorgling", 4),
        ("", 0),
    ],
)
def test_clause_weight_depends_on_word_context(text, weight):
    matches = match_clauses(
        pa.array(["not", text, "you"]), Lexicon(["zorg*"])
    ).to_pylist()
    assert [match["clause_weight"] for match in matches] == [0, weight, 0]


def test_untrained_model_does_not_truncate_long_text(spark):
    long_text = generate_text(Random(1), 50_000)
    rows = [
        (1, f"{long_text}. I will hurt you."),
        (2, f"{long_text}. Take out the trash."),
        (3, None),
    ]
    scored_df = with_toxicity_score(add_conflicting_columns(documents(spark, rows)))
    assert [
        (score > 0.5, clause)
        for _, score, clause in collect_sorted(scored_df, "doc_id score worst_clause")
    ] == [
        (True, "i will hurt you"),
        (False, "take out the trash"),
        (False, None),
    ]
    assert get_query_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1


def test_learned_stems_generalize_to_unseen_forms_without_false_positives(spark):
    rng = Random(1)

    def make_text(is_toxic: bool, suffixes: str) -> str:
        return " ".join(
            f"{generate_text(rng, 30)} {'quix' + rng.choice(suffixes) if is_toxic else ''}"
            for _ in range(3)
        )

    train_rows = [
        (doc_id, make_text(doc_id % 8 == 0, "abcdef")) for doc_id in range(400)
    ]
    labels_df = spark.createDataFrame(
        make_label_table([(doc_id, 1, int(doc_id % 8 == 0)) for doc_id in range(400)])
    )
    model = train_toxicity_model(
        sample_labelled_examples(documents(spark, train_rows), labels_df, "toxic")
    )
    assert model.insults == ("quix*",)
    scored_df = with_toxicity_score(
        documents(
            spark, [(doc_id, make_text(doc_id % 2, "xyz")) for doc_id in range(40)]
        ),
        model,
    )
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in collect_sorted(scored_df, "doc_id score")
    )
