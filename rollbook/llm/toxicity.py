"""Toxicity scoring based on the clauses matched by the grammar in `abuse_grammar`.

Labelled examples are used to learn additional corpus-specific insult words and stems, and to fit the logistic
regression that maps a text's clause weight to a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.abuse_grammar import (
    MATCH_SCHEMA,
    STEM_WILDCARD,
    Lexicon,
    match_clauses,
    tokens_of,
)
from rollbook.llm.arrays import make_text_udf
from rollbook.llm.corpus import text_or_empty
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.shaping import with_expensive_columns
from rollbook.sources.storage import materialize

# With these defaults, one targeted insult or threat makes a text toxic, but an isolated insult in a long text doesn't.
PRIOR_COEFFICIENTS = (-4.0, 2.7, 0.6)
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LexiconLearningConfig:
    """Thresholds for adding a word or stem to the insult lexicon.

    An entry's strength is a lower confidence bound on the fraction of texts containing it that are toxic. It must be
    within `tolerance` of the strongest word in at least `min_texts` toxic texts. A stem must be a prefix of at least
    `min_stem_forms` words.
    """

    min_strength: float = 0.4
    min_texts: int = 2
    tolerance: float = 0.1
    stem_lengths: range = range(3, 9)
    min_stem_forms: int = 3
    max_entries: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicon entries and logistic coefficients for the intercept, clause weight and clause weight density."""

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def train_toxicity_model(
    examples: DataFrame, learning: LexiconLearningConfig = LexiconLearningConfig()
) -> ToxicityModel:
    """Train on the output of `sample_labelled_examples`. Empty input yields the default model."""
    examples_df = materialize(examples)
    insults = _learn_insults(examples_df, learning)
    matched_df = examples_df.select(
        "label", _match_abuse_grammar(examples_df.sparkSession, insults).alias("match")
    )
    # Safe to collect: the number of examples is bounded, and each row has only four numbers.
    training_table = matched_df.select(
        "label", *_build_features(F.col("match"))
    ).toArrow()
    labels, *features = (values.to_numpy() for values in training_table.columns)
    return ToxicityModel(insults, _fit_coefficients(np.column_stack(features), labels))


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), name: str = "score"
) -> DataFrame:
    """Add the toxicity score of the full `text` as `name`, plus `n_clauses`, `clause_weight` and `worst_clause`.

    Existing columns with these names are replaced. Only `text` is read, and no shuffle is needed. A text with no
    matching clause, including null or empty text, gets the intercept-only score and a null `worst_clause`.
    """
    match = _match_abuse_grammar(docs.sparkSession, model.insults)
    logit = sum(
        coef * feature
        for coef, feature in zip(
            model.coefficients, _build_features(match), strict=True
        )
    )
    match_cols = {
        field: match[field] for field in ("n_clauses", "clause_weight", "worst_clause")
    }
    return with_expensive_columns(
        docs.drop(name, *match_cols), {name: 1 / (1 + F.exp(-logit)), **match_cols}
    )


def _match_abuse_grammar(spark: SparkSession, insults: tuple[str, ...]) -> Column:
    matcher = partial(match_clauses, lexicon=Lexicon(insults))
    return make_text_udf(spark, matcher, MATCH_SCHEMA, _SLICE_BYTES)(text_or_empty())


def _build_features(match: Column) -> list[Column]:
    weight = match["clause_weight"]
    return [F.lit(1.0), F.log1p(weight), F.log1p(100 * weight / match["n_tokens"])]


def _learn_insults(
    examples: DataFrame, learning: LexiconLearningConfig
) -> tuple[str, ...]:
    """Return the entries that are at or near the top strength in at least `min_texts` toxic texts.

    Any rare word in a toxic text correlates with toxicity, especially if the text has near-duplicates. These false
    positives are filtered out because the real insults in the same text score higher.
    """
    tokens = make_text_udf(examples.sparkSession, tokens_of, "array<string>")(
        text_or_empty()
    )
    words_df = examples.select(
        "text_hash", "label", F.explode(F.array_distinct(tokens)).alias("word")
    )
    candidates_df = broadcast_if_small(
        materialize(_find_strongest_entries(words_df, learning))
    )
    toxic_words_df = lookup(
        words_df.filter(F.col("label") > 0.5), candidates_df, ["word"], "inner"
    )
    max_strength = F.max("strength").over(Window.partitionBy("text_hash"))
    entries_df = (
        toxic_words_df.withColumn("shortfall", max_strength - F.col("strength"))
        .filter(F.col("shortfall") <= learning.tolerance)
        .groupBy("entry")
        .agg(F.count_distinct("text_hash").alias("texts"))
        .filter(F.col("texts") >= learning.min_texts)
    )
    return tuple(
        row.entry
        for row in entries_df.orderBy(F.desc("texts"), "entry").take(
            learning.max_entries
        )
    )


def _find_strongest_entries(
    words_df: DataFrame, learning: LexiconLearningConfig
) -> DataFrame:
    """Return each candidate `word` with its strongest `entry` (the word or a stem) and that entry's `strength`."""
    word = F.col("word")
    toxic_count = F.col("toxic")
    total_count = F.col("seen")
    counts_df = materialize(
        words_df.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("seen")
        )
    )
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(F.substring(word, 1, length), F.lit(STEM_WILDCARD)),
        )
        for length in learning.stem_lengths
    ]
    word_entries_df = counts_df.withColumn(
        "entry", F.explode(F.array_compact(F.array(word, *stems)))
    )
    strong_entries_df = (
        word_entries_df.groupBy("entry")
        .agg(
            F.count_if(toxic_count > 0).alias("forms"),
            F.sum(toxic_count).alias("toxic"),
            F.sum(total_count).alias("seen"),
        )
        .filter(
            ~F.col("entry").endswith(STEM_WILDCARD)
            | (F.col("forms") >= learning.min_stem_forms)
        )
        .select(
            "entry", _wilson_lower_bound(toxic_count, total_count).alias("strength")
        )
        .filter(F.col("strength") >= learning.min_strength)
    )
    best_entry = F.max(F.struct("strength", F.length("entry"), "entry")).alias("best")
    candidates_df = lookup(
        word_entries_df.filter(toxic_count > 0), strong_entries_df, ["entry"], "inner"
    )
    return (
        candidates_df.groupBy("word")
        .agg(best_entry)
        .select("word", "best.entry", "best.strength")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (
        successes + 2 - 2 * F.sqrt(successes * (trials - successes) / trials + 1)
    ) / (trials + 4)


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards `PRIOR_COEFFICIENTS`."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
