"""Heuristic quality filters that check whether a text resembles prose in its language, using only DataFrame functions.

Each text is summarised by two histograms: character classes and its language's common words. Both are compared
with the language profile using the Jensen-Shannon distance, which ranges from 0 to 1. Profiles are computed from
a corpus; after that, each row is assessed independently.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    split_words,
)
from rollbook.operators.reduce import record
from rollbook.operators.shaping import drop_null_rows, with_expensive_columns
from rollbook.sources.storage import materialize

NON_UPPERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"

# Lowercase or caseless letters and whitespace, uppercase letters, prose punctuation, and digits. The rest is a fifth class.
CHARACTER_CLASSES = (
    NON_UPPERCASE_LETTERS,
    r"\p{Lu}\p{Lt}",
    r""".,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    r"\p{N}",
)

SYMBOLS = "#*$%&|<>"
_RATIO_RESOLUTION = 10_000

# Enough bits to index every word in the longest string Spark supports.
_POSITION_BITS = 30


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over `common_words`, with a final bin for all other words."""

    lang: str
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class ProfilingConfig:
    """Profiling settings. A language needs at least `min_words`; its common words are its most frequent short lowercase ones.

    Profiles are embedded in the query plan, so only the `max_languages` largest languages are profiled.
    """

    common_words: int = 20
    longest_common_word: int = 5
    min_words: int = 1_000
    max_languages: int = 256


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. A text fails with fewer than `min_words` words, or over `max_repeat_percent` in repeated trigrams.

    Short texts deviate from a profile through sampling noise, so both squared distance thresholds are increased by
    `chance_allowance` divided by the word count. Distances are not computed for texts below `min_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.13
    max_word_distance: float = 0.24
    chance_allowance: float = 4.0


def build_language_profiles(
    docs: DataFrame, config: ProfilingConfig = ProfilingConfig()
) -> list[LanguageProfile]:
    """Build a profile for each `lang`, ignoring rows where it is null.

    Each character class uses its median proportion across texts, so low-quality outliers don't skew the profile.
    """
    texts = drop_null_rows(
        docs.select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        ),
        "lang",
    )
    class_histograms = with_expensive_columns(
        texts.filter(F.col("text") != ""),
        {"classes": _count_character_classes(F.col("text"))},
    )
    class_counts = [
        F.col("classes")[index] for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    # Quantise the ratios so that the exact median needs only one counter per quantisation level.
    medians = F.array(
        *[
            F.median(F.ceil(count / sum(class_counts) * _RATIO_RESOLUTION))
            for count in class_counts
        ]
    )
    language_medians = (
        class_histograms.groupBy("lang")
        .agg(medians.alias("medians"))
        .filter(F.array_max("medians") > 0)
    )

    languages = (
        _find_common_words(texts, config)
        .join(language_medians, "lang")
        .filter(F.col("total") >= config.min_words)
    )
    return [
        LanguageProfile(
            lang,
            _normalize_counts(class_medians),
            tuple(words),
            _normalize_counts([*counts, total - sum(counts)]),
        )
        for lang, total, words, counts, class_medians in languages.sort(
            F.desc("total"), "lang"
        ).take(config.max_languages)
    ]


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each input row as a `row` struct, with quality metrics and filter flags for its full `text`. Requires no shuffle.

    n_words, word_chars   number of words, and of code points in those words
    n_symbols             number of characters that are in `SYMBOLS`
    n_dup_lines           number of lines that contain a word and duplicate an earlier line
    n_repeat_words        number of words covered by trigrams that occur more than once
    base_failed           whether the text is too short or too repetitive, including null and empty texts
    kept                  whether the text is not `base_failed` and is within the distance thresholds
    word_distance, class_distance, profile_lang
                          distances to the matched profile, and that profile's language

    A text is compared with the profile for its `lang`. If `lang` is null or has no profile, the profile with the
    smallest word distance is used. A language too rare to profile can't be expected to share another's vocabulary, so
    only the class distance threshold applies to it. With no profiles, distances are null and only `base_failed` applies.
    """
    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    rows = docs.select(
        record(docs.columns).alias("row"),
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words, F.col("windows")),
    }
    metrics = {name: count.cast("bigint") for name, count in counts.items()}
    metrics["nearest"] = F.when(
        F.size(words) >= max(thresholds.min_words, 1),
        _find_nearest_profile(text, words, profiles),
    )
    with_words = with_expensive_columns(rows, {"words": split_words(text)})
    with_metrics = with_expensive_columns(
        with_words.withColumn("windows", _sorted_trigram_keys(words)), metrics
    )

    def exceeds_threshold(distance_field: str, threshold: float) -> Column:
        tolerance = F.try_divide(F.lit(thresholds.chance_allowance), n_words)
        return is_true(F.col("nearest")[distance_field] ** 2 > threshold**2 + tolerance)

    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_lang_mismatch = is_true(F.col("lang") != F.col("nearest.profile_lang"))
    is_word_outlier = (
        exceeds_threshold("word_distance", thresholds.max_word_distance)
        & ~is_lang_mismatch
    )
    is_outlier = (
        exceeds_threshold("class_distance", thresholds.max_class_distance)
        | is_word_outlier
    )
    return with_metrics.select(
        "row",
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier).alias("kept"),
        "nearest.*",
    )


def drop_low_quality_documents(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns. Every row, including duplicates, is assessed independently."""
    return assess_quality(docs, profiles, thresholds).filter("kept").select("row.*")


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a non-empty histogram and a distribution over the same bins."""

    def entropy_term(probability: Column) -> Column:
        return F.when(probability > 0, -probability * F.log2(probability)).otherwise(
            0.0
        )

    def divergence(histogram: Column, total: Column) -> Column:
        def bin_divergence(count: Column, probability: Column) -> Column:
            return (
                entropy_term((count / total + probability) / 2)
                - (entropy_term(count / total) + entropy_term(probability)) / 2
            )

        return array_sum(F.zip_with(histogram, probabilities, bin_divergence), "double")

    squared_distance = let(
        counts,
        lambda histogram: let(
            array_sum(histogram), lambda total: divergence(histogram, total)
        ),
    )
    return F.sqrt(F.greatest(squared_distance, F.lit(0.0)))


def _normalize_counts(counts: Sequence[int]) -> tuple[float, ...]:
    return tuple(count / sum(counts) for count in counts)


def _find_common_words(texts: DataFrame, config: ProfilingConfig) -> DataFrame:
    """Return the `total` word count, common `words` and their `counts` for each `lang`."""
    word = F.col("word")
    with_words = with_expensive_columns(
        texts, {"words": split_words(F.col("text"))}
    ).withColumn("size", F.size("words"))
    words = with_words.select(
        "lang", "size", F.posexplode("words").alias("place", "word")
    )
    # Read each text's word count from its first word's row, so other long words can be filtered out before aggregating.
    is_short = F.length(word) <= config.longest_common_word
    is_first = F.col("place") == 0
    grouped_words = words.filter(is_short | is_first).groupBy(
        "lang", F.when(is_short, word).alias("word")
    )
    word_counts = materialize(
        grouped_words.agg(
            F.count("*").alias("count"),
            F.sum(F.when(is_first, F.col("size"))).alias("sizes"),
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked_words = word_counts.filter(
        ~word.rlike(f"[^{NON_UPPERCASE_LETTERS}]")
    ).withColumn("rank", rank)
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    top_words_by_lang = ranked_words.filter(
        F.col("rank") <= config.common_words
    ).groupBy("lang")
    totals = word_counts.groupBy("lang").agg(F.sum("sizes").alias("total"))
    return totals.join(
        top_words_by_lang.agg(
            sorted_entries["word"].alias("words"),
            sorted_entries["count"].alias("counts"),
        ),
        "lang",
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return a sorted integer key per word trigram: a weak hash in the high bits, the middle word's index in the low bits."""

    def to_trigram_keys(keys: Column) -> Column:
        def trigram_key(first_key: Column, index: Column) -> Column:
            # The value is never null, but Spark only uses its fast sort when the elements are non-nullable.
            return F.coalesce(first_key - keys[index + 1] + keys[index + 2], F.lit(0))

        return F.transform(
            F.slice(keys, 1, F.greatest(F.size(words) - 2, F.lit(0))), trigram_key
        )

    word_keys = F.transform(
        words,
        lambda word, index: F.shiftleft(F.crc32(word), _POSITION_BITS).bitwiseOR(index),
    )
    return F.sort_array(let(word_keys, to_trigram_keys))


def _count_repeated_trigram_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words covered by repeated trigrams, which are adjacent after sorting.

    Integers sort much faster than strings, so only the keys from `_sorted_trigram_keys` whose hash may match an
    adjacent key's are decoded to strings, then sorted and compared exactly.
    """
    num_positions = 1 << _POSITION_BITS

    def is_candidate(key: Column, index: Column) -> Column:
        return (F.get(trigram_keys, index + 1) < key + num_positions) | (
            F.get(trigram_keys, index - 1) > key - num_positions
        )

    def decode_trigram(key: Column) -> Column:
        middle_index = key.bitwiseAND(num_positions - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, middle_index, 3)).alias("words"),
            middle_index.alias("middle"),
        )

    def find_repeated_indices(candidates: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                [F.get(candidates, index + offset)["words"] for offset in (-1, 1)]
            )

        return F.filter(candidates, is_repeated)["middle"]

    middle_indices = let(
        F.sort_array(F.transform(F.filter(trigram_keys, is_candidate), decode_trigram)),
        find_repeated_indices,
    )
    covered_indices = F.flatten(
        F.transform(middle_indices, lambda index: F.array(index - 1, index, index + 1))
    )
    return F.size(F.array_distinct(covered_indices))


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by stripping each class in turn, so later classes scan only the remaining text."""

    def count_classes(
        length: Column, remaining_text: Column, classes: Sequence[str]
    ) -> Column:
        def count_and_recurse(stripped_text: Column) -> Column:
            return F.concat(
                F.array(length - F.length(stripped_text)),
                count_classes(F.length(stripped_text), stripped_text, classes[1:]),
            )

        return (
            let(
                F.regexp_replace(remaining_text, f"[{classes[0]}]+", ""),
                count_and_recurse,
            )
            if classes
            else F.array(length)
        )

    # Strip most of the first class up front: literal character sets match faster than Unicode properties.
    prefiltered_text = F.regexp_replace(text, f"[{ascii_lowercase}{WHITESPACE}]+", "")
    return count_classes(F.length(text), prefiltered_text, CHARACTER_CLASSES)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(counts, lambda arr: F.array_append(arr, total - array_sum(arr, "int")))


def _find_nearest_profile(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return a struct of `word_distance`, `class_distance` and `profile_lang`, or null if there are no profiles."""
    profile_fields = "lang: string, class_shares: array<double>, common_words: array<string>, word_shares: array<double>"
    all_profiles = F.from_json(
        F.lit(json.dumps([asdict(profile) for profile in profiles])),
        f"array<struct<{profile_fields}>>",
    )
    has_profile = is_true(F.col("lang").isin([profile.lang for profile in profiles]))
    candidates = F.filter(
        all_profiles, lambda profile: ~has_profile | (profile["lang"] == F.col("lang"))
    )
    all_common_words = sorted(
        {word for profile in profiles for word in profile.common_words}
    )

    def compute_distances(features: Column, profile: Column) -> Column:
        matched_words = features["common"]
        counts = F.transform(
            profile["common_words"],
            lambda word: F.size(matched_words)
            - F.size(F.array_remove(matched_words, word)),
        )
        return F.struct(
            jensen_shannon_distance(
                _append_remainder(counts, F.size(words)), profile["word_shares"]
            ).alias("word_distance"),
            jensen_shannon_distance(features["classes"], profile["class_shares"]).alias(
                "class_distance"
            ),
            profile["lang"].alias("profile_lang"),
        )

    text_features = F.struct(
        F.filter(words, lambda word: word.isin(all_common_words)).alias("common"),
        _count_character_classes(text).alias("classes"),
    )
    return let(
        text_features,
        lambda features: F.array_min(
            F.transform(
                candidates, lambda profile: compute_distances(features, profile)
            )
        ),
    )
