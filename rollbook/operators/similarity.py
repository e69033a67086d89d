"""An exact string similarity join based on edit distance."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import broadcast_if_small, lookup, salted_join
from rollbook.operators.shaping import columns_except, drop_null_rows, union_all
from rollbook.sources.storage import materialize

MAX_EDIT_DISTANCE = 2

# For blocks of up to this many rows, pairwise comparison is cheaper than signature matching.
SMALL_BLOCK_THRESHOLD = 1000

# The number of deletion variants is quadratic in string length, so longer strings are split into segments instead.
LONG_TEXT_THRESHOLD = 48
_NUM_SEGMENTS = 7

# For two edits: the total length increase (0, 1 or 2), and how far the first edit shifts the characters after it.
_LENGTH_DELTAS_AND_SHIFTS = (
    (0, -1),
    (0, 0),
    (0, 1),
    (1, 0),
    (1, 1),
    (2, 0),
    (2, 1),
    (2, 2),
)


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
    *,
    owner: str | None = None,
) -> DataFrame:
    """Find all pairs of distinct strings in `text_col` that share a block and have an edit distance of at most two.

    Returns the blocking keys, `text_a`, `text_b` (the greater of the two) and `distance`. If `owner` names an integer
    id column, returns the pairs of ids with similar or equal strings instead: `owner_a`, `owner_b` (the greater of
    the two) and their minimum `distance`.

    Rows in small blocks are shuffled once and compared pairwise. In large blocks, each distinct string gets a set of
    signatures such that any two similar strings share at least one. Only candidates with a shared signature are
    compared in full. No pair is missed, regardless of block size. `df` is read three times.
    """
    texts_df = df.select(
        *blocking_keys,
        F.col(text_col).alias("text"),
        *([F.col(owner).alias("owner")] if owner else []),
    )
    texts_df = drop_null_rows(texts_df, *texts_df.columns)
    block_sizes_df = texts_df.groupBy(*blocking_keys).count()
    large_block_keys_df = broadcast_if_small(
        materialize(
            block_sizes_df.filter(F.col("count") > small_block_threshold).drop("count")
        )
    )
    small_blocks_df = lookup(texts_df, large_block_keys_df, blocking_keys, "anti")
    large_blocks_df = materialize(
        lookup(texts_df, large_block_keys_df, blocking_keys, "semi").distinct()
    )

    brute_force_pairs_df = _brute_force_pairs(
        small_blocks_df, blocking_keys, "owner" if owner else "text"
    )
    signature_pairs_df = _signature_pairs(large_blocks_df, blocking_keys)
    if not owner:
        return union_all([brute_force_pairs_df.distinct(), signature_pairs_df])
    pairs_df = union_all(
        [
            brute_force_pairs_df,
            _expand_to_owner_pairs(signature_pairs_df, large_blocks_df, blocking_keys),
        ]
    )
    return pairs_df.groupBy("owner_a", "owner_b").agg(
        F.min("distance").alias("distance")
    )


def _brute_force_pairs(
    texts_df: DataFrame, blocking_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compare each row `_b` of a small block with every distinct row `_a` that has a lower `order_col`."""
    fields = columns_except(texts_df, *blocking_keys)
    left_cols, right_cols = (
        [F.col(name).alias(f"{name}_{side}") for name in fields] for side in "ab"
    )
    # A self-join would read and sort every row twice. Repartitioning first keeps the struct out of the shuffle.
    preceding_window = (
        Window.partitionBy(*blocking_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    collected_df = texts_df.repartition(*blocking_keys).withColumn(
        "earlier", F.collect_set(F.struct(*left_cols)).over(preceding_window)
    )
    return _filter_by_edit_distance(
        collected_df.select(*blocking_keys, F.inline("earlier"), *right_cols).filter(
            F.col(f"{order_col}_a") < F.col(f"{order_col}_b")
        )
    )


def _signature_pairs(texts_df: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Compare the distinct strings in each block that share a signature."""
    # Each string explodes into over a hundred rows, so repartition evenly first.
    text = F.col("text")
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = (
        texts_df.select(*blocking_keys, text)
        .repartition(num_partitions, *blocking_keys, text)
        .distinct()
    )
    signatures = F.array_union(
        F.when(
            F.length(text) <= LONG_TEXT_THRESHOLD + MAX_EDIT_DISTANCE,
            _char_deletion_signatures(text),
        ).otherwise(F.array()),
        F.when(
            F.length(text) > LONG_TEXT_THRESHOLD, _segment_deletion_signatures(text)
        ).otherwise(F.array()),
    )
    signatures_df = repartitioned_df.withColumn("signature", F.explode(signatures))

    # Force a sort-merge join: the optimizer's size estimate ignores the explode and could trigger a broadcast.
    left_df, right_df = (
        signatures_df.withColumnRenamed("text", side).hint("merge")
        for side in ("text_a", "text_b")
    )
    candidates_df = left_df.join(right_df, ["signature", *blocking_keys]).filter(
        F.col("text_a") < F.col("text_b")
    )
    return _filter_by_edit_distance(candidates_df).drop("signature").distinct()


def _filter_by_edit_distance(candidates_df: DataFrame) -> DataFrame:
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE)
    )
    return scored_df.filter(F.col("distance") >= 0)


def _expand_to_owner_pairs(
    similar_pairs_df: DataFrame, texts_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Expand similar string pairs, and strings shared by several distinct rows, into pairs of owner ids."""
    text = F.col("text")
    duplicate_texts_df = (
        texts_df.groupBy(*blocking_keys, text).count().filter(F.col("count") > 1)
    )
    exact_matches_df = duplicate_texts_df.select(
        *blocking_keys,
        text.alias("text_a"),
        text.alias("text_b"),
        F.lit(0).alias("distance"),
    )
    pairs_df = similar_pairs_df.unionByName(exact_matches_df)
    for side in ("a", "b"):
        owners_df = texts_df.withColumnsRenamed({"text": f"text_{side}", "owner": side})
        pairs_df = salted_join(
            pairs_df, owners_df, [*blocking_keys, f"text_{side}"], side, "inner"
        )
    ordered_owner_cols = [
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
    ]
    return pairs_df.filter(F.col("a") != F.col("b")).select(
        *ordered_owner_cols, "distance"
    )


def _char_deletion_signatures(text: Column) -> Column:
    """Hash each variant of the string with up to two characters deleted. Similar strings always share a variant."""
    past_end_pos = F.length(text) + 1

    def hash_deletion_variants(first_pos: Column) -> Column:
        remainder = F.overlay(text, F.lit(""), first_pos, 1)
        return F.transform(
            F.sequence(first_pos, past_end_pos),
            lambda second_pos: F.xxhash64(
                F.overlay(remainder, F.lit(""), second_pos, 1)
            ),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), past_end_pos), hash_deletion_variants)
    )


def _segment_deletion_signatures(text: Column) -> Column:
    """Hash the string with each pair of segments removed, for every length change and shift two edits can cause.

    Two edits affect at most two segments, so the rest of the shorter string appears unchanged in the longer one.
    """
    variant_exprs = [
        f"struct({first} AS first, {second} AS second, {length_delta} AS growth, {shift} AS shift)"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_delta, shift in _LENGTH_DELTAS_AND_SHIFTS
    ]

    def hash_remaining_segments(variant: Column) -> Column:
        first = variant["first"]
        second = variant["second"]
        original_length = F.length(text) - variant["growth"]

        def segment_offset(segment_index: Column) -> Column:
            return F.floor(segment_index * original_length / _NUM_SEGMENTS).cast("int")

        prefix = F.left(text, segment_offset(first))
        middle = text.substr(
            segment_offset(first + 1) + variant["shift"] + 1,
            segment_offset(second) - segment_offset(first + 1),
        )
        suffix = F.right(text, original_length - segment_offset(second + 1))
        return F.xxhash64(original_length, first, second, prefix, middle, suffix)

    return F.transform(
        F.expr(f"array({', '.join(variant_exprs)})"), hash_remaining_segments
    )
