"""Mix sources by target weight into shuffled, roughly equal-sized shards, using only DataFrame functions.

1. Each source's documents are shuffled and repeated as needed to form a stream of words. The first `target` words
   are split into `quota` equal-sized blocks, and each document is assigned whole to the block containing its
   midpoint. The last document is chosen by best fit, so the target is missed by at most half a document.
2. A binary tree distributes the quotas across shards. Each node splits its blocks between its children with a
   multivariate hypergeometric sample, which is equivalent to a global shuffle of blocks and meets each quota exactly.
3. Each shard takes its own range of every source's permuted blocks and shuffles its documents locally.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import first_match
from rollbook.llm.corpus import (
    DOCUMENT_KEY,
    array_sum,
    join_document_annotations,
    document_key_columns,
    let,
    text_or_empty,
    split_words,
)
from rollbook.llm.sampling import sample_multivariate_hypergeometric, permute_index
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.ordered import (
    nulls_last,
    add_global_row_number,
    add_running_aggregates,
)
from rollbook.operators.reduce import keep_first
from rollbook.sources.storage import materialize

# Each tree node stores one count per urn (hypergeometric category). Sources share an urn only when there are more
# than NUM_URNS of them. Permuting a shared urn's blocks mixes its sources, which yields the same distribution.
NUM_URNS = 256

# Running totals over a source's stream use at least 2**8 buckets, each with at most about 2**16 documents.
_LEAST_STRETCH_BITS, _STRETCH_ROW_BITS = 8, 16


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The mix has `volume` times the corpus word count and at most `max_epochs` epochs per source."""

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 1


class MixPlan(NamedTuple):
    """The sampling plan for a mix, computed without shuffling any text.

    documents: the document key, `source`, `size` in words, and the number of `rows` with those values
    sources: `source`, `source_size` and `target` in words, and `quota` in blocks
    draws: one row per sampled occurrence, with the document key, `source`, zero-based `epoch`, `shard` and `shuffle_key`
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0
) -> Column:
    """Return an expression mapping each source to its weight, or to `default` if it is not listed."""
    return first_match(
        [
            (F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ],
        default,
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to sources in code point order, nulls last."""
    return F.lit(list(weights))[
        ((F.col("source_number") - 1) % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan how often each document is sampled and into which shards, independently of the input partitioning.

    `weight` is an expression over `source` and the one-based `source_number`. Words are allocated to sources by
    weight, and any shortfall is redistributed among the remaining sources. Null is treated as a regular source.
    Sources without a positive weight, null texts and texts without words are never sampled. Ids may be null or
    duplicated; rows with the same id, text and source all count and are sampled together. Other columns are ignored.
    """
    doc_sizes = docs.select(
        *document_key_columns(),
        "source",
        F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
    )
    documents = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = materialize(
        _assign_quotas(_compute_source_targets(documents, weight, config), config)
    )
    blocks = _assign_block_slots(
        _take_up_to_targets(
            _build_source_streams(documents, broadcast_if_small(sources), config)
        ),
        config,
    )
    # Force a sort-merge join: the tree expands from one row, so the optimizer would underestimate it and broadcast every block.
    shard_assignments = _map_blocks_to_shards(
        compute_shard_quotas(sources, config)
    ).hint("merge")
    draws = lookup(blocks, shard_assignments, ["urn", "slot"], "inner")
    shuffle_key = F.xxhash64(
        F.lit(config.seed), *DOCUMENT_KEY, "source", "epoch"
    ).alias("shuffle_key")
    return MixPlan(
        documents,
        sources,
        draws.select(*DOCUMENT_KEY, "source", "epoch", "shard", shuffle_key),
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    shard_column: str | None = None,
) -> DataFrame:
    """Sample `docs` according to `plan_mix`, with each shard in a single partition and in shuffled order.

    All columns are preserved. If `shard_column` is given, that column is set to the shard number.
    """
    sampled_docs = join_document_annotations(
        docs, plan_mix(docs, weight, config).draws, "inner", also_by=["source"]
    )
    if shard_column:
        sampled_docs = sampled_docs.withColumn(
            "row", F.col("row").withField(shard_column, F.col("shard"))
        )
    return (
        sampled_docs.repartition("shard")
        .sortWithinPartitions("shard", "shuffle_key")
        .select("row.*")
    )


def _compute_source_targets(
    documents: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute target word counts by water-filling: raise the words per unit weight until the capped sources fill the mix."""
    source_sizes = documents.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = add_global_row_number(
        source_sizes, [nulls_last(F.col("source"))], "source_number"
    )
    source_weight = F.greatest(weight.cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * config.max_epochs
    level = 0.0
    while True:
        is_capped = max_words <= level * source_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, source_weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (config.volume * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", F.least(max_words, level * source_weight)
            )
        level = next_level


def _assign_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's block `quota`, its `urn`, its offset in the urn (`first_block`) and the urn size (`urn_blocks`)."""
    urn_window = Window.partitionBy("urn")
    return (
        sources.withColumn("quota", F.ceil(F.col("target") / config.block_words))
        .withColumn("urn", ((F.col("source_number") - 1) % NUM_URNS).cast("int"))
        .withColumn(
            "first_block",
            F.sum("quota").over(urn_window.orderBy("source_number")) - F.col("quota"),
        )
        .withColumn("urn_blocks", F.sum("quota").over(urn_window))
    )


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per document and full or partial `epoch`, with its `words` count and `start` offset in the stream."""
    word_count = F.col("words")
    non_empty_docs = documents.withColumn(
        "words", F.col("size") * F.col("rows")
    ).filter(word_count > 0)
    bucket_bits = max(
        documents.count().bit_length() - _STRETCH_ROW_BITS, _LEAST_STRETCH_BITS
    )
    sort_key = F.xxhash64(F.lit(config.seed), *DOCUMENT_KEY)
    running_totals = add_running_aggregates(
        non_empty_docs,
        ["source"],
        {"end": (F.sum, word_count)},
        sort_key,
        64 - bucket_bits,
    )

    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    epoch_offset = F.col("epoch") * F.col("source_size")
    doc_epochs = lookup(
        materialize(running_totals), sources, ["source"], "inner", nulls_match=True
    ).withColumn("epoch", epochs)
    return doc_epochs.filter(epoch_offset < F.col("target")).withColumn(
        "start", epoch_offset + F.col("end") - word_count
    )


def _take_up_to_targets(streams: DataFrame) -> DataFrame:
    """Select the documents that end within their source's target, plus the best fit for any remaining gap."""
    start = F.col("start")
    word_count = F.col("words")
    target = F.col("target")
    overflow_docs = streams.filter(start + word_count > target)
    gap_starts = broadcast_if_small(
        materialize(overflow_docs.groupBy("source").agg(F.min(start).alias("start")))
    )
    candidates = lookup(
        overflow_docs.drop("start"), gap_starts, ["source"], "inner", nulls_match=True
    )
    target_error = F.abs(start + word_count - target)
    best_fits = keep_first(
        candidates.filter(target_error < target - start),
        ["source"],
        F.struct(target_error, "end"),
    )
    return streams.filter(start + word_count <= target).unionByName(best_fits)


def _assign_block_slots(sampled_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each sampled document a `slot`, the permuted index of its block within its `urn`."""
    midpoint = F.col("start") + F.col("words") / 2
    quota = F.col("quota")
    block = F.col("first_block") + F.least(
        F.floor(midpoint / F.col("target") * quota), quota - 1
    )
    slot = permute_index(
        block, F.col("urn_blocks"), F.xxhash64(F.lit(config.seed), "urn")
    )
    return sampled_docs.select(
        *DOCUMENT_KEY, "source", "epoch", "urn", slot.alias("slot")
    )


def compute_shard_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the leaves of the splitting tree: each `shard` gets `counts[u]` slots of urn u, starting at `starts[u]`."""
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(
        math.ceil(num_blocks * config.block_words / config.shard_words),
        config.min_shards,
    )
    counts = F.sort_array(F.collect_set(F.struct("urn", "urn_blocks")))["urn_blocks"]
    root = _make_tree_node(
        F.lit(0),
        F.lit(num_shards),
        counts,
        F.array_repeat(F.lit(0).cast("bigint"), F.size(counts)),
    )
    nodes = sources.agg(root.alias("root")).select("root.*")
    children = _split_tree_node(config.seed)
    for depth in range((num_shards - 1).bit_length()):
        if depth and depth % 4 == 0:
            nodes = nodes.repartition(
                min(1 << depth, sources.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
        nodes = nodes.select(F.inline(children)).filter(F.col("shards") > 0)
    return nodes


def _make_tree_node(
    first_shard: Column, num_shards: Column, counts: Column, starts: Column
) -> Column:
    """Build a tree node covering `num_shards` shards starting at `first_shard`."""
    return F.struct(
        first_shard.alias("shard"),
        num_shards.alias("shards"),
        counts.alias("counts"),
        starts.alias("starts"),
    )


def _split_tree_node(seed: int) -> Column:
    first_shard, num_shards, counts, starts = map(
        F.col, ("shard", "shards", "counts", "starts")
    )
    left_shards = F.shiftright(num_shards, 1)

    def build_children(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            counts, left_counts, lambda count, left_count: count - left_count
        )
        right_starts = F.zip_with(
            starts, left_counts, lambda start, left_count: start + left_count
        )
        return F.array(
            _make_tree_node(first_shard, left_shards, left_counts, starts),
            _make_tree_node(
                first_shard + left_shards,
                num_shards - left_shards,
                right_counts,
                right_starts,
            ),
        )

    left_blocks = F.call_function("div", array_sum(counts) * left_shards, num_shards)
    return let(
        sample_multivariate_hypergeometric(
            counts, left_blocks, F.xxhash64(F.lit(seed), first_shard, num_shards)
        ),
        build_children,
    )


def _map_blocks_to_shards(shard_quotas: DataFrame) -> DataFrame:
    slot_ranges = shard_quotas.select(
        "shard", F.posexplode(F.arrays_zip("starts", "counts")).alias("urn", "range")
    )
    start = F.col("range.starts")
    count = F.col("range.counts")
    return slot_ranges.filter(count > 0).select(
        "shard", "urn", F.explode(F.sequence(start, start + count - 1)).alias("slot")
    )
