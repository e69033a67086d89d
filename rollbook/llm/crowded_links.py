"""Exact set similarity join for groups too large for one task, without an all-pairs comparison.

Each set is compared with one nearby central set, its hub. Sets that match the same hub form a class, so a large
cluster of near duplicates costs one comparison per set. Edges between different classes are then found by prefix
and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), which has no
false negatives. No step collects all the sets of a shingle, hub or class into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import array_sum
from rollbook.llm.minhash import MinHashConfig
from rollbook.operators.joins import lookup, broadcast_stored_if_small
from rollbook.sources.storage import materialize


def find_spanning_edges(sets: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return verified edges (`a`, `b`) that yield the same connected components as the full similarity graph.

    `sets` is a materialized table with one row per `node`, holding the `size` and `shingles` of its set.
    """
    prefixes = materialize(_build_prefix_index(sets, resemblance))
    full_sets = broadcast_stored_if_small(sets)
    hub_edges = materialize(
        _confirmed(_find_hub_edges(prefixes), full_sets, resemblance)
    )
    with_hub = lookup(
        prefixes, broadcast_stored_if_small(hub_edges).toDF("node", "hub"), ["node"]
    )
    with_class = with_hub.select(
        "shingle", "node", "size", "reach", F.coalesce("hub", "node").alias("class")
    )
    return hub_edges.union(
        _confirmed(
            _find_cross_class_pairs(materialize(with_class)), full_sets, resemblance
        )
    )


def _build_prefix_index(sets: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Index each `node` by every `shingle` that could be the rarest one it shares with a matching set.

    In that case the overlap is at most this shingle plus the node's more frequent ones, which gives `reach`, an upper
    bound on the other set's size. Shingles unique to one set count towards the prefix length but are not indexed.
    """
    size = F.col("size")
    ranked = F.col("ranked")
    percent = resemblance.percent
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
        "ranked"
    )
    per_node = (
        lookup(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(rarest_first)
    )

    # A shingle raises a set's centrality if it occurs in more than half of the surrounding cluster, whose size is
    # estimated by the median frequency of the set's shared shingles.
    median_frequency = ranked[F.shiftright(F.size(ranked), 1)]["holders"]
    centrality = 2 * array_sum(ranked["holders"]) - size * median_frequency
    prefix_length = F.size(ranked) - F.ceil(size * percent / 100) + 1
    prefix = F.slice(
        ranked["shingle"], 1, F.greatest(prefix_length, F.lit(0)).cast("int")
    )
    summary = per_node.withColumns(
        {"centrality": centrality, "shareable": F.size(ranked), "prefix": prefix}
    )
    exploded = summary.select(
        "node",
        "size",
        "centrality",
        "shareable",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    max_other_size = (
        F.floor(
            (F.col("shareable") - F.col("place")).cast("bigint")
            * (100 + percent)
            / percent
        )
        - size
    )
    return exploded.select(
        "shingle", "node", "size", "centrality", max_other_size.alias("reach")
    )


def _filter_short_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the shorter prefixes that are sufficient for the smaller set of a pair."""
    return prefixes.filter(F.col("reach") >= F.col("size"))


def _find_hub_edges(prefixes: DataFrame) -> DataFrame:
    """Pair each node `a` with its candidate hub `b`, the most central node found through its prefix shingles."""
    shingle_hubs = (
        _filter_short_prefixes(prefixes)
        .groupBy("shingle")
        .agg(F.max(F.struct("centrality", "node")).alias("leader"))
    )
    candidates = lookup(
        prefixes.select("shingle", "node"), shingle_hubs, ["shingle"], "inner"
    )
    return (
        candidates.groupBy(F.col("node").alias("a"))
        .agg(F.max("leader")["node"].alias("b"))
        .filter("a != b")
    )


def _find_cross_class_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) from different classes that pass all filters.

    Nodes are first joined to one summary row per shingle, class and size. This prunes a node's own class, and any
    group outside its size bounds, before the join to individual members.
    """
    others = _filter_short_prefixes(prefixes).toDF(
        "shingle", "other", "other_size", "other_reach", "other_class"
    )
    group_keys = ["shingle", "other_class", "other_size"]
    group_summaries = others.groupBy(*group_keys).agg(
        F.max("other_reach").alias("widest_reach")
    )
    candidate_groups = lookup(prefixes, group_summaries, ["shingle"], "inner").filter(
        "class != other_class AND other_size <= least(size, reach) AND size <= widest_reach"
    )
    pairs = lookup(candidate_groups, others, group_keys, "inner").filter(
        "size <= other_reach AND (other_size < size OR other < node)"
    )
    return pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()


def _confirmed(
    pairs: DataFrame, sets: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Keep the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    for side in ("a", "b"):
        side_sets = sets.select("node", "size", "shingles").toDF(
            side, f"size_{side}", f"shingles_{side}"
        )
        pairs = lookup(pairs, side_sets, [side], "inner")
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("bigint")
    return pairs.filter(
        resemblance.links(overlap, F.col("size_a"), F.col("size_b"))
    ).select("a", "b")
