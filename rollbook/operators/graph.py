"""Iterative graph algorithms: chain resolution and connected components.

Both operators need a number of iterations that is logarithmic in the size of the longest chain or largest component.
Each iteration is materialized to shared storage, which truncates the lineage and lets a job survive executor loss.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import contraction
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import union_all
from rollbook.sources.storage import materialize

cloudpickle.register_pickle_by_value(contraction)

# The pointer jumps in one iteration reuse a single shuffle or broadcast of the nodes.
JUMPS_PER_PASS = 3

# Small partitions are coalesced to about this size, since contraction is more effective with more edges per task.
EDGES_PER_TASK = 250_000


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each `node` through `successor` to its terminal node, which has a null successor or no row.

    `links` has one row per node. Returns `node`, the `last` node of its chain and the number of `hops` to it.
    Both are null if the chain leads into a cycle.

    Uses pointer jumping: each iteration advances unresolved nodes to their targets' current targets, which
    multiplies the distance covered. An unresolved chain has a node at every distance from its terminal node, so
    once an iteration resolves no nodes, only cycles remain.
    """
    is_terminal = F.col("successor").isNull()
    is_done = F.col("done")
    initial_state = {
        "last": F.coalesce("successor", "node"),
        "hops": (~is_terminal).cast("bigint"),
        "done": is_terminal,
    }
    current_df = materialize(
        links.withColumns(initial_state).select("node", *initial_state)
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        targets_df = (
            union_all([*resolved_dfs, current_df])
            .select("node", F.struct(*initial_state))
            .toDF("last", "ahead")
        )
        active_df = current_df.filter(~is_done)
        for _ in range(JUMPS_PER_PASS):
            active_df = _jump_pointers(active_df, targets_df)
        resolved_dfs.append(current_df.filter(is_done))
        current_df = materialize(active_df)
        resolved_count, unresolved_count = current_df.agg(
            F.count_if(is_done), F.count_if(~is_done)
        ).first()
        if not resolved_count or not unresolved_count:
            result_cols = [
                F.when(is_done, F.col(name)).alias(name) for name in ("last", "hops")
            ]
            return union_all([*resolved_dfs, current_df]).select("node", *result_cols)


def _jump_pointers(active_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Apply one pointer jump. Resolved nodes are unchanged, since a terminal node has no row or points to itself."""
    return lookup(active_df, targets_df, ["last"]).select(
        "node",
        F.coalesce("ahead.last", "last").alias("last"),
        (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        F.coalesce("ahead.done", F.lit(True)).alias("done"),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with a `component`, the id of one of its members.

    Ids are bigints. Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each iteration maps every node to the neighbour with the smallest hash, which shrinks the graph by a
    constant factor. Here, neighbours are the nodes connected by the edges within one partition. The hash is seeded
    with the iteration number, and no task needs all edges of a node. Once at most `edges_per_task` edges remain,
    a single task processes them, which avoids many final iterations over a small graph.
    """
    mapping_dfs: list[DataFrame] = []
    remaining_edges = materialize(_deduplicate_edges(edges))
    while (edge_count := remaining_edges.count()) > min(
        edges_per_task, contraction.EDGES_AT_A_TIME
    ):
        candidates_df = _compute_local_offers(
            remaining_edges.coalesce(edge_count // edges_per_task + 1),
            seed=len(mapping_dfs),
        )
        mapping_dfs.append(
            materialize(
                candidates_df.groupBy("node").agg(
                    F.min_by("offer", "hash").alias("component")
                )
            )
        )
        for endpoint in ("a", "b"):
            relabeled_df = lookup(
                remaining_edges,
                mapping_dfs[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            remaining_edges = relabeled_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining_edges = materialize(_deduplicate_edges(remaining_edges))

    final_candidates_df = _compute_local_offers(
        remaining_edges.coalesce(1), seed=len(mapping_dfs)
    )
    components_df = materialize(
        final_candidates_df.select("node", F.col("offer").alias("component"))
    )
    for mapping_df in reversed(mapping_dfs):
        joined_df = lookup(
            mapping_df, components_df.toDF("component", "final"), ["component"]
        )
        components_df = materialize(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _compute_local_offers(edges: DataFrame, seed: int) -> DataFrame:
    hashed_df = edges.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    return hashed_df.mapInArrow(contraction.local_offers, contraction.OFFER_SCHEMA)
