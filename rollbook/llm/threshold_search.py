"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Candidates are hash-partitioned
into shards and queries into blocks, both of bounded size, and each task searches one tile (a block-shard pair).
Nothing is broadcast, so both sides can be arbitrarily large.

The search terminates early when a query's weight is concentrated in a few dimensions, or its best matches score far
above the rest. On evenly distributed high-dimensional vectors it scores nearly every candidate, as any exact method
does.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rollbook.operators.shaping import drop_null_rows
from rollbook.sources.shipping import ship_package
from rollbook.sources.storage import materialize

# Target number of vector components per candidate shard and per query block. These bound task memory.
SHARD_COMPONENTS = 1 << 21
BLOCK_COMPONENTS = 1 << 21

_QUERY_BATCH_SIZE = 128
_MAX_EXACT_FLOAT_INT = 2**53


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(`scale` * x). Return null if the vector is null or has a null or non-finite x."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(component * scale))
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top candidates per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never matches the
    candidate with its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    Scores are exact, and bigint overflow raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_package(spark)
    query_df = materialize(_deduplicate_vectors(queries))
    candidate_df = materialize(_deduplicate_vectors(candidates))
    num_blocks = _estimate_num_partitions(query_df, block_components)
    num_shards = max(
        _estimate_num_partitions(candidate_df, shard_components),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    tiles = _group_by_tile(query_df, "block", num_blocks, "shard", num_shards).cogroup(
        _group_by_tile(candidate_df, "shard", num_shards, "block", num_blocks)
    )
    matches = tiles.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = drop_null_rows(typed_df, "vec_id").filter(
        ~F.exists("vector", lambda component: component.isNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _estimate_num_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count * (width or 1) // components_per_partition + 1


def _group_by_tile(
    vectors: DataFrame,
    hash_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Group vectors by tile, hash-partitioning them along `hash_col` and replicating them along `replica_col`."""
    bucketed = vectors.withColumn(
        hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).groupBy("shard", "block")


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
        )
        queries = _to_matrix(block["vector"], width)
        candidates = _to_matrix(shard["vector"], width)
        # float64 multiplies fastest but is exact only up to 2**53. Beyond that, fall back to Python integers.
        score_bound = (
            math.prod(
                max(int(matrix.max()), -int(matrix.min()), 1)
                for matrix in (queries, candidates)
            )
            * width
        )
        dtype = (
            np.float64
            if (score_bound + 1) * len(candidates) < _MAX_EXACT_FLOAT_INT
            else object
        )
        index = SortedListIndex(candidates.astype(dtype))

        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            # Fetch one extra result, since a query may match itself.
            rows, scores = index.best(queries[batch].astype(dtype), k + 1)
            hits = np.stack(
                np.broadcast_arrays(query_ids[batch, None], candidate_ids[rows], scores)
            )
            results.append(
                hits[:, query_ids[batch, None] != candidate_ids[rows]].astype(np.int64)
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class SortedListIndex:
    """An index over a matrix with one list of row indices per dimension, sorted by that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rising = np.argsort(vectors, axis=0)
        self.scores_computed = 0

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices (unordered) and their integer scores. Ties go to the lower index.

        A query scans a list in descending order if its component is positive, and in ascending order if negative.
        Every row seen is fully scored. The values at the current depth give an upper bound on the score of any unseen
        row, so a query terminates once its k-th score exceeds that threshold. The depth doubles on each iteration,
        and seen rows are shared across queries so that scoring is a single matrix multiplication.
        """
        num_rows, width = self.vectors.shape
        k = min(k, num_rows)
        # Keys rank by score, then by lowest row index. Initializing with the first k rows also handles zero queries.
        top_keys = self._keys(queries, np.arange(k))
        unseen = np.arange(num_rows) >= k
        active = np.flatnonzero((queries != 0).any(axis=1))
        depth = 0
        while len(active) and unseen.any():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, num_rows)
            seen, thresholds = np.zeros(num_rows, bool), 0
            for order, weights in (
                (self.rising[::-1], np.maximum(active_queries, 0)),
                (self.rising, np.minimum(active_queries, 0)),
            ):
                seen[order[depth:next_depth, (weights != 0).any(axis=0)]] = True
                thresholds = (
                    thresholds
                    + weights @ self.vectors[order[next_depth - 1], np.arange(width)]
                )
            candidate_keys = np.hstack(
                [
                    top_keys[active],
                    self._keys(active_queries, np.flatnonzero(seen & unseen)),
                ]
            )
            top_keys[active] = np.partition(candidate_keys, -k, axis=1)[:, -k:]
            active = active[top_keys[active, 0] // num_rows <= thresholds]
            unseen, depth = unseen & ~seen, next_depth
        int_keys = top_keys if top_keys.dtype == object else top_keys.astype(np.int64)
        return (num_rows - 1 - int_keys % num_rows).astype(
            np.int64
        ), int_keys // num_rows

    def _keys(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.scores_computed += len(queries) * len(rows)
        return (queries * len(self.vectors)) @ self.vectors[rows].T + (
            len(self.vectors) - 1 - rows
        )
