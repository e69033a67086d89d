"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

1. Compute a MinHash sketch of every text in one pass. Documents with identical shingle sets collapse into one node.
2. Nodes that share a band, directly or transitively, form a candidate cluster. Each node in an LSH bucket is
   linked only to the bucket's minimum node, so the cost is linear in the bucket size.
3. Verify edges against the full shingle sets: in a single task for small clusters, and with `crowded_links` for
   clusters above the limits below. Both paths find every match, so the limits don't affect the result.

Shingles are compared as 64-bit hashes.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import make_text_udf
from rollbook.llm.corpus import (
    DOCUMENT_KEY,
    join_document_annotations,
    document_key_columns,
    select_keyed_texts,
    text_or_empty,
)
from rollbook.llm.crowded_links import find_spanning_edges
from rollbook.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashConfig,
    cluster_by_jaccard,
    shingle_lists,
    compute_shingle_sets,
    sketch,
)
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup, broadcast_stored_if_small
from rollbook.operators.shaping import drop_null_rows
from rollbook.sources.storage import materialize

# Maximum node count and total text size of a cluster that is verified in a single task.
MAX_NODES_PER_TASK = 512
BYTES_PER_TASK = 8 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    max_nodes_per_task: int = MAX_NODES_PER_TASK,
) -> DataFrame:
    """Return each row's document key, `n_shingles`, and the key of its group's canonical document (`first`).

    Words are compared after ASCII lowercasing. A group is a connected component of the similarity graph, and its
    canonical document has the smallest id. Null ids sort last, and ties are broken by text hash. A null text or one
    without words has no shingles and forms its own group. Duplicate rows get identical results. Only `doc_id` and
    `text` are read, but they are read twice, so `docs` must be deterministic.
    """
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(sketch, resemblance=resemblance), SKETCH_SCHEMA
    )
    text = text_or_empty()
    sketched_docs = docs.select(
        *document_key_columns(),
        F.octet_length(text).alias("bytes"),
        sketch_udf(text).alias("sketch")
    )
    sketches = materialize(sketched_docs.select(*DOCUMENT_KEY, "bytes", "sketch.*"))

    nodes = materialize(_deduplicate_shingle_sets(sketches))
    candidates = materialize(_find_candidate_clusters(nodes, max_nodes_per_task))
    texts = materialize(
        lookup(
            select_keyed_texts(docs),
            broadcast_stored_if_small(candidates),
            DOCUMENT_KEY,
            "inner",
            nulls_match=True,
        )
    )
    components = _verify_small_clusters(texts.filter(~F.col("crowded")), resemblance)
    if not candidates.filter("crowded").isEmpty():
        components = components.union(
            _verify_large_clusters(texts.filter("crowded"), resemblance)
        )

    canonical_docs = materialize(
        _select_canonical_documents(nodes, materialize(components))
    )
    canonical_key = F.coalesce("first", F.struct(*DOCUMENT_KEY)).alias("first")
    groups = lookup(
        sketches, broadcast_stored_if_small(canonical_docs), ["fingerprint"]
    )
    return groups.select(
        *DOCUMENT_KEY, F.col("size").alias("n_shingles"), canonical_key
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, for each canonical document from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, resemblance)
    is_canonical = F.bool_or(F.col("first") == F.struct(*DOCUMENT_KEY)).alias("stays")
    key_stats = groups.groupBy(*DOCUMENT_KEY).agg(
        is_canonical, F.count("*").alias("rows")
    )
    # Join the texts only against the duplicate keys, which are far fewer than the retained documents.
    duplicate_keys = broadcast_stored_if_small(
        materialize(key_stats.filter("NOT stays OR rows > 1").drop("rows"))
    )
    unique_docs = join_document_annotations(docs, duplicate_keys, "anti").select("row")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        unique_docs = unique_docs.union(
            join_document_annotations(docs, repeated_canonical_keys, "semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(min_hash_row)
            .select("row")
        )
    return unique_docs.select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its `copies` count and first document's key and sketch."""
    first_doc = F.min(
        F.struct(
            F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "bytes", "size", "bands"
        )
    )
    num_copies = F.count("*").alias("copies")
    distinct_sets = (
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(first_doc.alias("first"), num_copies)
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"),
        "fingerprint",
        "copies",
        "first.*",
    )


def _find_candidate_clusters(nodes: DataFrame, max_nodes_per_task: int) -> DataFrame:
    """Return the nodes that share an LSH band, with their cluster id (`neighbourhood`) and oversized flag (`crowded`)."""
    buckets = nodes.select(F.col("node").alias("a"), F.explode("bands").alias("band"))
    bucket_bounds = buckets.groupBy("band").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = lookup(
        buckets, bucket_bounds.filter("b < last").drop("last"), ["band"], "inner"
    )
    clusters = broadcast_stored_if_small(connected_components(edges)).withColumnRenamed(
        "component", "neighbourhood"
    )
    candidates = lookup(
        nodes.select("node", *DOCUMENT_KEY, "bytes", "size"),
        clusters,
        ["node"],
        "inner",
    )
    is_large = (F.count("*") > max_nodes_per_task) | (F.sum("bytes") > BYTES_PER_TASK)
    large_clusters = materialize(
        candidates.groupBy("neighbourhood")
        .agg(is_large.alias("crowded"))
        .filter("crowded")
    )
    return (
        lookup(candidates, broadcast_stored_if_small(large_clusters), ["neighbourhood"])
        .fillna({"crowded": False})
        .drop("bytes")
    )


def _verify_small_clusters(texts: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Verify each cluster in a single task and return each `node`'s `component`, identified by a member node."""

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            cluster["text"].combine_chunks(), resemblance.width
        )
        return pa.table(
            {
                "node": cluster["node"],
                "component": cluster["node"].take(
                    cluster_by_jaccard(shingle_sets, resemblance)
                ),
            }
        )

    distinct_texts = texts.select("neighbourhood", "node", "text").distinct()
    return distinct_texts.groupBy("neighbourhood").applyInArrow(
        verify_cluster, "node bigint, component bigint"
    )


def _verify_large_clusters(texts: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Verify clusters across tasks and return each matched `node`'s `component`, identified by a member node."""
    shingle_udf = make_text_udf(
        texts.sparkSession,
        partial(shingle_lists, width=resemblance.width),
        "array<bigint>",
    )
    distinct_texts = texts.select("node", "size", "text").distinct()
    shingle_sets = materialize(
        distinct_texts.select(
            "node", "size", shingle_udf(F.col("text")).alias("shingles")
        )
    )
    return connected_components(find_spanning_edges(shingle_sets, resemblance))


def _select_canonical_documents(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `fingerprint` that has multiple copies or a component to its canonical document key (`first`)."""
    node_keys = nodes.select(
        "node", "fingerprint", "copies", F.struct("no_id", *DOCUMENT_KEY).alias("own")
    )
    grouped_nodes = lookup(
        node_keys, broadcast_stored_if_small(components), ["node"]
    ).filter("copies > 1 OR component IS NOT NULL")
    min_keys = (
        drop_null_rows(grouped_nodes, "component")
        .groupBy("component")
        .agg(F.min("own").alias("least"))
    )
    canonical_key = F.coalesce("least", "own").dropFields("no_id")
    return lookup(grouped_nodes, min_keys, ["component"]).select(
        "fingerprint", canonical_key.alias("first")
    )
