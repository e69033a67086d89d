"""Resolve student identities from shared ids and reassignment tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graph import connected_components, resolve_chains
from rollbook.operators.joins import join_group_aggregates, lookup, semi_join
from rollbook.operators.shaping import union_all
from rollbook.plans.corrections.tickets import filter_valid_reassignments
from rollbook.sources.layouts import STUDENT_MASTER, STUDENT_KEY, CORRECTION_REQUESTS
from rollbook.sources.tables import read_table


def resolve_merges(tickets: DataFrame) -> DataFrame:
    """Resolve each retired id to its surviving id, following the latest ticket from each id in the chain.

    If the chain leads into a cycle, `survivor_id` and `hops` are null and `circular` is true.
    """
    edges_df = (
        filter_valid_reassignments(tickets)
        .groupBy(F.col("from_student_id").alias("node"))
        .agg(F.max_by("to_student_id", "request_id").alias("successor"))
    )
    return edges_df.join(resolve_chains(edges_df), "node").select(
        F.col("node").alias("student_id"),
        F.col("successor").alias("next_id"),
        F.col("last").alias("survivor_id"),
        F.col("hops").cast("int").alias("hops"),
        F.col("last").isNull().alias("circular"),
    )


def merge_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every retired student id with its surviving id."""
    return resolve_merges(read_table(spark, data_dir, CORRECTION_REQUESTS))


def ticket_edges(tickets: DataFrame) -> DataFrame:
    """Return an edge (`a`, `b`) from the source to the target student id of each valid reassignment ticket."""
    return filter_valid_reassignments(tickets).select(
        F.col("from_student_id").alias("a"), F.col("to_student_id").alias("b")
    )


def _shared_id_edges(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link students that share a key to the group's minimum student id, using n edges instead of n^2 pairs."""
    students_df = master.filter(F.col(keys[-1]) != "").select(
        *keys, F.col("student_id").alias("a")
    )
    id_ranges_df = students_df.groupBy(*keys).agg(
        F.min("a").alias("b"), F.max("a").alias("greatest")
    )
    shared_keys_df = id_ranges_df.filter(F.col("b") < F.col("greatest"))
    return lookup(students_df, shared_keys_df, keys, "inner").select("a", "b")


def cluster_students(master: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each student id with its `cluster_id` (the minimum id in its connected component) and `cluster_size`.

    Ids are linked by a shared state id, a shared local id within a district, or a ticket whose ids are both in `master`.
    """
    student_ids_df = master.select("student_id").distinct()
    ticket_edges_df = semi_join(
        semi_join(ticket_edges(tickets), student_ids_df.toDF("a"), ["a"]),
        student_ids_df.toDF("b"),
        ["b"],
    )
    edges_df = union_all(
        [
            _shared_id_edges(master, ["state_student_id"]),
            _shared_id_edges(master, STUDENT_KEY),
            ticket_edges_df,
        ]
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "student_id"
    )
    cluster_aggs = {
        "cluster_id": (F.min, F.col("student_id")),
        "cluster_size": (F.sum, F.lit(1)),
    }
    return student_ids_df.join(
        join_group_aggregates(components_df, ["component"], cluster_aggs, "student_id"),
        "student_id",
        "left",
    ).select(
        "student_id",
        F.coalesce("cluster_id", "student_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id in the student master with its cross-district identity cluster."""
    return cluster_students(
        read_table(spark, data_dir, STUDENT_MASTER),
        read_table(spark, data_dir, CORRECTION_REQUESTS),
    )


def find_double_enrolments(master: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each student active in multiple districts, return one row per such district with their minimum active id."""
    active_df = (
        master.filter(F.col("student_active") == 1)
        .select("student_id", "district")
        .distinct()
    )
    enrolments_df = (
        active_df.join(cluster_students(master, tickets), "student_id")
        .groupBy("cluster_id", "district")
        .agg(F.min("student_id").alias("student_id"))
    )
    district_counts_df = join_group_aggregates(
        enrolments_df,
        ["cluster_id"],
        {"district_count": (F.sum, F.lit(1))},
        "student_id",
    )
    return district_counts_df.filter(F.col("district_count") > 1)


def double_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who are marked active in more than one district."""
    return find_double_enrolments(
        read_table(spark, data_dir, STUDENT_MASTER),
        read_table(spark, data_dir, CORRECTION_REQUESTS),
    )
