"""Operators that build one mergeable sketch per key from a table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a million scan tasks, no task merges more than about a thousand sketches per key.
MERGE_BUCKETS = 1024


def build_sketches_by_key(
    df: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Return each key's `row_count` and `sketch`. `build` aggregates rows, and `merge` aggregates the `sketch` column.

    A single aggregation on low-cardinality keys would send every scan task's sketch to the same few tasks, so the
    sketches are merged in two stages: first per bucket, then per key.
    """
    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)
    partial_sketches_df = bucketed_df.groupBy(*keys, "_lane").agg(
        F.count("*").alias("row_count"), build.alias("sketch")
    )
    return merge_sketches(partial_sketches_df, keys, merge)


def merge_sketches(
    sketches_df: DataFrame, keys: Sequence[str], merge: Column
) -> DataFrame:
    """Roll up the output of `build_sketches_by_key` to `keys`, summing row counts and merging sketches."""
    return sketches_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), merge.alias("sketch")
    )
