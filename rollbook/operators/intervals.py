"""Operators over closed intervals, given as columns `start` and `end`.

Rows are first aggregated to one per key and point in time. Window size is therefore bounded by the date range,
regardless of how many rows a key has, and intervals are never cross-joined within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.shaping import drop_null_rows, union_all


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: Column, weight: Column | None = None
) -> DataFrame:
    """Merge each key's intervals that overlap or start at most `gap` after an earlier one ends.

    Returns the keys, a 1-based `run_no`, `start`, `end`, the summed `weight` (by default the number of intervals)
    and `previous_end`, the end of the previous run.
    """
    by_start_df = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"),
        F.sum(F.lit(1) if weight is None else weight).alias("weight"),
    )
    start_window = Window.partitionBy(*keys).orderBy("start")
    is_run_start = F.col("reach").isNull() | (F.col("start") > F.col("reach") + gap)
    return (
        by_start_df.withColumn(
            "reach",
            F.max("end").over(start_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("run_no", F.count_if(is_run_start).over(start_window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("weight").alias("weight"),
            F.max(F.when(is_run_start, F.col("reach"))).alias("previous_end"),
        )
    )


def find_best_covering_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """For each distinct key and `point`, find the highest `rank` among the key's intervals that contain the point.

    For the keys that have an interval, returns the keys, `point`, their `first_start`, and `best`, which is null if
    the point isn't covered. Points and bounds are non-negative integers, such as day numbers.

    At level n the axis is split into buckets of 2**n points. An interval's level is the highest bit in which its
    bounds differ. At that level it covers a suffix of an even bucket and a prefix of the next, odd bucket.
    Sweeping even buckets in ascending order and odd buckets in descending order therefore visits exactly the
    intervals of that level that contain a point before the point itself, so a running maximum gives the best rank.
    """
    start, end = F.col("start"), F.col("end")
    with_level_df = intervals.withColumn(
        "level", F.when(start <= end, F.length(F.bin(start.bitwiseXOR(end))) - 1)
    )
    endpoints = F.explode(F.array(start, end)).alias("point")
    bounds_df = drop_null_rows(with_level_df, "level").select(
        *keys, "level", rank.alias("best"), endpoints
    )

    key_summary_df = with_level_df.groupBy(*keys).agg(
        F.collect_set("level").alias("levels"), F.min(start).alias("first_start")
    )
    probes_df = (
        points.select(*keys, "point")
        .distinct()
        .join(key_summary_df, list(keys))
        .select(*keys, "point", "first_start", F.explode_outer("levels").alias("level"))
    )

    bucket = F.expr("shiftright(point, level)")
    sweep_order = F.when(bucket % 2 == 0, F.col("point")).otherwise(-F.col("point"))
    running_max_df = (
        union_all([bounds_df, probes_df])
        .groupBy(*keys, "level", "point")
        .agg(F.max("best").alias("best"), F.min("first_start").alias("first_start"))
        .withColumn(
            "best",
            F.max("best").over(
                Window.partitionBy(*keys, "level", bucket).orderBy(sweep_order)
            ),
        )
    )
    return (
        drop_null_rows(running_max_df, "first_start")
        .groupBy(*keys, "point", "first_start")
        .agg(F.max("best").alias("best"))
    )
