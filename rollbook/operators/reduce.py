"""Operators that deduplicate rows to one per key.

These use aggregations rather than windows: each task partially aggregates its rows before the shuffle, so a hot
key is shuffled as one row per task. Whole rows are selected, so values from different rows are never mixed.
Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import column
from rollbook.operators.shaping import columns_except, union_all


def record(col_names: Sequence[str]) -> Column:
    """Pack the named columns into a struct."""
    return F.struct(*map(column, col_names))


def invert_sort_order(col_name: str) -> Column:
    """Reverse the sort order of an integer column. Unlike negation, this can't overflow."""
    return F.bitwise_not(column(col_name))


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Column | str = "row_id"
) -> DataFrame:
    """Keep the row with the lowest `order` for each key. If `order` is a struct, null fields sort lowest."""
    return _deduplicate_by_key(rows, keys, F.min_by, order)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Column | str = "row_id"
) -> DataFrame:
    """Keep the row with the highest `order` for each key. If `order` is a struct, null fields sort lowest."""
    return _deduplicate_by_key(rows, keys, F.max_by, order)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order: Column | str,
) -> DataFrame:
    deduplicated_df = rows.groupBy(*map(column, keys)).agg(
        agg_func(record(columns_except(rows, *keys)), order).alias("_row")
    )
    return deduplicated_df.select(*map(column, keys), "_row.*").select(
        *map(column, rows.columns)
    )


def deduplicate_with_counts(rows: DataFrame, order: str = "row_id") -> DataFrame:
    """Deduplicate on all columns except `order`, keeping the first row and adding `last_<order>` and `copies`."""
    return rows.groupBy(*map(column, columns_except(rows, order))).agg(
        F.min(order).alias(order),
        F.max(order).alias(f"last_{order}"),
        F.count("*").alias("copies"),
    )


def priority_union(
    tables: Sequence[DataFrame], keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return one row per key: the first row from the first table that contains the key."""
    prioritized_df = union_all(
        table.withColumn("_priority", F.lit(priority))
        for priority, table in enumerate(tables)
    )
    return keep_first(prioritized_df, keys, F.struct("_priority", order)).drop(
        "_priority"
    )


def earliest(rows: DataFrame, col_name: str) -> Column:
    """Return a column's earliest date or timestamp as a literal, so a scan of another table can prune older files."""
    min_value = rows.agg(F.min(col_name).cast("string")).first()[0]
    return F.lit(min_value).cast(rows.schema[col_name].dataType)
