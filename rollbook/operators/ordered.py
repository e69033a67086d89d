"""Order-dependent operators that avoid moving a whole key or table into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import any_of
from rollbook.functions.text import column
from rollbook.operators.joins import Total, lookup
from rollbook.operators.shaping import union_all
from rollbook.sources.storage import checkpoint_rows

# A block is 2**16 consecutive ids: at most 65,536 rows in a window, and 15 summary rows per million ids.
BLOCK_BITS = 16

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def nulls_last(value: Column, descending: bool = False) -> Column:
    """Return a sort expression that puts nulls last in either direction."""
    return value.desc_nulls_last() if descending else value.asc_nulls_last()


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Total],
    order_by: Column,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each key's running minimum, maximum or sum, up to and including rows tied on `order_by`.

    `order_by` must be an integer with few ties within a key.
    """
    values_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {
        name: agg_func(column(name)) for name, (agg_func, _) in aggregates.items()
    }
    return _apply_blockwise_window(
        values_df.withColumn("_order", order_by), keys, agg_exprs, agg_exprs, block_bits
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    order_col: str = "row_id",
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Set each named column to the last non-null value of its expression within the key, up to the current row."""
    window_exprs = {name: F.last(column(name), ignorenulls=True) for name in values}
    block_aggs = {
        name: F.max_by(column(name), F.when(column(name).isNotNull(), F.col("_order")))
        for name in values
    }
    return _apply_blockwise_window(
        df.withColumns({**values, "_order": column(order_col)}),
        keys,
        window_exprs,
        block_aggs,
        block_bits,
    )


def _apply_blockwise_window(
    df: DataFrame,
    keys: Sequence[str],
    window_exprs: Mapping[str, Column],
    block_aggs: Mapping[str, Column],
    block_bits: int,
) -> DataFrame:
    """Evaluate `window_exprs` ordered by `_order`, using a separate window partition for each block of that order.

    `block_aggs` aggregates each block to one row. Those rows give the value each block carries over from earlier
    blocks, which is prepended to its window as an extra row. `df` is read twice, so it must be deterministic.
    """
    key_columns = [column(key) for key in keys]
    blocked_df = df.withColumn("_block", F.shiftright("_order", block_bits))
    preceding_blocks_window = (
        Window.partitionBy(*key_columns)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        blocked_df.groupBy(*key_columns, "_block")
        .agg(*[agg_expr.alias(name) for name, agg_expr in block_aggs.items()])
        .withColumns(
            {
                name: expr.over(preceding_blocks_window)
                for name, expr in window_exprs.items()
            }
        )
        .filter(any_of(column(name).isNotNull() for name in window_exprs))
    )
    # Carry-over rows have a null `_order`, so they sort first.
    block_window = Window.partitionBy(*key_columns, "_block").orderBy("_order")
    return (
        union_all([blocked_df, carry_over_df])
        .withColumns(
            {name: expr.over(block_window) for name, expr in window_exprs.items()}
        )
        .filter(F.col("_order").isNotNull())
        .drop("_order", "_block")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the whole table and add a 1-based row number. The result's partitions follow the same order.

    The sort uses range partitioning. Rows are numbered within each partition and offset by the earlier partitions'
    row counts. Range bounds come from a random sample, so the sorted rows are checkpointed before they are used.
    """
    sorted_df = checkpoint_rows(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + row_index_in_partition(F.col("_place"))
    ).drop("_place")


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract the 0-based row index within the partition from a `monotonically_increasing_id`."""
    return increasing_id.bitwiseAND((1 << ROW_OFFSET_BITS) - 1)


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add the previous row's `lag_cols` as `previous_<name>`, dropping the first row of each key.

    Implements `lag` as a self-join on consecutive row numbers, which works for any ordering and any rows per key.
    """
    numbered_df = add_global_row_number(df, [*keys, *order_cols], "_number")
    previous_df = numbered_df.select(
        *keys,
        (F.col("_number") + 1).alias("_number"),
        *[column(name).alias(f"previous_{name}") for name in lag_cols],
    )
    return lookup(
        numbered_df, previous_df, [*keys, "_number"], "inner", nulls_match=True
    ).drop("_number")
