"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import column
from rollbook.operators.reduce import record
from rollbook.operators.shaping import columns_except, drop_null_rows, union_all

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# The rows of one key are distributed across at most this many salts, in ranges of consecutive ids.
NUM_SALTS = 8192
_SALT_RUN_BITS = 10

# An aggregate function that can also merge its own partial results (`F.min`, `F.max` or `F.sum`), and its input.
Total = tuple[Callable[[Column], Column], Column]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` that has one or a few rows per key.

    `how` is `left`, `inner`, `semi` or `anti`. Null keys match each other only if `nulls_match` is set.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A table
    that was just aggregated by the same keys would reuse its partitioning, leaving a hot key in one task.
    Null-safe equality hashes differently from the plain keys, which forces a separate shuffle for that side.
    """
    if not nulls_match:
        table = drop_null_rows(table, *keys)
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`. Duplicate keys in `other` add no rows, and nulls never match."""
    return lookup(rows, other.select(*map(column, keys)).distinct(), keys, "semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `other`, the complement of `semi_join`."""
    return lookup(rows, other.select(*map(column, keys)).distinct(), keys, "anti")


def flag_matched(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` that indicates whether each row's key exists in `other`."""
    other_keys_df = (
        other.select(*map(column, keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(rows, other_keys_df, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_unmatched(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows whose key is not in `other`. The inverse of `flag_matched`, for a large `other` with most keys.

    The distinct keys are anti-joined first, so the rows are joined only to the missing keys. That set is usually
    small enough for Spark to broadcast once it knows the size at runtime.
    """
    row_keys_df, other_keys_df = (
        table.select(*map(column, keys)).distinct() for table in (rows, other)
    )
    missing_keys_df = row_keys_df.join(other_keys_df, list(keys), "anti").withColumn(
        flag_col, F.lit(True)
    )
    return lookup(rows, missing_keys_df, keys, nulls_match=True).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure `table` and add a broadcast hint if it fits the limit. Larger tables fall back to a shuffle join.

    Intended for small aggregates of large tables. The optimizer overestimates their size, and would learn the
    actual size only after shuffling the other side.
    """
    row_bytes = F.octet_length(F.to_json(record(table.columns))) + _ROW_OVERHEAD_BYTES
    size_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size_bytes <= limit_bytes else table


def estimate_size_bytes(stored_df: DataFrame) -> int:
    """Return the size of a stored table's files. For other tables, return the optimizer's estimate, which errs high."""
    return stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_stored_if_small(
    stored_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Apply `broadcast_if_small` to a possibly large stored table, skipping the scan if its files exceed the limit."""
    return (
        stored_df
        if estimate_size_bytes(stored_df) > limit_bytes
        else broadcast_if_small(stored_df, limit_bytes)
    )


def compute_salt(id_col: str) -> Column:
    """Derive one of `NUM_SALTS` salts from an integer id column. The result is deterministic across task retries.

    Consecutive ids share a salt. A typical key, whose rows are contiguous, therefore gets one or two salts, and
    only a hot key gets all of them.
    """
    return F.pmod(
        F.xxhash64(F.shiftright(column(id_col), _SALT_RUN_BITS)), F.lit(NUM_SALTS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a `left` or `inner` join in which the right side may also be skewed.

    The right rows are salted by their id column `salt_by`, and each left row is replicated once per salt
    that actually occurs for its key.
    """
    salted_df = right.withColumn("_salt", compute_salt(salt_by))
    if not nulls_match:
        salted_df = drop_null_rows(salted_df, *keys)
    replicated_df = lookup(
        left,
        salted_df.select(*map(column, keys), "_salt").distinct(),
        keys,
        how,
        nulls_match=True,
    )
    return lookup(
        replicated_df, salted_df, [*keys, "_salt"], how, nulls_match=True
    ).drop("_salt")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Perform a `lookup` salted by the `salt_by` columns, which distributes a hot key even from a single input split.

    Rows of `table` are replicated only for the salts that actually occur for their key. `rows` is read twice.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*map(column, salt_by)), F.lit(NUM_SALTS))
    )
    replicated_df = lookup(
        salted_df.select(*map(column, keys), "_salt").distinct(), table, keys, "inner"
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Total],
    salt_by: str = "row_id",
) -> DataFrame:
    """Add each key's minimum, maximum or sum to all of its rows. Rows with a null in the key get nulls.

    A window partitioned by the key would sort a hot key in one task. Instead, the window runs over one partial
    aggregate per salt, and the result is joined back on key and salt.
    """
    salted_df = rows.withColumn("_salt", compute_salt(salt_by))
    partial_aggs_df = (
        drop_null_rows(salted_df, *keys)
        .groupBy(*map(column, keys), "_salt")
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
    )
    key_window = Window.partitionBy(*map(column, keys))
    final_aggs = {
        name: agg_func(column(name)).over(key_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return lookup(
        salted_df, partial_aggs_df.withColumns(final_aggs), [*keys, "_salt"]
    ).drop("_salt")


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Suffix the non-key columns present in both tables with `_x` on the left and `_y` on the right."""
    left_fields = columns_except(left, *keys)
    right_fields = columns_except(right, *keys)
    left_names, right_names = _suffix_overlapping_names(left_fields, right_fields)
    return (
        left.withColumnsRenamed(dict(zip(left_fields, left_names, strict=True))),
        right.withColumnsRenamed(dict(zip(right_fields, right_names, strict=True))),
    )


def _suffix_overlapping_names(
    left: Sequence[str], right: Sequence[str]
) -> tuple[list[str], list[str]]:
    # Spark resolves column names case-insensitively, so names that differ only in case also collide.
    overlapping = {name.lower() for name in left} & {name.lower() for name in right}
    return (
        [f"{name}_x" if name.lower() in overlapping else name for name in left],
        [f"{name}_y" if name.lower() in overlapping else name for name in right],
    )


def join_first_rows(
    tables: Sequence[DataFrame], keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Return one row per key of the first table, with the fields of that key's first row in every table.

    Null keys match each other, and overlapping names are suffixed as in `suffix_overlapping_columns`. The tables
    are unioned and grouped once, so any number of them costs one shuffle and duplicate keys cause no fan-out.
    """
    key_columns = [column(key) for key in keys]
    packed_dfs = []
    first_row_aggs = []
    output_names = []
    for index, table in enumerate(tables):
        fields = columns_except(table, *keys, order_col)
        row_alias = f"_row{index}"
        order_alias = f"_order{index}"
        packed_dfs.append(
            table.select(
                *key_columns,
                record(fields).alias(row_alias),
                column(order_col).alias(order_alias),
            )
        )
        first_row_aggs.append(F.min_by(row_alias, order_alias).alias(row_alias))
        existing_names, new_names = _suffix_overlapping_names(output_names, fields)
        output_names = existing_names + new_names
    merged_df = (
        union_all(packed_dfs)
        .groupBy(*key_columns)
        .agg(*first_row_aggs)
        .filter(F.col("_row0").isNotNull())
    )
    return merged_df.select(
        *key_columns, *[f"_row{index}.*" for index in range(len(tables))]
    ).toDF(*keys, *output_names)
