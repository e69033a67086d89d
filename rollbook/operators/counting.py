"""Exact distinct counts for keys that are nearly unique but may include a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import column

# A shuffle partition with more than this multiple of the average row count may contain a hot key.
_SKEW_THRESHOLD = 1.25


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key, with the minimum of `value_col` as `least` and its distinct non-null count as `count`.

    `count_distinct` shuffles all rows twice so that no single task receives all values of a hot key. Here it is used
    only for rows in skewed partitions. The rest are shuffled and sorted once. `df` is scanned up to three times.
    """
    value = column(value_col)
    key_columns = [column(key) for key in keys]
    is_skewed = _is_in_skewed_partition(df, key_columns)
    aggs = F.min(value).alias("least"), F.count_distinct(value).alias("count")
    skewed_counts_df = df.filter(is_skewed).groupBy(*key_columns).agg(*aggs)

    # The last row per key holds the minimum. Its dense rank, minus one if the key has nulls, is the distinct count.
    desc_window = Window.partitionBy(*key_columns).orderBy(value.desc_nulls_first())
    distinct_count = F.dense_rank().over(desc_window) - F.first(value).over(
        desc_window
    ).isNull().cast("bigint")
    is_last = F.lead(F.lit(False), default=True).over(desc_window)
    ranked_df = df.filter(~is_skewed).select(
        *key_columns, value, distinct_count.alias("count"), is_last.alias("_last")
    )
    return (
        ranked_df.filter("_last")
        .select(*key_columns, value.alias("least"), "count")
        .unionByName(skewed_counts_df)
    )


def _is_in_skewed_partition(df: DataFrame, keys: Sequence[Column]) -> Column:
    """Return whether a shuffle by `keys` would put a row in a skewed partition. Collects one count per partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    max_size = _SKEW_THRESHOLD * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > max_size]
    )
