"""UPDATE and DELETE as DataFrame transformations. They return a new table version and never modify stored data."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.text import column
from rollbook.operators.joins import salted_lookup
from rollbook.operators.shaping import require_columns


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Assign literals or expressions to the rows that match `condition`, preserving column types.

    The condition and all expressions are evaluated against the original row, even if they use an updated column.
    """
    schema = require_columns(df, assignments).schema
    return df.withColumns(
        {
            name: F.when(condition, F.lit(value).cast(schema[name].dataType)).otherwise(
                column(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_matching(
    df: DataFrame,
    condition: Column,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Remove the rows that match `condition` and whose key appears in `other_df`.

    Only rows that match the condition are joined, so the bulk of the table is never shuffled. The join is salted
    by the `salt_by` columns, or by all columns if none are given.
    """
    delete_keys_df = other_df.select(*map(column, keys)).distinct()
    unmatched_df = salted_lookup(
        df.filter(condition), delete_keys_df, keys, "anti", salt_by or df.columns
    )
    return df.filter(~is_true(condition)).unionByName(unmatched_df)
