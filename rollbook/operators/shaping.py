"""Helpers for validating and reshaping DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import MissingColumnsError
from rollbook.functions.logic import all_of
from rollbook.functions.text import column, nullify_tokens


def require_columns(
    df: DataFrame, col_names: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` if any of the named columns is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in col_names if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(f"{source} lacks the columns {missing_cols}")
    return df


def drop_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Drop columns that must exist. A plain `drop` would silently ignore a column that a district has renamed."""
    return require_columns(df, col_names).drop(*col_names)


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename columns in a single step, so that two columns can swap names."""
    return df.toDF(*[(mapping or {}).get(name, name) for name in df.columns])


def replace_null_tokens(
    df: DataFrame, fields: Iterable[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace placeholder strings for missing values with nulls."""
    return df.withColumns({name: nullify_tokens(name, tokens) for name in fields})


def with_expensive_columns(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however many downstream filters reference them.

    With a plain `withColumns`, predicate pushdown would inline the whole expression into each of those filters.
    The optimizer can't push them through a generator.
    """
    values_struct = F.struct(*[value.alias(name) for name, value in values.items()])
    return df.select("*", F.inline(F.array(values_struct)))


def drop_null_rows(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns."""
    return df.filter(all_of(column(name).isNotNull() for name in col_names))


def split_on_null(df: DataFrame, col_name: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows where the column is not null and the rows where it is null."""
    return drop_null_rows(df, col_name), df.filter(column(col_name).isNull())


def conform_to_layout(
    df: DataFrame, layout: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Select `values` in `layout` order. Missing columns become null strings, and extra values are appended."""
    col_names = [*layout, *(name for name in values if name not in layout)]
    null_string = F.lit(None).cast("string")
    return df.select(*[values.get(name, null_string).alias(name) for name in col_names])


def unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot `fields` into `field_name` and `value`, keeping the other columns as identifiers."""
    id_cols = [column(name) for name in columns_except(df, *fields)]
    return df.unpivot(id_cols, [column(name) for name in fields], "field_name", "value")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables as in `union_all`, with each table's name in a leading column `source_col`."""
    return union_all(
        table.select(F.lit(name).alias(source_col), "*")
        for name, table in tables.items()
    )
