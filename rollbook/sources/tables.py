"""Load job inputs from DataFrames, catalog tables or Parquet paths."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.shaping import replace_null_tokens, require_columns
from rollbook.sources.layouts import LOADER_COLUMNS, Layout, StoredTable

# A DataFrame, the name of a catalog table, or the path of a Parquet table.
TableSource = DataFrame | str


def table_path(data_dir: str, table: Layout | StoredTable) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table.table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: Layout | StoredTable
) -> DataFrame:
    """Read a table from `data_dir` without any cleaning."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_extract(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read an extract from `data_dir`, replacing null tokens with nulls."""
    return clean_extract(read_table(spark, data_dir, layout), layout)


def clean_extract(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace null tokens with nulls in all non-loader string columns, including those not in the layout."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in LOADER_COLUMNS
    ]
    return replace_null_tokens(df, string_columns, layout.null_tokens)


def load_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Load `source`. A string that has a slash or ends in `.parquet` is a path; any other is a catalog table name."""
    if not isinstance(source, str):
        return source
    return (
        spark.read.parquet(source)
        if "/" in source or source.endswith(".parquet")
        else spark.table(source)
    )


def open_stored(
    spark: SparkSession, source: TableSource, table: StoredTable
) -> DataFrame:
    """Load a stored table and check that it has the required columns. Extra columns are allowed."""
    return require_columns(load_table(spark, source), table.types, table.table)


def open_extract(spark: SparkSession, source: TableSource, layout: Layout) -> DataFrame:
    """Load and clean an extract. All layout columns are required, and extra columns pass through."""
    df = require_columns(
        load_table(spark, source),
        [*layout.loader_columns, *layout.fields],
        layout.table,
    )
    return clean_extract(df, layout)
