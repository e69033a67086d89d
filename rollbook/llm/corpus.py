"""Shared helpers for the corpus operators: table access, word tokenization and document keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, estimate_size_bytes
from rollbook.operators.reduce import record

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so documents are keyed by id and text hash. Rows with the same key share all results.
DOCUMENT_KEY = ("doc_id", "text_hash")

_REPARTITION_LIMIT_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, such as `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small stored table that has fewer files than cores, since Spark can't split a Parquet row group."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        estimate_size_bytes(df) <= _REPARTITION_LIMIT_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if should_repartition else df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` column expressions for a table with `doc_id` and `text`."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and the full `text` of each row."""
    return docs.select(*document_key_columns(), text_or_empty().alias("text"))


def join_document_annotations(
    docs: DataFrame, annotations: DataFrame, how: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Join documents to their annotations on the document key and the extra join keys in `also_by`.

    Each document's columns are nested in the `row` struct to avoid name collisions with `annotations`.
    """
    keyed_docs = docs.select(
        record(docs.columns).alias("row"), *document_key_columns(), *also_by
    )
    return lookup(
        keyed_docs, annotations, [*DOCUMENT_KEY, *also_by], how, nulls_match=True
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words, in order."""
    # Splitting on a single literal character avoids the regex engine, which saves far more than the replacements cost.
    for character in WHITESPACE.replace(" ", ""):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
