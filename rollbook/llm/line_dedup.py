"""Line-level deduplication across documents, using only DataFrame functions.

Only line hashes are sorted. They are range-partitioned with a secondary sort by document and position, so the lines
to keep come first for each hash. The result is one run-length encoded bitmap per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    ascii_lower,
    join_document_annotations,
    select_keyed_texts,
    let,
)
from rollbook.operators.shaping import with_expensive_columns

# Each line key is represented by two 64-bit hashes, because a single hash would collide on a large corpus.
_HASH_COLUMNS = ("hash", "second_hash")


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication. A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased.

    If a key has at least `min_length` code points and occurs in at least `min_documents` documents, its lines are
    dropped from every document except the one with the largest id.
    """

    min_length: int = 20
    min_documents: int = 3


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the document key and a bitmap of lines to keep (`flips`) for each document with lines to drop.

    The bitmap is run-length encoded: it starts at "keep", and `flips` lists the zero-based line indices at which it
    toggles. For example, [2, 5] drops the third to fifth lines. Documents absent from the result keep every line.

    Rows with the same id and text count as one document. Different texts with the same id are separate documents,
    ordered by text hash. A null id is treated as the smallest.
    """
    keep_order = [F.col(name).desc_nulls_last() for name in DOCUMENT_KEY]
    min_documents = config.min_documents

    # Avoid skew from very common lines. Within each input split, only a line's first few documents can affect other
    # splits. The rest always drop the line, so they are salted with the split id (`lane`) and sorted separately.
    split_window = Window.partitionBy(*_HASH_COLUMNS, "split").orderBy(*keep_order)
    lines = _hash_lines(docs, config).repartition(*_HASH_COLUMNS, "split").distinct()
    salted = lines.withColumn(
        "lane",
        F.when(F.dense_rank().over(split_window) > min_documents, F.col("split")),
    )

    hash_window = Window.partitionBy(*_HASH_COLUMNS, "lane")
    ranked = (
        salted.repartitionByRange(*_HASH_COLUMNS, "lane")
        .sortWithinPartitions(*_HASH_COLUMNS, "lane", *keep_order, "position")
        .withColumn("rank", F.dense_rank().over(hash_window.orderBy(*keep_order)))
        .withColumn("documents", F.max("rank").over(hash_window))
    )
    dropped = ranked.filter(
        F.col("lane").isNotNull()
        | ((F.col("rank") > 1) & (F.col("documents") >= min_documents))
    )

    drop_positions = F.col("gone")
    next_positions = F.transform(drop_positions, lambda position: position + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except(drop_positions, next_positions),
            F.array_except(next_positions, drop_positions),
        )
    )
    per_document = dropped.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("position").alias("gone")
    )
    return per_document.select(*DOCUMENT_KEY, flips.alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the keep bitmaps, returning each document as a `row` struct with `n_lines`, `n_dropped` and `kept_text`.

    A null or empty text counts as one empty line. If every line is dropped, `kept_text` is empty.
    """
    flips = F.coalesce("flips", F.array().cast("array<int>"))
    with_lines = with_expensive_columns(
        join_document_annotations(docs, bitmaps, "left"),
        {"lines": F.split(F.coalesce("row.text", F.lit("")), "\n")},
    )
    with_kept_lines = with_expensive_columns(
        with_lines, {"kept": _filter_lines_by_bitmap(F.col("lines"), flips)}
    )
    return with_kept_lines.select(
        "row",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines, preserving all rows and columns. Updates `n_chars`, if present, for changed texts."""
    deduplicated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        deduplicated_row = deduplicated_row.withField("n_chars", F.length("kept_text"))
    row = F.when(F.col("n_dropped") > 0, deduplicated_row).otherwise(F.col("row"))
    return (
        apply_bitmaps(docs, build_keep_bitmaps(docs, config))
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the hashes, input `split`, document key and `position` of each line that meets the minimum length."""
    texts = select_keyed_texts(docs).withColumn("split", F.spark_partition_id())
    lines = texts.select(
        *DOCUMENT_KEY,
        "split",
        F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    keyed_lines = lines.filter(F.length(stripped) >= config.min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return keyed_lines.select(*hashes, "split", *DOCUMENT_KEY, "position")


def _filter_lines_by_bitmap(lines: Column, flips: Column) -> Column:
    def slice_kept_runs(offsets: Column) -> Column:
        kept_run_indices = F.sequence(F.lit(0), F.size(flips), F.lit(2))
        return F.transform(
            kept_run_indices,
            lambda i: F.slice(lines, offsets[i] + 1, offsets[i + 1] - offsets[i]),
        )

    return F.flatten(
        let(F.concat(F.array(F.lit(0)), flips, F.array(F.size(lines))), slice_kept_runs)
    )
