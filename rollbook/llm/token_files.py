"""Read and write a corpus as compressed token ids, sorted by document id.

A token directory contains two Parquet tables, so that Spark can commit, split and prune the files on any storage:

    segments  one row per segment: a few million token ids from whole documents in the `rans` binary format, plus
              the document ids and lengths, the partition (`part`) and the token offset within it (`start_in_part`)
    parts     one row per partition, with the number of tokens in all preceding partitions

Segments can be decoded independently, as can the blocks within a segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import rans
from rollbook.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from rollbook.llm.corpus import select_keyed_texts
from rollbook.llm.tokenizing import TokenizedDocuments, TokenizerConfig, map_tokenized
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.ordered import nulls_last, add_running_aggregates
from rollbook.sources.shipping import ship_package
from rollbook.sources.storage import literal_path, staged

SEGMENT_TOKENS = 1 << 22

_SEGMENT_SCHEMA = "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, content binary"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are megabytes in size and already compressed. Small row groups keep writer and reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    path: str,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each row's full `text` and atomically write the token ids to a new directory.

    Documents are sorted by ascending `doc_id` (nulls last), with ties broken by text hash. Duplicate rows are
    preserved. A null or empty text produces only the EOS token. Other columns are ignored. The texts are shuffled
    once and tokenized once.
    """
    # The last sort key lets the range partitioner split even a large group of identical rows.
    texts = select_keyed_texts(docs).withColumn("origin", F.spark_partition_id())
    sorted_texts = texts.orderBy(nulls_last(F.col("doc_id")), "text_hash", "origin")
    segments = map_tokenized(
        sorted_texts, vocabulary, segment_tokens, _encode_partition, _SEGMENT_SCHEMA
    ).select(
        F.spark_partition_id().alias("part"),
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
        "*",
    )
    with staged(docs.sparkSession, path) as staging_dir:
        segments.write.options(**_PARQUET_OPTIONS).parquet(f"{staging_dir}/segments")
        part_sizes = (
            _read_token_table(docs.sparkSession, staging_dir, "segments")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        end_offsets = add_running_aggregates(
            part_sizes, [], {"end": (F.sum, F.col("size"))}, F.col("part")
        )
        end_offsets.select(
            "part", (F.col("end") - F.col("size")).alias("part_start")
        ).write.parquet(f"{staging_dir}/parts")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_id_range` is given, only documents in that inclusive
    range are returned, and only their blocks are decoded. A checksum mismatch fails the job.
    """
    ship_package(spark)
    segments = _read_token_table(spark, path, "segments")
    if doc_id_range:
        segments = segments.filter(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )
    with_offsets = lookup(
        segments,
        broadcast_if_small(_read_token_table(spark, path, "parts")),
        ["part"],
        "inner",
    )
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    decode = partial(_decode_segments, wanted=doc_id_range)
    return with_offsets.select(start, "doc_ids", "lengths", "content").mapInArrow(
        decode, _DOCUMENT_SCHEMA
    )


def _read_token_table(spark: SparkSession, token_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{token_dir}/{table}"))


def _encode_partition(pools: Iterator[TokenizedDocuments]) -> Iterator[pa.RecordBatch]:
    start = 0
    for pool in pools:
        list_offsets = np.array([0, len(pool.doc_ids)])
        yield pa.record_batch(
            {
                "start_in_part": [start],
                "n_tokens": [len(pool.ids)],
                "doc_ids": to_list_array(pool.doc_ids, list_offsets),
                "lengths": to_list_array(np.diff(pool.bounds), list_offsets),
                "content": [rans.encode(pool.ids)],
            }
        )
        start += len(pool.ids)


def _decode_segments(
    batches: Iterator[pa.RecordBatch], wanted: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, content in zip(*batch.columns, strict=True):
            doc_start, doc_stop = 0, len(doc_ids)
            if wanted:
                non_null_ids = pc.drop_null(doc_ids.values).to_numpy()
                doc_start = np.searchsorted(non_null_ids, wanted[0])
                doc_stop = np.searchsorted(non_null_ids, wanted[1], "right")
            if doc_start < doc_stop:
                offsets = lengths_to_offsets(lengths.values.to_numpy())[
                    doc_start : doc_stop + 1
                ]
                ids = rans.Segment(content.as_py()).decode(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[doc_start:doc_stop],
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )
