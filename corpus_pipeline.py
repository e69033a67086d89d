"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage, which is materialized as
Parquet in the shared directory. Every stage except the last preserves the schema of `docs`. All columns are nullable,
duplicate rows are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_corpus_table, repartition_if_small
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.mixing import round_robin_weights, mix_documents
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.quality_rules import (
    drop_low_quality_documents,
    build_language_profiles,
)
from rollbook.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, list_packed_pieces
from rollbook.sources.storage import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, short, repetitive, or outliers for their language."""
    repartitioned_df = repartition_if_small(docs)
    return drop_low_quality_documents(
        repartitioned_df, build_language_profiles(repartitioned_df)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents. All rows are retained, even if their text becomes empty."""
    return drop_duplicate_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity). Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the source weights. Drop texts with no words."""
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences and return the packed segments."""
    return list_packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
