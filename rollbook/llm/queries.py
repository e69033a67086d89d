"""Production configurations of the corpus operators, each applied to a full table in a data directory."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.llm.corpus import DOCUMENT_KEY, read_corpus_table, repartition_if_small
from rollbook.llm.examples import sample_labelled_examples
from rollbook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from rollbook.llm.minhash import MinHashConfig
from rollbook.llm.mixing import MixConfig, round_robin_weights, plan_mix
from rollbook.llm.near_duplicates import find_near_duplicate_groups
from rollbook.llm.packing import slice_piece_ids, pack_documents
from rollbook.llm.quality_classifier import train_quality_model, with_quality_score
from rollbook.llm.quality_rules import assess_quality, build_language_profiles
from rollbook.llm.threshold_search import quantize, find_top_k_inner_products
from rollbook.llm.token_files import read_token_files, write_token_files
from rollbook.llm.tokenizing import TokenizerConfig
from rollbook.llm.toxicity import train_toxicity_model, with_toxicity_score
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
    extract_url_part,
    tokenize_url,
)
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.shaping import with_expensive_columns
from rollbook.sources.storage import new_temp_path

EOS_TOKEN_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
FILE_VOCABULARY = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixConfig(volume=1.5, max_epochs=2)

SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate adult, advertising, gambling, drug or spam sites.
BLOCKED_TOPICS = (
    "adult",
    "porn",
    "xxx",
    "ads",
    "bets",
    "casino",
    "poker",
    "pills",
    "viagra",
    "spam",
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the ids from training."""
    return _train_and_score(
        spark,
        data_dir,
        "quality",
        _is_in_fold(1, of=3),
        train_quality_model,
        with_quality_score,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic clause, holding out one fifth of the ids from training."""
    return _train_and_score(
        spark,
        data_dir,
        "toxic",
        _is_in_fold(0, of=5),
        train_toxicity_model,
        with_toxicity_score,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component, linking texts at least 85% similar."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(percent=85)
    )
    first_id = F.col("first.doc_id")
    return groups.select(
        "doc_id",
        "n_shingles",
        first_id.alias("component_id"),
        first_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by inner product, quantizing components to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = with_expensive_columns(
        embeddings, {"vector": quantize(F.col("embedding"), 256)}
    )
    return find_top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, and the first shard it appears in."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        TRAINING_MIX,
    )
    join_keys = [*DOCUMENT_KEY, "source"]
    draw_stats = plan.draws.groupBy(*join_keys).agg(
        F.count("*").alias("times"), F.min_by("shard", "epoch").alias("first_shard")
    )
    documents = lookup(plan.documents, draw_stats, join_keys, nulls_match=True)
    with_targets = lookup(
        documents, broadcast_if_small(plan.sources), ["source"], nulls_match=True
    )
    exploded = with_targets.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.col("rows")))
    )
    sampled_words = (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "first_shard",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    return list_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def list_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` and return one row per piece, with a checksum of its token ids in the packed sequence."""

    def with_checksum(piece: Column) -> Column:
        return piece.withField(
            "ids_crc32", F.crc32(slice_piece_ids(F.col("ids"), piece))
        )

    sequences = pack_documents(
        docs, _load_tokenizer_config(PACKING_VOCABULARY, tokenizer_dir)
    )
    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return a checksum for each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_temp_path(spark, "token-files")
    write_token_files(
        docs, _load_tokenizer_config(FILE_VOCABULARY, tokenizer_dir), path
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", digest
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag those that pass the length, diversity and language checks."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return (
        assess_quality(docs, build_language_profiles(docs))
        .select("row.doc_id", "*")
        .drop("row")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to token rules mined from labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_block_rules(
        label_urls(pages, read_corpus_table(spark, data_dir, "labels"))
    )
    return classify_urls(pages, SITE_RULES, mined_rules).select(
        "row.page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `url` with a `blocked` label, which is null if unknown.

    No table labels URLs directly. A URL is blocked if its hostname contains a blocked topic. Otherwise it inherits
    the label of the document whose id ends its path, and is blocked if that document is low quality or toxic.
    """
    url = F.col("url")
    has_blocked_topic = F.arrays_overlap(
        tokenize_url(url), F.lit([f"host:{topic}" for topic in BLOCKED_TOPICS])
    )
    doc_id = F.regexp_extract(
        extract_url_part(url, "path"), r"/([0-9]+)(/|\.html)?\z", 1
    ).try_cast("bigint")
    urls = with_expensive_columns(
        pages.select(url.cast("string")),
        {"unwanted": has_blocked_topic, "doc_id": doc_id},
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    return lookup(urls, doc_labels, ["doc_id"]).select(
        "url", (F.col("unwanted") | F.col("bad")).alias("blocked")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % of == fold)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    is_held_out: Column,
    train_fn: Callable,
    score_fn: Callable,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_fn(
        sample_labelled_examples(
            docs,
            read_corpus_table(spark, data_dir, "labels").filter(~is_held_out),
            label_col,
        )
    )
    scored = score_fn(repartition_if_small(docs).select("doc_id", "text"), model)
    explanation_cols = scored.drop("doc_id", "text", "score").columns
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *explanation_cols
    )


def _load_tokenizer_config(
    file_name: str, tokenizer_dir: str | None
) -> TokenizerConfig:
    return TokenizerConfig(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name),
        EOS_TOKEN_ID,
    )
