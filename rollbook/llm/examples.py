"""Sampling of labelled training examples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import select_keyed_texts
from rollbook.operators.joins import broadcast_if_small
from rollbook.sources.storage import materialize

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the distinct texts of up to `max_examples` labelled ids, as `text_hash`, `text` and a `label` in [0, 1].

    Ids are sampled by hash, so the result is deterministic. Rows of `labels` with a null id, or whose `label_col` is
    not 0 or 1, are ignored. Conflicting labels for an id or a text are averaged, so duplicates count once.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(label_col).cast("double").alias("label"),
    )
    valid_labels = typed_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    labels_per_id = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = materialize(
        labels_per_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_texts = select_keyed_texts(docs).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    return labelled_texts.groupBy("text_hash", "text").agg(
        F.avg("label").alias("label")
    )
