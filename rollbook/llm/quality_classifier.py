"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Shards of the examples
are trained in parallel, and their states are averaged after each pass (iterative parameter mixing).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    SLICE_BYTES,
    Words,
    to_list_array,
    find_run_starts,
    splitmix64_mix,
    make_text_udf,
    iter_text_slices,
    hash_ngrams,
)
from rollbook.llm.corpus import text_or_empty
from rollbook.operators.shaping import with_expensive_columns
from rollbook.sources.shipping import ship_package
from rollbook.sources.storage import materialize

# Minimum number of updates per shard and pass. Small shards cycle through their examples to reach it.
_UPDATES_PER_PASS = 2_000

_SHARD_SCHEMA = "labels array<double>, bounds array<bigint>, features array<int>, values array<float>"

# State deltas are shuffled and summed as sparse feature blocks. Most features occur only once, in a text that is
# already classified well, so deltas below this fraction of the L1 penalty are dropped before the shuffle.
_MIN_STATE_DELTA = 0.01
_FEATURES_PER_BLOCK = 1 << 15
_DELTA_SCHEMA = "places array<smallint>, z array<float>, n array<float>, block bigint"


@dataclass(frozen=True)
class TrainingConfig:
    """Feature hashing settings and training hyperparameters."""

    feature_bits: int = 20
    longest_gram: int = 2
    learning_rate: float = 1.0
    rate_smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.05
    passes: int = 3
    examples_per_shard: int = 2_000


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `weights` holds one weight per hashed feature, followed by the intercept."""

    training: TrainingConfig
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability of label 1 for each text."""
        vectors = _vectorize(texts, self.training)
        dot_products = np.bincount(
            vectors.texts, self.weights[vectors.features] * vectors.values, len(texts)
        )
        return pa.array(_sigmoid(dot_products + self.weights[-1]))


def train_quality_model(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the output of `sample_labelled_examples`. With no examples, the model scores every text 0.5."""
    spark = examples.sparkSession
    ship_package(spark)
    stored_examples = materialize(examples)
    sharded_examples = stored_examples.withColumn(
        "shard",
        F.pmod(
            "text_hash",
            F.lit(stored_examples.count() // training.examples_per_shard + 1),
        ),
    )
    shards = materialize(
        sharded_examples.groupBy("shard").applyInArrow(
            _make_shard_builder(training), _SHARD_SCHEMA
        )
    )
    num_shards = max(shards.count(), 1)

    state = _init_ftrl_state(training)
    for _ in range(training.passes):
        active_features = np.flatnonzero(state.any(axis=0))
        broadcast_state = spark.sparkContext.broadcast(
            (active_features, state[:, active_features])
        )
        deltas = shards.mapInArrow(
            partial(_train_shards, shared=broadcast_state, training=training),
            _DELTA_SCHEMA,
        )
        _apply_deltas(
            state,
            deltas.groupBy("block")
            .applyInArrow(_sum_block_deltas, _DELTA_SCHEMA)
            .toArrow(),
            1 / num_shards,
        )
        broadcast_state.destroy()
    return QualityModel(
        training, _compute_ftrl_weights(*state, training).astype(np.float32)
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add the quality score of each row's full `text` as column `name`, replacing any existing column of that name.

    Requires no shuffle and reads no other column. A null text or one without words is scored by the intercept alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return with_expensive_columns(docs.drop(name), {name: score_udf(text_or_empty())})


class _SparseVectors(NamedTuple):
    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _vectorize(texts: pa.Array, training: TrainingConfig) -> _SparseVectors:
    """Hash word and word-shape n-grams. Values are square roots of relative frequencies, giving unit L2 norm."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    key_arrays = []
    for tokens in (hashes, _compute_word_shapes(words, hashes)):
        for width in range(1, training.longest_gram + 1):
            features = (
                hash_ngrams(tokens, width) >> (64 - training.feature_bits)
            ).view(np.int64)
            ngram_text_indices = text_indices[: len(features)]
            key_arrays.append(
                ((ngram_text_indices << training.feature_bits) | features)[
                    ngram_text_indices == text_indices[width - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(key_arrays))
    run_starts = find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    text_indices = keys >> training.feature_bits
    features = keys & ((1 << training.feature_bits) - 1)
    return _SparseVectors(
        text_indices,
        features,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]),
    )


def _classify_character(character: str) -> str:
    """Map lowercase and non-ASCII characters to "a", uppercase to "A", digits to "0", and the rest to themselves."""
    if character.islower() or not character.isascii():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_BYTE_CLASSES = np.array(
    [ord(_classify_character(chr(byte))) for byte in range(256)], np.uint64
)


def _compute_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte class and whether it repeats the previous word. Generalises to unseen words."""
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = 0
    first_class = _BYTE_CLASSES[words.content[words.starts]]
    last_class = _BYTE_CLASSES[words.content[words.ends - 1]]
    return splitmix64_mix((first_class << 16) | (last_class << 8) | is_repeat[:-1])


def _make_shard_builder(training: TrainingConfig) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs a shard's examples into one row holding a CSR matrix, to avoid regrouping each pass."""

    def build_shard(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by("text_hash")
        texts = sorted_examples["text"].combine_chunks()
        chunks = [
            (text_slice.start, _vectorize(texts[text_slice], training))
            for text_slice in iter_text_slices(texts, SLICE_BYTES)
        ]
        text_indices = np.concatenate(
            [start + vectors.texts for start, vectors in chunks]
        )
        return _to_single_row_table(
            labels=sorted_examples["label"].to_numpy(),
            bounds=np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            features=np.concatenate(
                [vectors.features for _, vectors in chunks], dtype=np.int32
            ),
            values=np.concatenate(
                [vectors.values for _, vectors in chunks], dtype=np.float32
            ),
        )

    return build_shard


def _to_single_row_table(**arrays: np.ndarray) -> pa.Table:
    return pa.table(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )


def _init_ftrl_state(training: TrainingConfig) -> np.ndarray:
    """Return zeroed `z` and `n` rows for `_ftrl_update`, with one column per feature and one for the intercept."""
    return np.zeros((2, (1 << training.feature_bits) + 1))


def _train_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run one training pass over each shard, starting from the broadcast state, and yield the state deltas."""
    active_features, initial_values = shared.value
    for batch in batches:
        for shard in zip(*batch.columns, strict=True):
            labels, bounds, features, values = (
                field.values.to_numpy() for field in shard
            )
            state = _init_ftrl_state(training)
            state[:, active_features] = initial_values
            for step in range(max(len(labels), _UPDATES_PER_PASS)):
                row_slice = slice(
                    bounds[row_index := step % len(labels)], bounds[row_index + 1]
                )
                _ftrl_update(
                    *state,
                    np.append(features[row_slice], -1),
                    np.append(values[row_slice], 1),
                    labels[row_index],
                    training,
                )
            state[:, active_features] -= initial_values
            state[
                :,
                np.maximum(np.abs(state[0]), np.sqrt(state[1]))
                < _MIN_STATE_DELTA * training.l1,
            ] = 0
            for block, start in enumerate(
                range(0, state.shape[1], _FEATURES_PER_BLOCK)
            ):
                yield from _encode_block_deltas(
                    block, state[:, start : start + _FEATURES_PER_BLOCK]
                ).to_batches()


def _encode_block_deltas(block: int, changes: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(changes.any(axis=0))
    z, n = changes[:, indices].astype(np.float32)
    return _to_single_row_table(
        places=indices.astype(np.int16), z=z, n=n
    ).append_column("block", pa.array([block]))


def _apply_deltas(
    state: np.ndarray, changes: pa.Table, scale: float = 1, first_block: int = 0
) -> None:
    for indices, z, n, block in zip(*changes.columns, strict=True):
        block_state = state[:, (block.as_py() - first_block) * _FEATURES_PER_BLOCK :]
        block_state[:, indices.values.to_numpy()] += scale * np.stack(
            [z.values, n.values]
        )


def _sum_block_deltas(changes: pa.Table) -> pa.Table:
    block = changes["block"][0].as_py()
    total = np.zeros((2, _FEATURES_PER_BLOCK))
    _apply_deltas(total, changes, first_block=block)
    return _encode_block_deltas(block, total)


def _ftrl_update(
    z: np.ndarray,
    n: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: float,
    training: TrainingConfig,
) -> None:
    """Update the state in place for one example. `z` sums gradients minus the proximal term; `n` sums squared gradients."""
    prev_z, prev_n = z[features], n[features]
    weights = _compute_ftrl_weights(prev_z, prev_n, training)
    gradient = (_sigmoid(weights @ values) - label) * values
    n[features] = new_n = prev_n + gradient**2
    z[features] = (
        prev_z
        + gradient
        - weights * (np.sqrt(new_n) - np.sqrt(prev_n)) / training.learning_rate
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights. A weight is exactly 0 when `|z|` does not exceed the L1 penalty."""
    soft_thresholded_z = z - np.clip(z, -training.l1, training.l1)
    return -soft_thresholded_z / (
        (training.rate_smoothing + np.sqrt(n)) / training.learning_rate + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
