"""Pack documents into training sequences with little padding, using Karmarkar-Karp differencing.

Each task packs its own partition in pools of about a thousand sequences. That is enough for differencing to
balance the sequence lengths, and it requires no shuffle, regardless of duplicate keys or texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from rollbook.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from rollbook.llm.differencing import Piece, fit
from rollbook.llm.tokenizing import TokenizedDocuments, TokenizerConfig, map_tokenized

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"length bigint, ids binary, pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to `capacity` tokens, padded with `pad_id` unless their length is a power of two.

    Documents are split only at multiples of the capacity, provided the pool's sequence count exceeds the
    theoretical minimum by at most the fraction `max_waste`. Otherwise, overflow is split off and moved.
    """

    capacity: int = 4096
    pad_id: int = 0
    max_waste: float = 0.03
    pool_sequences: int = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per packed sequence, with a unique `sequence_id`, its unpadded `length`, `ids` and `pieces`.

    `ids` holds little-endian uint32 token ids, including padding. Each piece is a span of `length` tokens at `offset`
    in the sequence, taken from position `start` of document `doc_id`, which has `doc_tokens` tokens. Pieces are contiguous.

    Every row is packed, including duplicates and rows with null ids, and each token belongs to exactly one piece.
    A null or empty text yields only the end-of-document token. Other columns are ignored. The output is deterministic
    for a given partitioning, regardless of row order, so task retries produce the same result.
    """
    shuffled_docs = select_keyed_texts(docs).sortWithinPartitions(
        F.xxhash64(*DOCUMENT_KEY), *DOCUMENT_KEY
    )
    pool_tokens = packing.capacity * packing.pool_sequences
    sequences = map_tokenized(
        shuffled_docs,
        tokenizer_config,
        pool_tokens,
        partial(_pack_pools, packing=packing),
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def slice_piece_ids(ids: Column, piece: Column) -> Column:
    """Return the slice of a sequence's binary `ids` that belongs to `piece`."""
    return F.substring(
        ids, (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int")
    )


def _pack_pools(
    pools: Iterator[TokenizedDocuments], packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    for pool in pools:
        max_sequences = math.ceil(
            len(pool.ids) / packing.capacity * (1 + packing.max_waste)
        )
        yield _build_sequence_batch(
            pool,
            fit(np.diff(pool.bounds).tolist(), packing.capacity, max_sequences),
            packing,
        )


def _build_sequence_batch(
    pool: TokenizedDocuments, sequences: list[list[Piece]], packing: PackingConfig
) -> pa.RecordBatch:
    """Concatenate each sequence's pieces and return a record batch with one row per sequence."""
    piece_counts = [len(sequence) for sequence in sequences]
    doc_indices, starts, lengths = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T
    piece_bounds = lengths_to_offsets(piece_counts)
    cumulative_lengths = lengths_to_offsets(lengths)
    offsets = cumulative_lengths[:-1] - np.repeat(
        cumulative_lengths[piece_bounds[:-1]], piece_counts
    )
    sequence_lengths = np.diff(cumulative_lengths[piece_bounds])
    id_bounds = lengths_to_offsets(
        np.where(
            sequence_lengths & (sequence_lengths - 1),
            packing.capacity,
            sequence_lengths,
        )
    )

    ids = np.full(id_bounds[-1], packing.pad_id, np.uint32)
    copy_ranges = np.stack(
        [
            np.repeat(id_bounds[:-1], piece_counts) + offsets,
            pool.bounds[doc_indices] + starts,
            lengths,
        ],
        axis=1,
    )
    for target, source, length in copy_ranges.tolist():
        ids[target : target + length] = pool.ids[source : source + length]

    fields = [
        pool.doc_ids.take(doc_indices),
        starts,
        lengths,
        np.diff(pool.bounds)[doc_indices],
        offsets,
    ]
    pieces = to_list_array(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_bounds
    )
    return pa.record_batch(
        {
            "length": sequence_lengths,
            "ids": to_binary_array(ids, id_bounds),
            "pieces": pieces,
        }
    )
