"""Arrow and NumPy helpers for vectorized text processing in Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.shipping import ship_package

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size. A text is never split.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of non-null texts. `func` must return one result per text."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )
        release_arrow_memory()
        return results

    return F.arrow_udf(apply_in_slices, result_type)


def release_arrow_memory() -> None:
    """Release unused memory from Arrow's pool, which the worker would otherwise hold through all later stages."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each at most `slice_bytes` in size excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the offsets that delimit each text."""
    _, offset_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of `token_ids` as a binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(token_ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers, with its published constants."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per n-gram of `width` consecutive hashes, indexed by its start position."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, width):
        combined = combined * _ODD_MULTIPLIER + hashes[offset : offset + num_ngrams]
    return splitmix64_mix(combined)


class Words(NamedTuple):
    """The words of a batch of texts, as byte spans of `content`. Text i has words `bounds[i]` up to `bounds[i + 1]`."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        content, text_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = (content != ord(" ")) & (
            (content < ord("\t")) | (content > ord("\r"))
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(content, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, read in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_offsets = lengths_to_offsets(chunk_counts)
        word_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        byte_offsets = self.starts[word_indices] + 8 * (
            np.arange(len(word_indices)) - chunk_offsets[word_indices]
        )
        bytes_left = (self.ends[word_indices] - byte_offsets).view(np.uint64)

        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.content), "<u8", padded, strides=(1,))[
            byte_offsets
        ]
        word_bytes = chunks << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(
            splitmix64_mix(word_bytes ^ (bytes_left * _ODD_MULTIPLIER)),
            chunk_offsets[:-1],
        )
