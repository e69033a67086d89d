"""Text shingling and circulant MinHash signatures.

C-MinHash (Li and Li, "C-MinHash: improving minwise hashing with circulant permutation", 2022) needs only two
permutations, regardless of signature length. The first shuffles the shingles. The second ranks them and is shifted
by one position for each signature coordinate, so all ranks of a shingle are contiguous in memory.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    splitmix64_mix,
    hash_ngrams,
)

SKETCH_SCHEMA = "struct<size: bigint, fingerprint: binary, bands: array<bigint>>"

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of `width`-word shingles is at least `percent` percent.
    `miss_rate` bounds the probability that a pair exactly at the threshold shares no LSH band.
    """

    percent: int = 80
    width: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    universe_bits: int = 22
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies `miss_rate`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def links(self, shared, size, other_size):
        """Check if two sets with `shared` common shingles meet the threshold. Accepts arrays or Spark columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under `width` words is a single shingle."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        else:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
    return sets


def shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the result of `compute_shingle_sets` as one array of bigints per text."""
    sets = compute_shingle_sets(texts, width)
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


@lru_cache(maxsize=2)
def _build_permutations(
    universe_bits: int, length: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation, and each position's ranks under the second one, shifted by 1 to `length`."""
    rng = np.random.RandomState(seed)
    initial_permutation, ranks = (
        rng.permutation(1 << universe_bits).astype(np.uint32) for _ in range(2)
    )
    return initial_permutation, sliding_window_view(
        np.concatenate([ranks[1:], ranks[:length]]), length
    )


def compute_signatures(
    sets: list[np.ndarray], resemblance: MinHashConfig
) -> np.ndarray:
    """Return one MinHash signature per set. The fraction of equal coordinates estimates Jaccard similarity."""
    length = resemblance.bands * resemblance.band_rows
    initial_permutation, shifted_ranks = _build_permutations(
        resemblance.universe_bits, length, resemblance.seed
    )
    signatures = np.full((len(sets), length), len(initial_permutation), np.uint32)
    for row, shingles in zip(signatures, sets, strict=True):
        positions = initial_permutation[
            (shingles >> (64 - resemblance.universe_bits)).view(np.int64)
        ]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=row,
            )
    return signatures


def sketch(texts: pa.Array, resemblance: MinHashConfig) -> pa.StructArray:
    """Return the `size`, 128-bit `fingerprint` and LSH band keys (`bands`) of each text's shingle set."""
    sets = compute_shingle_sets(texts, resemblance.width)
    banded = compute_signatures(sets, resemblance).reshape(
        len(sets), resemblance.bands, resemblance.band_rows
    )
    band_keys = splitmix64_mix(np.arange(1, resemblance.bands + 1, dtype=np.uint64))
    for row in range(resemblance.band_rows):
        band_keys = splitmix64_mix(band_keys + banded[:, :, row])
    fields = [
        pa.array([len(shingles) for shingles in sets], pa.int64()),
        pa.array(
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
            pa.binary(),
        ),
        to_list_array(
            band_keys.view(np.int64).ravel(),
            resemblance.bands * np.arange(len(sets) + 1),
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "bands"])


def cluster_by_jaccard(
    sets: list[np.ndarray], resemblance: MinHashConfig
) -> np.ndarray:
    """Label each set with the smallest index in its connected component, using exact Jaccard similarity.

    Expects a small number of non-empty sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    run_offsets = np.append(find_run_starts(shingles[order]), len(order))

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(run_offsets) - 1, _SHINGLE_BATCH_SIZE):
        offsets = run_offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(offsets) - 1), np.float32)
        incidence[
            set_indices[offsets[0] : offsets[-1]],
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)

    adjacency = resemblance.links(overlaps, sizes[:, None], sizes)
    labels = np.arange(len(sets))
    while not np.array_equal(
        labels, propagated := np.where(adjacency, labels, len(sets)).min(axis=1)
    ):
        labels = propagated[propagated]
    return labels
