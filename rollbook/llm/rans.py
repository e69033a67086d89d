"""A static range asymmetric numeral system (rANS) codec for token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). A segment's ids are
split into blocks that share one frequency table and are otherwise independent. Within a block, ids are assigned
round-robin to eight coder states (lanes), whose 32-bit words are interleaved in one stream. Encoding and decoding
are vectorized across blocks.

Segment layout (little-endian):

    header       magic, precision in bits (u32), ids per block (u32), id count (u64), table size in bytes (u32)
    table        zlib-compressed u32 frequencies, indexed by id; they sum to 2 ** precision
    checkpoints  per block: offset of its first word (u64), its states (8 u64), CRC-32 of its ids as u32 (u32)
    checksum     CRC-32 of all the above (u32)
    words        the concatenated block streams (u32)
"""

import struct
import zlib

import numpy as np

from rollbook.errors import InvalidInputError

MAGIC = b"rANS0001"
NUM_LANES = 8
IDS_PER_BLOCK = 8192

_HEADER = struct.Struct("<8sIIQI")
_CHECKSUM = struct.Struct("<I")
_CHECKPOINT_DTYPE = np.dtype(
    [("first_word", "<u8"), ("states", "<u8", NUM_LANES), ("crc", "<u4")]
)

# Renormalization keeps each state in [2**31, 2**63) by writing or reading one word when it would leave that range.
_LOW_BITS, _WORD_BITS = 31, 32


def encode(ids: np.ndarray, block_ids: int = IDS_PER_BLOCK) -> bytes:
    """Encode a non-empty array of ids as one segment. The block size `block_ids` must be a multiple of `NUM_LANES`."""
    ids = np.ascontiguousarray(ids, "<u4")
    block_ids = min(block_ids, -(-len(ids) // NUM_LANES) * NUM_LANES)
    precision, frequencies = _build_frequency_table(np.bincount(ids))

    # Pad the last block with an unused id of probability 1, which leaves the state unchanged.
    padded = np.append(ids, np.full(-len(ids) % block_ids, len(frequencies), np.uint32))
    symbols = (
        padded.reshape(-1, block_ids // NUM_LANES, NUM_LANES).transpose(1, 0, 2).copy()
    )
    freqs = np.append(frequencies, 1 << precision).astype(np.uint64)
    cum_freqs = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)

    states = np.full(symbols.shape[1:], 1 << _LOW_BITS, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    emit_mask = np.empty(symbols.shape, bool)
    for step in reversed(range(len(symbols))):
        step_freqs = freqs.take(symbols[step])
        words[step], emit_mask[step] = states, states >= step_freqs << (
            _LOW_BITS + _WORD_BITS - precision
        )
        quotients, remainders = np.divmod(
            states >> (emit_mask[step] * np.uint64(_WORD_BITS)), step_freqs
        )
        states = (quotients << precision) + remainders + cum_freqs.take(symbols[step])

    checkpoints = np.zeros(len(states), _CHECKPOINT_DTYPE)
    checkpoints["first_word"][1:] = np.cumsum(emit_mask.sum(axis=0).sum(axis=1))[:-1]
    checkpoints["states"] = states
    checkpoints["crc"] = _compute_block_checksums(ids, block_ids)
    table = zlib.compress(frequencies.astype("<u4").tobytes())
    metadata = (
        _HEADER.pack(MAGIC, precision, block_ids, len(ids), len(table))
        + table
        + checkpoints.tobytes()
    )
    return (
        metadata
        + _CHECKSUM.pack(zlib.crc32(metadata))
        + words.transpose(1, 0, 2)[emit_mask.transpose(1, 0, 2)].tobytes()
    )


def _build_frequency_table(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Normalize counts to sum to a power of two, giving each observed id a frequency of at least 1."""
    num_distinct = int(np.count_nonzero(counts))
    precision = max(num_distinct.bit_length() + 5, 12)
    frequencies = counts * ((1 << precision) - num_distinct) // counts.sum() + (
        counts > 0
    )
    frequencies[counts.argmax()] += (1 << precision) - frequencies.sum()
    return precision, frequencies


def _compute_block_checksums(ids: np.ndarray, block_ids: int) -> list[int]:
    return [
        zlib.crc32(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]


class Segment:
    """An encoded segment of `length` ids. Reading any corrupt part raises `InvalidInputError`."""

    def __init__(self, content: bytes):
        try:
            magic, self._precision, self._block_ids, self.length, table_bytes = (
                _HEADER.unpack_from(content)
            )
            num_blocks = -(-self.length // self._block_ids)
            table_end = _HEADER.size + table_bytes
            metadata_end = table_end + num_blocks * _CHECKPOINT_DTYPE.itemsize
            is_valid = magic == MAGIC and _CHECKSUM.unpack_from(
                content, metadata_end
            ) == (zlib.crc32(content[:metadata_end]),)
        except (struct.error, ArithmeticError):
            is_valid = False
        if not is_valid:
            raise InvalidInputError("a token segment has a damaged header")
        self._frequencies = np.frombuffer(
            zlib.decompress(content[_HEADER.size : table_end]), "<u4"
        )
        self._checkpoints = np.frombuffer(
            content, _CHECKPOINT_DTYPE, num_blocks, table_end
        )
        words_start = metadata_end + _CHECKSUM.size
        # Append one padding word so that decoding can safely continue past the last id.
        self._words = np.append(
            np.frombuffer(
                content, "<u4", (len(content) - words_start) // 4, words_start
            ),
            0,
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in [`start`, `stop`), decoding and verifying only the blocks that contain them."""
        start, stop, _ = slice(start, stop).indices(self.length)
        first_block = start // self._block_ids
        checkpoints = self._checkpoints[first_block : -(-stop // self._block_ids)]
        offset = first_block * self._block_ids
        ids = self._decode_blocks(checkpoints)[: self.length - offset]
        if (
            _compute_block_checksums(ids, self._block_ids)
            != checkpoints["crc"].tolist()
        ):
            raise InvalidInputError(
                "a token segment has a block that fails its checksum"
            )
        return ids[start - offset : stop - offset]

    def _decode_blocks(self, checkpoints: np.ndarray) -> np.ndarray:
        freqs = self._frequencies.astype(np.int64)
        cum_freqs = np.cumsum(freqs) - freqs
        slot_to_symbol = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs)

        states = checkpoints["states"].astype(np.int64).ravel()
        cursors = checkpoints["first_word"].astype(np.int64)
        symbols = np.empty((self._block_ids // NUM_LANES, len(states)), "<u4")
        for step_symbols in symbols:
            slots = states & ((1 << self._precision) - 1)
            step_symbols[:] = slot_to_symbol.take(slots)
            states = (
                freqs.take(step_symbols) * (states >> self._precision)
                + slots
                - cum_freqs.take(step_symbols)
            )
            # Renormalize: states below the lower bound read their block's next words, in lane order.
            renorm_lanes = np.flatnonzero(states < 1 << _LOW_BITS)
            words_read = np.bincount(
                block_indices := renorm_lanes // NUM_LANES, minlength=len(cursors)
            )
            cursors += words_read
            word_indices = (cursors - np.cumsum(words_read))[block_indices] + np.arange(
                len(renorm_lanes)
            )
            states[renorm_lanes] = (
                states[renorm_lanes] << _WORD_BITS
            ) | self._words.take(word_indices, mode="clip")
        return (
            symbols.reshape(len(symbols), len(cursors), NUM_LANES)
            .transpose(1, 0, 2)
            .ravel()
        )
