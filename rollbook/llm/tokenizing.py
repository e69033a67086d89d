"""Tokenize text using a vocabulary file from the `tokenizers` library.

Nearly all words in a corpus are repeats, so each worker caches token ids per word and calls the library only on
cache misses. The resulting ids are identical to those the library produces for the full text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    release_arrow_memory,
    get_utf8_buffers,
    iter_text_slices,
)
from rollbook.sources.shipping import ship_package

# When a worker's cached words and ids exceed this size, it evicts the newest three quarters of the entries.
CACHE_LIMIT_BYTES = 96 << 20

_SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 1024

# Covers every kind of word boundary at which texts are split.
_PROBE_TEXT = "One of the words, and  more.\nA line:\n\nit's 12 or 3456! Why?\r\n  Übrig; C# a$ b% R&D x*y \nend\nof it. "

# Lookup table of the UTF-8 bytes that can't start a whitespace character.
_IS_WORD_START_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# ASCII and Latin-1 letters, which no normalizer combines with each other.
_LATIN1_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_IS_LETTER, _ENDS_WORD = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, ".,;:!?#$%&*")
)


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a tokenizer's JSON file (needed only on the driver) and the EOS token id appended to each document.

    `wordwise` enables word-level caching. It assumes that no token crosses the boundary before a word's leading
    whitespace or trailing punctuation, and that the start of a text gets no special handling. This holds for BPE
    with the usual pre-tokenization patterns, whether they keep or drop whitespace. Disable it for other tokenizers;
    full texts are then passed to the library, which is several times slower. The encoder also falls back to this
    automatically if a probe text violates the assumption.
    """

    path: str
    end_id: int
    wordwise: bool = True


class TokenizedDocuments(NamedTuple):
    """A batch of consecutive documents. Document i is `ids[bounds[i] : bounds[i + 1]]`, including its EOS token."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def map_tokenized(
    texts: DataFrame,
    vocabulary: TokenizerConfig,
    pool_tokens: int,
    func: Callable[[Iterator[TokenizedDocuments]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize each partition of (`doc_id`, non-null `text`) in order and pass its documents to `func` in pools.

    A pool is a batch of whole documents totaling about `pool_tokens` tokens. The last pool in a partition can be up
    to twice that size.
    """
    ship_package(texts.sparkSession)
    definition = texts.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text("utf-8")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value, vocabulary)
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES)
        )
        chunks = (
            TokenizedDocuments(rows["doc_id"], *encoder.encode(rows["text"]))
            for rows in slices
        )
        for result in func(_iter_pools(chunks, pool_tokens)):
            release_arrow_memory()
            yield result

    return texts.select("doc_id", "text").mapInArrow(process_partition, schema)


def _iter_pools(
    chunks: Iterable[TokenizedDocuments], pool_tokens: int
) -> Iterator[TokenizedDocuments]:
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint32)
    offsets = np.zeros(1, np.int64)
    for chunk in chunks:
        offsets = np.concatenate([offsets, chunk.bounds[1:] + len(ids)])
        doc_ids = pa.concat_arrays([doc_ids, chunk.doc_ids])
        ids = np.concatenate([ids, chunk.ids])
        while len(ids) >= 2 * pool_tokens:
            num_docs = np.searchsorted(offsets, pool_tokens)
            yield TokenizedDocuments(
                doc_ids[:num_docs], ids[: offsets[num_docs]], offsets[: num_docs + 1]
            )
            doc_ids = doc_ids[num_docs:]
            ids = ids[offsets[num_docs] :]
            offsets = offsets[num_docs:] - offsets[num_docs]
    if len(doc_ids):
        yield TokenizedDocuments(doc_ids, ids, offsets)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(
        self,
        definition: str,
        end_id: int,
        wordwise: bool = True,
        memory_bytes: int = CACHE_LIMIT_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.wordwise = wordwise
        self._memory_bytes = memory_bytes
        self._spelling = _infer_character_mapping(self._tokenizer) if wordwise else {}
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != [*expected_ids, end_id]:
            self.wordwise, self._spelling = False, {}
            self._words, self._ids = self._words[:0], self._ids[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an EOS token after each text, and the offsets of the texts."""
        content, text_offsets = get_utf8_buffers(texts)
        word_offsets = self._cuts(content, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(
            ids_per_word.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _cuts(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, and before a word's leading space or newline or trailing punctuation."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.wordwise:
            whitespace_indices = np.flatnonzero(
                (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
            )
            is_boundary[whitespace_indices] = _IS_WORD_START_BYTE[
                content[whitespace_indices + 1]
            ]
            is_boundary[text_offsets - 1] = False
            punctuation_indices = np.flatnonzero(_ENDS_WORD.take(content[1:])) + 1
            is_boundary[punctuation_indices] = _IS_LETTER[
                content[punctuation_indices - 1]
            ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._words
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 4],
                self._ids[: len(self._ids) // 4],
            )
        # Arrow rebuilds the value set's hash table on every call, so use the smaller side as the value set.
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        is_latin1_word = pc.match_substring_regex(
            unique_words.take(misses), rf"\A [{_LATIN1_LETTERS}]+\z"
        )
        use_fast_path = is_latin1_word.to_numpy(zero_copy_only=False) & bool(
            self._spelling
        )
        groups = misses[use_fast_path], misses[~use_fast_path]
        new_ids = [
            tokenize(
                unique_words.take(group[start : start + _WORDS_PER_CALL])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for group, tokenize in zip(
                groups, (self._ask_model, self._ask_tokenizer), strict=True
            )
            for start in range(0, len(group), _WORDS_PER_CALL)
        ]
        new_word_indices = np.concatenate(groups)
        cache_indices[new_word_indices] = len(self._words) + np.arange(
            len(new_word_indices)
        )
        self._words = pa.concat_arrays(
            [self._words, unique_words.take(new_word_indices)]
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask_tokenizer(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )

    def _ask_model(self, latin1_words: list[str]) -> pa.ListArray:
        """Tokenize with the model directly, bypassing the normalizer and pre-tokenizer, which dominate the runtime."""
        tokenize = self._tokenizer.model.tokenize
        normalized_words = "\n".join(latin1_words).translate(self._spelling).split("\n")
        return pa.array(
            [[token.id for token in tokenize(word)] for word in normalized_words],
            self._ids.type,
        )


def _infer_character_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table that reproduces normalization and pre-tokenization for space and Latin-1 letters.

    The table is empty unless a word made of these characters reaches the tokenizer's model as a single piece.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = f" {_LATIN1_LETTERS}{_LATIN1_LETTERS[::-1]}"
    if tokenizer.pre_tokenizer is None or any(
        set(token.content) <= set(probe) for token in added_tokens
    ):
        return {}
    mapping = {
        ord(character): "".join(pre_tokenize(character)) for character in set(probe)
    }
    return mapping if pre_tokenize(probe) == [probe.translate(mapping)] else {}


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, vocabulary: TokenizerConfig) -> CachingEncoder:
    """Return the encoder shared by all tasks on this Python worker."""
    return CachingEncoder(definition, vocabulary.end_id, vocabulary.wordwise)
