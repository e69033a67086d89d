"""Tests for tokenization, packing and token files against the tokenizers library run on full texts."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rollbook.errors import InvalidInputError, OutputExistsError
from rollbook.llm import rans
from rollbook.llm.differencing import partition_by_differencing, fit
from rollbook.llm.packing import PackingConfig, pack_documents
from rollbook.llm.queries import (
    EOS_TOKEN_ID,
    FILE_VOCABULARY,
    PACKING_VOCABULARY,
    packed_pieces,
    stored_token_ids,
)
from rollbook.llm.token_files import read_token_files, write_token_files
from rollbook.llm.tokenizing import CachingEncoder, TokenizerConfig
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_rows,
    make_document_table,
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    write_tables,
    read_stored_rows,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\u0085\u00a0\u1680\u2003\u2028\u3000\u0301\x00",
    *(
        "  ",
        " ",
        "\n",
        "the",
        "Word",
        "'s",
        "'",
        "12",
        "!?",
        "é",
        "ΟΔΟΣ",
        "İ",
        "漢字",
        "😀",
        "“",
        "<|endoftext|>",
    ),
    *(" Straße", " ÀÉÿ", ".", ",", "###", "-", "ª"),
]


def load_test_vocabulary(name: str) -> TokenizerConfig:
    return TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], name), EOS_TOKEN_ID
    )


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(load_test_vocabulary(name).path)


@cache
def forgetful_encoder(name: str, wordwise: bool) -> CachingEncoder:
    return CachingEncoder(
        Path(load_test_vocabulary(name).path).read_text(),
        EOS_TOKEN_ID,
        wordwise,
        memory_bytes=2_000,
    )


def expected_ids(name: str, text: str | None) -> tuple[int, ...]:
    return (
        *library(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    )


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def unpack_ids(buffer: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(buffer, "<u4").tolist())


def assert_valid_packing(pieces: list, rows: list[tuple]) -> None:
    """Assert that each token of each row is in exactly one piece, and that sequences are contiguous and nearly full."""
    ids_by_doc = {
        doc_id: expected_ids(PACKING_VOCABULARY, text) for doc_id, text in rows
    }
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in ids_by_doc.items()}
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids_by_doc[piece.doc_id]),
            checksum(ids_by_doc[piece.doc_id][span]),
        )
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        coverage[piece.doc_id][span] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        (coverage[doc_id] == count).all()
        for doc_id, count in Counter(doc_id for doc_id, _ in rows).items()
    )
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.95 * 4096 * len(sequence_lengths)


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
    ),
    st.booleans(),
)
def test_caching_encoder_matches_full_text_tokenization(name, texts, wordwise):
    ids, offsets = forgetful_encoder(name, wordwise).encode(pa.array(texts))
    assert [tuple(text_ids.tolist()) for text_ids in np.split(ids, offsets[1:-1])] == [
        expected_ids(name, text) for text in texts
    ]


def test_words_are_cached_only_if_no_token_spans_a_word_boundary():
    vocab = ["?", "f", " ", "t", "f ", "f t"]
    cross_word_tokenizer = Tokenizer(
        models.BPE(
            {token: i for i, token in enumerate(vocab)}, [("f", " "), ("f ", "t")]
        )
    )
    ids, _ = CachingEncoder(cross_word_tokenizer.to_str(), EOS_TOKEN_ID).encode(
        pa.array(["f t t"])
    )
    assert ids.tolist() == [*map(vocab.index, ("f t", " ", "t")), EOS_TOKEN_ID]
    assert all(
        forgetful_encoder(name, True).wordwise
        for name in (FILE_VOCABULARY, PACKING_VOCABULARY)
    )


def reference_differencing(sizes: list[int], num_bins: int) -> list[int]:
    partials = [[size] + [0] * (num_bins - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda sums: max(sums) - min(sums))
        partials.append(
            list(
                map(
                    sum,
                    zip(
                        sorted(partials.pop()),
                        sorted(partials.pop(), reverse=True),
                        strict=True,
                    ),
                )
            )
        )
    return sorted(total for total in partials[0] if total)


@given(st.integers(1, 60), st.integers(1, 12), st.integers())
def test_differencing_bin_sums_match_reference(num_items, num_bins, seed):
    sizes = Random(seed).sample(range(1, 10**12), num_items)
    bins = partition_by_differencing(sizes, num_bins)
    assert sorted(i for _, indices in bins for i in indices) == list(range(num_items))
    assert sorted(
        sum(sizes[i] for i in indices) for _, indices in bins
    ) == reference_differencing(sizes, num_bins)


def test_bin_count_increases_until_all_items_fit():
    def get_bin_sums(*args) -> list[int]:
        return sorted(sum(piece.length for piece in pieces) for pieces in fit(*args))

    assert (
        get_bin_sums([6] * 5, 10, 9) == [6] * 5
        and get_bin_sums([6] * 5, 10, 3) == [10] * 3
    )
    assert get_bin_sums([8, 7, 6, 5, 4], 16, 9) == [14, 16]


@given(st.lists(st.integers(1, 40), min_size=1), st.integers(1, 25), st.integers(0, 20))
def test_fit_assigns_each_unit_once_within_capacity(sizes, capacity, max_bins):
    bins = fit(sizes, capacity, max_bins)
    units = [
        (item, start + offset)
        for pieces in bins
        for item, start, length in pieces
        for offset in range(length)
    ]
    assert sorted(units) == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    assert all(0 < sum(piece.length for piece in pieces) <= capacity for pieces in bins)
    assert len(bins) <= max(max_bins, -(-sum(sizes) // capacity))


def test_packed_pieces_contain_each_token_once(spark, sample_dir):
    pieces_df = packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_query_plan(pieces_df)
    assert_valid_packing(
        pieces_df.collect(), read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_packs_edge_case_rows_into_padded_sequences(spark):
    rng = Random(1)
    config = PackingConfig(capacity=128, pad_id=9, pool_sequences=20)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(300)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    sequences = pack_documents(
        docs_df, load_test_vocabulary(PACKING_VOCABULARY), config
    ).collect()

    actual = Counter()
    for sequence in sequences:
        ids, lengths = unpack_ids(sequence.ids), [
            piece.length for piece in sequence.pieces
        ]
        assert [*(piece.offset for piece in sequence.pieces), sequence.length] == list(
            accumulate(lengths, initial=0)
        )
        assert ids[sequence.length :] == (
            () if sequence.length.bit_count() == 1 else (9,) * (128 - sequence.length)
        )
        for piece in sequence.pieces:
            indexed_ids = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            actual.update(
                (piece.doc_id, piece.doc_tokens, *indexed_id)
                for indexed_id in indexed_ids
            )
    tokenized_docs = [
        (row[0], expected_ids(PACKING_VOCABULARY, row[1])) for row in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_id)
        for doc_id, ids in tokenized_docs
        for indexed_id in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_documents_are_split_only_to_avoid_wasted_capacity(spark):
    def pack(words_per_doc: int, order: int = 1) -> list:
        docs_df = documents(
            spark, [(doc_id, "a " * words_per_doc) for doc_id in range(200)][::order]
        ).coalesce(1)
        return pack_documents(
            docs_df,
            load_test_vocabulary(PACKING_VOCABULARY),
            PackingConfig(capacity=64),
        ).collect()

    assert [len(sequence.pieces) for sequence in pack(31)] == [2] * 100
    assert len(pack(32)) <= 200 * 33 / 64 * 1.03 + 1
    assert pack(32) == pack(32, order=-1)


@given(
    st.lists(st.integers(0, 70_000) | st.integers(0, 3), min_size=1, max_size=300),
    st.sampled_from([8, 24, 8192]),
    st.tuples(st.integers(0, 310), st.integers(0, 310)).map(sorted),
)
def test_rans_round_trips_any_range_of_ids(ids, block_size, span):
    segment = rans.Segment(rans.encode(np.array(ids), block_size))
    assert (
        segment.decode().tolist() == ids
        and segment.decode(*span).tolist() == ids[slice(*span)]
    )


def test_rans_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 1_000_000) % 50_000
    counts = np.unique(ids, return_counts=True)[1]
    encoded = rans.encode(ids)
    assert len(encoded) < 1.06 * -(counts * np.log2(counts / len(ids))).sum() / 8
    assert np.array_equal(rans.Segment(encoded).decode(), ids)
    assert len(rans.encode(np.full(100_000, 7))) < 1_200


def test_corruption_is_detected_and_isolated_to_its_block():
    """Deliberately corrupt the segment by truncating it or flipping a bit at each byte offset."""
    ids = np.random.default_rng(1).integers(40, size=256)
    encoded = rans.encode(ids, block_ids=128)
    for offset in range(len(encoded)):
        for corrupted in (
            encoded[:offset],
            encoded[:offset] + bytes([encoded[offset] ^ 0x80]) + encoded[offset + 1 :],
        ):
            with pytest.raises(InvalidInputError):
                rans.Segment(corrupted).decode()
    assert np.array_equal(rans.Segment(encoded[:-8]).decode(0, 128), ids[:128])


def test_token_files_round_trip_documents_in_id_order(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    ids_per_doc = [expected_ids(FILE_VOCABULARY, text) for _, text in rows]
    rows_with_offsets = zip(
        rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc, strict=False
    )
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in rows_with_offsets
    ]
    assert_rows(stored_token_ids(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_partitions_and_segments(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng, path = Random(1), f"{tmp_path}/tokens [1]"
    rows = (
        make_edge_case_rows()
        + [(doc_id, generate_text(rng, 30)) for doc_id in rng.sample(range(400), 400)]
        + [(7, "hot")] * 200
    )
    docs_df = add_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df, load_test_vocabulary(FILE_VOCABULARY), path, segment_tokens=1_000
    )

    stored_rows = collect_sorted(
        read_token_files(spark, path), "start n_tokens doc_id ids"
    )
    starts, lengths, doc_ids, _ = map(list, zip(*stored_rows, strict=True))
    assert starts == list(accumulate(lengths[:-1], initial=0))
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    expected = Counter((row[0], expected_ids(FILE_VOCABULARY, row[1])) for row in rows)
    assert (
        Counter((doc_id, unpack_ids(ids)) for _, _, doc_id, ids in stored_rows)
        == expected
    )

    for min_id, max_id in ((100, 130), (9007, 2**63 - 1), (500, 600)):
        rows_in_range = collect_sorted(
            read_token_files(spark, path, (min_id, max_id)), "start n_tokens doc_id ids"
        )
        assert rows_in_range == [
            row
            for row in stored_rows
            if row[2] is not None and min_id <= row[2] <= max_id
        ]
    with pytest.raises(OutputExistsError):
        write_token_files(docs_df, load_test_vocabulary(FILE_VOCABULARY), path)


@pytest.mark.parametrize("query", [packed_pieces, stored_token_ids])
def test_empty_corpus_produces_no_tokens(spark, tmp_path, query):
    assert (
        query(
            spark, write_tables(tmp_path, documents=make_document_table([]))
        ).collect()
        == []
    )
