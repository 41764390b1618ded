"""Test histogram packing against piece-by-piece greedy packing, and by reconstructing the documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelspark.errors import PanelError
from panelspark.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packs,
)
from panelspark.llm.queries import packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import read_input_rows


def check_sequence_sizes(pieces: list, max_length: int) -> list[int]:
    """Assert that sequences are numbered from 0, have no gaps and fit in ``max_length``, and return their sizes."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert max(sizes.values()) <= max_length
    return list(sizes.values())


@given(st.lists(st.integers(1, 32), max_size=300))
def test_plan_matches_greedy_shortest_pack_first(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    plan = plan_packs(Counter(lengths), 32)
    planned_packs = [
        [size for size, count in pattern for _ in range(count)]
        for pattern, n in plan
        for _ in range(n)
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_sizes)
    assert sorted(length for pack in planned_packs for length in pack) == sorted(
        lengths
    )
    assert len(plan) <= 3 * 32


def test_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(plan_packs({length: 10**12 // length for length in range(1, 1025)}, 1024))
        <= 3 * 1024
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_invalid_piece_length_raises(length):
    with pytest.raises(PanelError):
        plan_packs({length: 1}, 32)


def test_packed_sequences_preserve_all_tokens(spark, token_ids):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(300)
    ]
    packed = pack_pieces(
        chunk_documents(corpus(spark, rows), end_id=0, sequence_length=96), 96
    )
    pieces = packed.collect()
    sizes = check_sequence_sizes(pieces, 96)
    assert sum(sizes) > 0.99 * 96 * len(sizes)

    sequences = {}
    for sequence in assemble_sequences(packed, pad_id=9, sequence_length=96).collect():
        ids = sequences[sequence.sequence_id] = np.frombuffer(
            sequence.ids, "<u4"
        ).tolist()
        assert ids[sequence.n_tokens :] == [9] * (96 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
    actual = [
        (
            piece.doc_id,
            piece.start,
            sequences[piece.sequence_id][piece.offset :][: piece.length],
        )
        for piece in pieces
    ]
    documents = [
        (doc_id, [*token_ids(text), 0]) for doc_id, text in normalize_rows(rows)
    ]
    expected = [
        (doc_id, start, ids[start : start + 96])
        for doc_id, ids in documents
        for start in range(0, len(ids), 96)
    ]
    assert sorted(actual) == sorted(expected)


def test_many_short_pieces_of_equal_length_pack_without_padding(spark):
    pieces = spark.range(5000).selectExpr(
        "id AS doc_id", "0L AS start", "10L AS length", "'x' AS rank", "-1 AS offset"
    )
    packed = pack_pieces(pieces, 100).collect()
    assert check_sequence_sizes(packed, 100) == [100] * 500
    assert {piece.rank for piece in packed} == {"x"}


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(chunk_documents(corpus(spark, []), end_id=0))
        ).collect()
        == []
    )


def test_packed_pieces(spark, sample_dir, token_ids):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    sizes = check_sequence_sizes(pieces, 1024)
    assert sum(sizes) > 0.99 * 1024 * len(sizes)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece[1:5])
    for doc in read_input_rows(sample_dir, "documents"):
        ids = np.array([*token_ids(doc["text"]), 0], "<u4")
        chunks = (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
        assert pieces_by_doc[doc["doc_id"]] == [
            (start, len(chunk), zlib.crc32(chunk), len(ids)) for start, chunk in chunks
        ]
