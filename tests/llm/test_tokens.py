"""Parity tests for the caching tokenizer and round-trip tests for the range coder and token store."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.errors import PanelError
from panelspark.llm.queries import stored_tokens
from panelspark.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from panelspark.llm.token_files import read_token_store, write_token_store
from panelspark.llm.tokenizing import CachingTokenizer, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import assert_same_rows, read_input_rows

TEXT_FRAGMENTS = [
    *"aZ7 \n\t\r.,'!|<\0\x1céß×中😀\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *(
        "'s",
        "'ll",
        "the",
        " word",
        " à",
        " 中文",
        "<|endoftext|>",
        "x" * 50,
        "中" * 300,
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return CachingTokenizer(resolve_tokenizer_path(), cached_ids=2000)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(tokenizer, token_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts), end_id=2)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        [*token_ids(text), 2] for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(PanelError, match="not a plain byte-level"):
        CachingTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [0],
        [MAX_VOCABULARY - 1] * 3,
        [5] * 70_000,
        np.random.default_rng(0).integers(0, 50_257, 200_001),
        np.random.default_rng(1).zipf(1.3, 300_000) % 70_000,
    ],
    ids=["none", "one", "largest", "constant", "noise", "skewed"],
)
def test_block_round_trip(ids):
    assert np.array_equal(decode_block(encode_block(np.array(ids))), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids: list[int]) -> float:
        assert np.array_equal(decode_block(block := encode_block(np.array(ids))), ids)
        return 8 * len(block) / len(ids)

    second_order_ids = [1, 1]
    while len(second_order_ids) < 100_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 23)
    assert (
        bits_per_id(np.random.default_rng(2).choice([3, 40_000], 100_000).tolist())
        < 1.4
    )
    assert bits_per_id([i * 37 % 1000 for i in range(100_000)]) < 1.0
    assert bits_per_id(second_order_ids) < 1.0


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(40))
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_store_round_trips_in_doc_id_order(spark, folder, token_ids):
    rows = EDGE_CASE_ROWS + [
        (doc_id * 7 % 101, generate_text(doc_id, doc_id)) for doc_id in range(60)
    ]
    write_token_store(corpus(spark, rows), folder, end_id=2, block_ids=300)
    expected = sorted(
        (doc_id, [*token_ids(text), 2]) for doc_id, text in normalize_rows(rows)
    )
    actual = read_token_store(folder).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    stored_bytes = sum(
        path.stat().st_size for path in Path(folder.path).rglob("*.parquet")
    )
    assert stored_bytes < 2 * folder.read_json("manifest.json")["n_ids"]


def test_empty_corpus_writes_empty_store(spark, folder):
    write_token_store(corpus(spark, []), folder, end_id=2)
    assert read_token_store(folder).collect() == []


def test_stored_tokens(spark, sample_dir, token_ids):
    expected, start = [], 0
    for doc in sorted(
        read_input_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*token_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, sample_dir), expected)
