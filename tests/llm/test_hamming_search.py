"""Test multi-index Hamming search against a brute-force nearest-neighbor search."""

import random

import numpy as np

from panelspark.llm import hamming_search
from panelspark.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from panelspark.llm.queries import nearest_embeddings
from panelspark.operators.frames import create_local_df
from tests.support.checks import assert_same_rows, read_input_rows


def brute_force_nearest(
    codes: dict[int, bytes], queries: dict[int, bytes], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in queries.items():
        distances = sorted(
            ((int.from_bytes(code) ^ int.from_bytes(query)).bit_count(), code_id)
            for code_id, code in codes.items()
            if code_id != query_id and len(code) == len(query)
        )
        neighbors += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(distances[:k], 1)
        ]
    return neighbors


def table(spark, rows):
    return create_local_df(spark, rows, "id long, code binary").selectExpr(
        "*", "NULL AS shard", "1 AS distance"
    )


def test_search_is_exact_with_ties_duplicates_and_mixed_code_lengths(spark):
    rng = random.Random(4)
    codes = {i: rng.randbytes(rng.choice([1, 3, 8, 8, 8])) for i in range(1500)}
    codes |= dict.fromkeys(range(2000, 2800), bytes(8)) | {
        -1: bytes(5),
        -2: b"\xff" * 5,
        -3: bytes(7),
    }
    codes |= {3000 + i: bytes(i) + b"\1" + bytes(199 - i) for i in range(9)}
    queries = {i: code for i, code in codes.items() if i % 40 == 0 or i < 0} | {
        9000: b"\x0f" * 8,
        9001: bytes(2),
    }
    edge_cases = [
        (None, bytes(8)),
        (9100, None),
        (9101, b""),
        (2000, bytes(8)),
        (2000, b"\xff" * 8),
    ]
    input_dfs = (
        table(spark, [*rows.items(), *edge_cases]) for rows in (codes, queries)
    )
    assert_same_rows(
        find_nearest_codes(*input_dfs, k=5, shard_rows=500, block_rows=40),
        brute_force_nearest(codes, queries, 5),
    )


def test_search_terminates_early_once_result_is_final(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**16, (5000, 4)).astype(np.uint16)
    codes[1:3] = codes[0] ^ np.array([[1, 0, 0, 0], [1, 0, 6, 0]], np.uint16)
    index = MultiIndex(np.arange(5000), codes, k=2)
    probe_steps = []
    monkeypatch.setattr(
        index,
        "_probe",
        lambda *args: probe_steps.append(args[-1]) or MultiIndex._probe(index, *args),
    )
    assert index.search(np.array([0]), codes[:1]).tolist() == [[0, 1, 1], [0, 3, 2]]
    assert probe_steps == [0, 1, 2, 3]
    probe_steps.clear()
    assert index.search(np.array([0]), codes[:1], within=1).tolist() == [[0, 1, 1]]
    assert probe_steps == [0, 1]


def test_later_rounds_prune_candidates_using_current_top_k(spark, monkeypatch):
    rng, k, num_shards = random.Random(5), 4, 64
    codes = {
        i: bytes(2) if i % 3 == 0 else rng.randbytes(2) for i in range(50 * num_shards)
    }
    queries = {i: code for i, code in codes.items() if i % 100 == 0}
    candidate_counts = []
    original_ranked = hamming_search._ranked
    monkeypatch.setattr(
        hamming_search,
        "_ranked",
        lambda df, k: candidate_counts.append(df.count()) or original_ranked(df, k),
    )
    actual = find_nearest_codes(
        table(spark, codes.items()), table(spark, queries.items()), k, shard_rows=50
    )
    assert_same_rows(actual, brute_force_nearest(codes, queries, k))
    assert len(candidate_counts) == 3
    assert sum(candidate_counts) < len(queries) * k * num_shards / 4


def test_binary_quantize(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.5, -2.0, 3.0, 4.0], [], None]
    actual = create_local_df(spark, zip(vectors), "vector array<float>").select(
        binary_quantize("vector")
    )
    assert [code for (code,) in actual.collect()] == [
        bytes([0b10000101, 0b10000000]),
        b"",
        None,
    ]


def test_empty_tables(spark):
    non_empty_df = table(spark, [(1, b"a")])
    empty_df = table(spark, [])
    assert (
        find_nearest_codes(non_empty_df, empty_df).collect()
        == find_nearest_codes(empty_df, non_empty_df).collect()
        == []
    )


def test_nearest_embeddings(spark, sample_dir):
    vectors = read_input_rows(sample_dir, "embeddings")
    codes = {
        row["vec_id"]: np.packbits(np.array(row["embedding"]) > 0).tobytes()
        for row in vectors
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    assert_same_rows(
        nearest_embeddings(spark, sample_dir), brute_force_nearest(codes, queries, 10)
    )
