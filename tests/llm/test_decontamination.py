"""Test winnowing against a brute-force lookup of every n-gram in every document."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from panelspark.llm.decontamination import drop_contaminated, find_contamination
from panelspark.llm.queries import benchmark_overlap
from panelspark.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import assert_same_rows, read_input_rows, records


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def expected_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for i in range(
            max(len(tokens) - 9, 1) if tokens and item_id is not None else 0
        ):
            ngram_index[tuple(tokens[i : i + 10])].add(item_id)
    expected = []
    for doc_id, text in set(normalize_rows(rows)):
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[i : i + size])) in ngram_index:
                    matched_positions.update(range(i, i + size))
                    item_ids |= ngram_index[ngram]
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                bool(matched_positions),
                sorted(item_ids),
            )
        )
    return expected


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


@pytest.mark.parametrize("shard_bytes", [2**24, 1000])
def test_finds_all_shared_ngrams_in_repetitive_text(spark, shard_bytes):
    rng = random.Random(3)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [
        (i, random_text(size))
        for i, size in enumerate([0, 5, 7, 9, 10, 11, *[40] * 20])
    ]
    items += [
        (90, "a " * 50),
        (91, None),
        (None, "b"),
        (92, "Solo!"),
        (93, "solo"),
        items[6],
    ]
    items += [(94, EDGE_CASE_ROWS[3][1][-90:])]
    rows = [(i, random_text(i % 70)) for i in range(300)] + [
        (400, "a " * 3000),
        (401, "SOLO"),
        (402, "solos"),
        *EDGE_CASE_ROWS,
    ]
    actual = find_contamination(
        corpus(spark, rows), benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert_same_rows(actual.drop("matches"), expected_overlap(rows, items))


def test_match_extends_to_full_passage_but_not_across_documents(spark):
    item_words = generate_text(1, 40).split()
    texts = [
        f"{generate_text(2, 5)} {' '.join(item_words[3:28])} {generate_text(3, 5)}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    docs = corpus(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    items = [(8, " ".join(item_words))]
    actual = find_contamination(docs, benchmark(spark, items))
    assert dict(actual.select("doc_id", "matches").collect()) == {
        0: [(8, 5, 30)],
        1: [],
        2: [],
    }
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, items)),
        records(docs.filter("doc_id > 0")),
    )


def test_empty_tables(spark):
    assert (
        find_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(
        corpus(spark, [(1, "a")]), benchmark(spark, [])
    ).collect() == [(1, 1, 0, False, [], [])]


def test_benchmark_overlap(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(sample_dir, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_input_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            flagged,
        )
        for doc_id, num_words, num_matched, flagged, ids in expected_overlap(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
