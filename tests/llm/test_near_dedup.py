"""Test the Chosen Path similarity join against a brute-force all-pairs document comparison."""

import random
from itertools import combinations, product

import pytest

from panelspark.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from panelspark.llm.queries import near_duplicate_groups
from panelspark.llm.tiles import split_into_tiles, left, right, assign_to_groups
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import assert_same_rows, executions, read_input_rows


def groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in normalize_rows(rows):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            set_a
            and 5 * len(set_a) >= 4 * len(set_b)
            and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
        ):
            merged = components[id_a] | components[id_b]
            components |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i, _ in normalize_rows(rows)
    ]


def variant(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def test_edge_cases_transitive_chains_and_threshold_boundary(spark):
    def make_text(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end + 4))

    rows = [
        (100 + step, make_text("chain", 8 * step, 8 * step + 100)) for step in range(12)
    ] + EDGE_CASE_ROWS
    for pair in range(100):
        rows += [
            (1000 + pair, make_text(f"p{pair}x", 0, 100)),
            (2000 + pair, make_text(f"P{pair}X", 0, 80 - pair % 2)),
        ]
    rows += [
        (1, "Two words"),
        (2, "two\t\nWORDS "),
        (3, "words two"),
        (4, "É"),
        (5, "é"),
        (6, EDGE_CASE_ROWS[3][1][50:]),
    ]
    assert_same_rows(find_near_duplicates(corpus(spark, rows)), groups(rows, 5))


@pytest.mark.usefixtures("as_if_large")
def test_groups_large_clusters_of_exact_near_and_borderline_duplicates(spark):
    text = generate_text(1, 150)
    other_text = generate_text(2, 150)
    rows = [(i, variant(text, i, 8 + i % 2)) for i in range(40)]
    rows += [(i, variant(text, i, 1)) for i in range(100, 200)] + [
        (i, text) for i in range(200, 300)
    ]
    rows += [(i, variant(other_text, i, 4 + i % 3)) for i in range(300, 350)]
    actual = find_near_duplicates(
        corpus(spark, rows), ChosenPathConfig(shingle_words=2, leaf_size=6, depth=1)
    )
    assert_same_rows(actual, groups(rows, 2))


def test_shuffle_volume_is_linear_in_duplicate_group_size(spark):
    text, group_size = generate_text(1, 300), 3000
    docs = corpus(spark, [(i, variant(text, i, 1)) for i in range(group_size)])
    with executions(spark) as runs:
        assert (
            drop_near_duplicates(docs).collect() == docs.filter("doc_id = 0").collect()
        )
    assert sum(run.rows_shuffled for run in runs) < 300 * group_size


def test_tiles_are_bounded_and_cover_all_left_right_pairs(spark):
    df = spark.range(60).selectExpr("0 AS group", "id", "id + 100 AS other")
    tiles = split_into_tiles(
        assign_to_groups(df, left("group", "id"), right("group", "other")),
        block_size=10,
    )
    tile_members = [
        members
        for _, members in tiles.groupBy("tile").agg({"member": "collect_set"}).collect()
    ]
    assert max(map(len, tile_members)) < 40
    assert {
        pair for members in tile_members for pair in product(members, members)
    } >= set(product(range(60), range(100, 160)))


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(threshold=0.75).trees
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []


def test_near_duplicate_groups(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(sample_dir, "documents")
    ]
    assert_same_rows(near_duplicate_groups(spark, sample_dir), groups(rows, 2))
