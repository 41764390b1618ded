"""Test the edit-distance join against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.edit_distance import banded_levenshtein
from panelspark.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from panelspark.llm.queries import deduplicated_lines
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import assert_same_rows, read_input_rows, records
from tests.support.plain import bounded_edit_distance


def find_first_occurrences(
    rows: list[tuple], config: LineMatchConfig
) -> dict[tuple, tuple]:
    first_seen, matches = {}, {}
    for doc_id, text in sorted(set(normalize_rows(rows))):
        for line_no, line in enumerate(text.split("\n")):
            for other, location in first_seen.items():
                limit = config.max_edits * (
                    min(len(line), len(other)) >= config.min_chars
                )
                if (
                    abs(len(line) - len(other)) <= limit
                    and (edits := bounded_edit_distance(line, other, limit)) <= limit
                ):
                    matches[doc_id, line_no] = (*location, edits)
                    break
            if line.strip(" \t\r"):
                first_seen.setdefault(line, (doc_id, line_no))
    return matches


def expected_deduplicated_rows(rows: list[tuple]) -> list[tuple]:
    duplicates = find_first_occurrences(rows, LineMatchConfig())
    expected = []
    for doc_id, text in (row for row in rows if row[0] is not None):
        lines = text.split("\n") if text else []
        removed = [
            line_no for line_no in range(len(lines)) if (doc_id, line_no) in duplicates
        ]
        deduped = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        )
        expected.append(
            (
                doc_id,
                deduped if removed else text,
                len(lines),
                len(removed),
                removed,
                not removed or bool(deduped.strip()),
            )
        )
    return expected


@settings(max_examples=1000)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 5))
def test_banded_levenshtein_is_exact_up_to_limit(left, right, limit):
    assert banded_levenshtein(left, right, limit) == bounded_edit_distance(
        left, right, limit
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(2, 6, block_size=4), LineMatchConfig(3, 4)],
    ids=["tiled", "wide"],
)
def test_finds_all_lines_within_max_edit_distance(spark, matching):
    rng, alphabet = random.Random(5), "abé😀 "

    def add_typos(line: str) -> str:
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    base_lines = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(16), 40, 41, 200]
    ]
    rows = [
        (i, "\n".join(add_typos(rng.choice(base_lines)) for _ in range(4)))
        for i in range(100)
    ]
    actual = find_repeated_lines(corpus(spark, rows), matching).collect()
    assert {
        (row.doc_id, row.line_no): row.origin for row in actual
    } == find_first_occurrences(rows, matching)


def test_edge_case_rows(spark):
    footer = generate_text(1, 8)
    long_line = EDGE_CASE_ROWS[3][1]
    rows = [
        (i, f"{generate_text(i, 9)}\n\n{footer}{'!' * (i % 3)}") for i in range(10, 40)
    ] + EDGE_CASE_ROWS
    rows += [
        (2**41, f"x{long_line[:-1]}"),
        (50, f"{footer}\n \n"),
        (51, "Yes.\nYet.\nYes."),
        (52, "again\n" * 30_000),
    ]
    docs = corpus(spark, rows)
    expected = expected_deduplicated_rows(rows)
    assert_same_rows(dedup_lines(docs), expected)
    assert_same_rows(
        drop_repeated_lines(docs),
        records(corpus(spark, [row[:2] for row in expected if row[-1]])),
    )


def test_empty_corpus(spark):
    assert dedup_lines(corpus(spark, [])).collect() == []


def test_deduplicated_lines(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(small_sample_dir, "documents")
    ]
    assert_same_rows(
        deduplicated_lines(spark, small_sample_dir), expected_deduplicated_rows(rows)
    )
