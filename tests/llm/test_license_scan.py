"""Test the license scan on a synthetic file tree, and its cosine similarity against dense TF-IDF vectors."""

import math
import re

import numpy as np
import pytest

from panelspark.llm.license_scan import LICENSE_KEYWORDS, UNKNOWN_LICENSE, scan_licenses
from panelspark.llm.license_templates import PROPRIETARY, TEMPLATES
from panelspark.operators.frames import create_local_df
from tests.llm.support import generate_text
from tests.support.checks import assert_same_rows, executions

LICENSE_TEXTS = dict(TEMPLATES)
MIT_FILE = f"Copyright (c) 2020 Someone\nAll rights reserved.\n\n{LICENSE_TEXTS['MIT']}\n\nTHE SOFTWARE IS PROVIDED AS IS."
GPL_HEADER = (
    "# Copyright Someone\n#\n"
    + "".join(f"# {line}\n" for line in LICENSE_TEXTS["GPL-2.0"].splitlines())
    + "#\nx = 1"
)

# Each entry is (path, text, expected license, expected source path).
FILE_TREE = [
    ("a/LICENSE", MIT_FILE, "MIT", "a/LICENSE"),
    ("a/readme", generate_text(1, 50), "MIT", "a/LICENSE"),
    ("./a//b/c/d/deep.py", None, "MIT", "a/LICENSE"),
    ("a/b/own.py", GPL_HEADER, "GPL-2.0", "a/b/own.py"),
    ("a/b/beside.py", "", "MIT", "a/LICENSE"),
    (
        "a/vendor/COPYING.txt",
        LICENSE_TEXTS["BSD-3-Clause"],
        "BSD-3-Clause",
        "a/vendor/COPYING.txt",
    ),
    (
        "a/vendor/x/lib.c",
        "I renewed my driving license under the old rules.",
        "BSD-3-Clause",
        "a/vendor/COPYING.txt",
    ),
    ("a/odd/licence.md", "Ask us first.", UNKNOWN_LICENSE, "a/odd/licence.md"),
    ("a/odd/thing", generate_text(2, 9), UNKNOWN_LICENSE, "a/odd/licence.md"),
    ("ab/elsewhere", generate_text(3, 9), None, None),
    ("dual/LICENSE-MIT", "SPDX-License-Identifier: MIT", "MIT", "dual/LICENSE-MIT"),
    ("dual/LICENSE-ISC", "SPDX-License-Identifier: ISC", "ISC", "dual/LICENSE-ISC"),
    ("dual/tied", generate_text(4, 9), "ISC", "dual/LICENSE-ISC"),
    (
        "long",
        f"{generate_text(5, 100_000)}. Licensed under CC BY-NC 4.0. {generate_text(6, 50)}",
        "CC-BY-NC-4.0",
        "long",
    ),
    (None, "Copyright 2020 Someone. All rights reserved.", PROPRIETARY, None),
]


def files(spark, rows):
    df = create_local_df(spark, rows, "doc_id long, path string, text string")
    return df.selectExpr(
        "*", "'x' AS directory", "NULL AS match", "1 AS source", "2 AS text_hash"
    )


@pytest.mark.parametrize("large", [False, True])
def test_files_use_own_license_or_inherit_from_nearest_directory(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    entries = [*enumerate(FILE_TREE), (1, FILE_TREE[1])]
    rows = [(doc_id, path, text) for doc_id, (path, text, _, _) in entries] + [
        (None, "ab/LICENSE", MIT_FILE)
    ]
    with executions(spark) as runs:
        actual = (
            scan_licenses(files(spark, rows))
            .select("doc_id", "license", "source_path")
            .collect()
        )
    assert_same_rows(actual, [(doc_id, *entry[2:]) for doc_id, entry in entries])
    assert not any(
        re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", run.plan)
        for run in runs
    )


def test_each_template_matches_its_own_license(spark):
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, text in TEMPLATES
    )
    actual = scan_licenses(
        files(spark, [(i, None, text) for i, (_, text) in enumerate(TEMPLATES)])
    )
    expected = [(i, name, 1.0, "own") for i, (name, _) in enumerate(TEMPLATES)]
    assert_same_rows(
        actual.select("doc_id", "license", "similarity", "origin"), expected
    )


def test_similarity_equals_tf_idf_cosine(spark):
    templates = [("one", "license red red green"), ("two", "license blue green")]
    texts = ["license red blue blue blue", "green", "green license red", "blue green"]
    tokenized_docs = [text.split() for text in [*texts, *dict(templates).values()]]

    def unit_vector(text: str) -> np.ndarray:
        vector = [
            (
                (1 + math.log(count))
                * (1 + math.log(7 / (1 + sum(term in doc for doc in tokenized_docs))))
                if count
                else 0
            )
            for term in ("license", "red", "green", "blue")
            for count in [text.split().count(term)]
        ]
        return vector / np.linalg.norm(vector)

    actual = scan_licenses(
        files(spark, [(i, "x", text) for i, text in enumerate(texts)]), 0.1, templates
    )
    expected = [
        (
            i,
            *max(
                (float(unit_vector(texts[i]) @ unit_vector(text)), name)
                for name, text in templates
            ),
        )
        for i in (0, 2)
    ]
    assert_same_rows(
        actual.dropna().select("doc_id", "similarity", "license"),
        expected,
        tolerance=1e-6,
    )


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).collect() == []
