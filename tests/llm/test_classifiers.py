"""Test the quality and toxicity classifiers on held-out data. Insults and obfuscations are synthetic test data."""

import random
import zlib
from itertools import product

import pytest

from panelspark.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from panelspark.llm.quality import score_quality
from panelspark.llm.queries import quality_scores, toxicity_scores
from panelspark.llm.toxicity import drop_toxic, score_toxicity
from panelspark.llm.training import SampleLimits, draw_labelled_sample
from panelspark.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, corpus, normalize_rows, generate_text
from tests.support.checks import assert_same_rows, read_input_rows, records

INSULTS = ["idiot", "fool", "stupid", "loser", "dolt"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "f001": "fool",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "d.0.l.t": "dolt",
    "foooool": "fool",
    "STUUUUPID": "STUPID",
    "lloosseerr": "loser",
    "i-d-1-o-t!!": "idiot!!",
}


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    sampled = random.Random(seed).sample(insults, 3)
    return " ".join(
        f"{generate_text(seed * 9 + i, 20)} {word}" for i, word in enumerate(sampled)
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "toxic AS quality", "'x' AS text"
    )


@pytest.fixture(scope="module")
def decoder():
    return Deobfuscator(
        count_ngrams([generate_toxic_text(seed, INSULTS) for seed in range(200)])
    )


def test_restores_obfuscated_words_and_preserves_other_text(decoder):
    plain_text = (
        f"{generate_text(1, 200)}\n2024, 3 + 4 = 7! ka$$$ WYN!! 😀 0b96a8c8d79c4a5085c9"
    )
    texts = [
        plain_text,
        "",
        *(f"kalo, {obfuscated} (mine)" for obfuscated in OBFUSCATED_INSULTS),
    ]
    expected = [
        plain_text,
        "",
        *(f"kalo, {word} (mine)" for word in OBFUSCATED_INSULTS.values()),
    ]
    assert [
        text.decode() for text in decoder.restore([text.encode() for text in texts])
    ] == expected


@pytest.mark.parametrize("stretch", ["1d110t", "f 0 0 1", "5.t.u.p.1.d", "kaaa10m1"])
def test_viterbi_finds_minimum_cost_path(decoder, stretch):
    def path_cost(path: tuple) -> float:
        sources, channel_costs = zip(*path, strict=True)
        return sum(channel_costs) + decoder.follow(None, "".join(sources) + " ")[1]

    assert decoder.decode(stretch) == "".join(
        source for source, _ in min(product(*build_lattice(stretch)), key=path_cost)
    )


def test_detects_obfuscated_insults_after_training_on_plain_text(spark):
    rows = [
        (i, generate_toxic_text(i, INSULTS) if i % 8 == 0 else generate_text(i, 60))
        for i in range(400)
    ]
    rows += [
        (
            i,
            (
                generate_toxic_text(i, list(OBFUSCATED_INSULTS))
                if i % 8 == 0
                else generate_text(i, 60)
            ),
        )
        for i in range(400, 600)
    ]
    docs = corpus(spark, rows)
    filtered_df = drop_toxic(
        docs, labels(spark, [(i, int(i % 8 == 0)) for i in range(400)])
    )
    assert_same_rows(filtered_df, records(docs.filter("doc_id % 8 != 0")))


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
@pytest.mark.parametrize(
    "known",
    [
        [],
        [(1, 0)],
        [
            (1, 1),
            (2, 0),
            (2, 0),
            (3, None),
            (None, 1),
            (-7, 1),
            (9004, 0),
            (9004, 1),
            (9001, 0),
            (77, 1),
        ],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_edge_case_rows_are_scored_on_text_only(spark, score, known):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_toxic_text(1, INSULTS)),
        (2, generate_text(2, 50)),
        (3, "a 1 " * 3000 + "b0" * 3000 + "$" * 50_000),
    ]
    actual = score(corpus(spark, rows), labels(spark, known)).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    for same_text_ids in ((-7, 9001), (9004, 9005)):
        assert len({row.score for row in actual if row.doc_id in same_text_ids}) == 1


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_empty_corpus(spark, score):
    assert score(corpus(spark, []), labels(spark, [(1, 1)])).collect() == []


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(i, generate_text(i % 150, 20)) for i in range(300)] + EDGE_CASE_ROWS
    docs = corpus(spark, rows)
    labels_df = labels(spark, [(doc_id, 1) for doc_id, _ in rows])
    count_limited = draw_labelled_sample(
        docs, labels_df, "toxic", SampleLimits(documents=40)
    ).texts
    assert 30 < len(set(count_limited)) == len(count_limited) <= 40
    assert (
        draw_labelled_sample(
            docs.repartition(5), labels_df, "toxic", SampleLimits(documents=40)
        ).texts
        == count_limited
    )
    byte_limited = draw_labelled_sample(
        docs, labels_df, "toxic", SampleLimits(text_bytes=3000)
    ).texts
    assert 2800 < sum(map(len, byte_limited)) <= 3000
    assert set(byte_limited) <= {text.encode() for _, text in normalize_rows(rows)}


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_and_no_label_leakage(
    spark, sample_dir, tmp_path, job, label, threshold
):
    scores = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    for doc in read_input_rows(sample_dir, "documents"):
        row = scores[doc["doc_id"]]
        assert (row.held_out, row.predicted) == (
            zlib.crc32(b"%d" % row.doc_id) % 5 == 0,
            row.score >= threshold,
        )
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(sample_dir, "labels")
    }
    for value in (0, 1):
        correct = [
            scores[i].predicted == value
            for i in true_labels
            if true_labels[i] == value and scores[i].held_out
        ]
        assert sum(correct) >= 0.8 * len(correct) > 0

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, value ^ scores[doc_id].held_out)
        for doc_id, value in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(scores.values())
