"""Test the pipeline end to end on the sample documents, with synthetic test cases injected."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tests.support.checks import read_input_rows


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(
    spark, sample_dir, tmp_path, token_ids
):
    docs = read_input_rows(sample_dir, "documents")
    labels = read_input_rows(sample_dir, "labels")
    clean_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    benchmark_text = read_input_rows(sample_dir, "benchmark")[0]["text"]
    injected_docs = [
        (5000, f"{clean_text}\n{passage}"),
        (
            5001,
            f"{generate_text(3, 40)} you 1d10t {generate_text(4, 40)} stuuupid {generate_text(5, 40)} m o r o n",
        ),
        (5002, f"{clean_text}\n{passage}"),
        (5003, f"{generate_text(6, 100)}\n{passage}!"),
        (5004, f"{clean_text} with three more {passage}"),
        (5005, f"{generate_text(7, 100)} {' '.join(benchmark_text.split())}"),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "kept": "extra"}
        for doc_id, text in injected_docs + EDGE_CASE_ROWS
    ]
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(
        pa.field("kept", pa.string())
    )
    pq.write_table(
        pa.Table.from_pylist(docs + rows, schema), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .drop("ids")
        .collect()
    )
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == schema.names for output in stage_outputs)
    stage_ids = [
        {row["doc_id"] for row in rows},
        *(set(output["doc_id"].to_pylist()) for output in stage_outputs),
    ]
    removed_ids = [
        stage_ids[0] & before - after
        for before, after in zip(stage_ids, stage_ids[1:], strict=False)
    ]
    assert removed_ids == [{None, 5001}, {5002, 9005}, {5004}, {5005}]

    for label, min_rate, max_rate in ((1, 0.0, 0.15), (0, 0.98, 1.0)):
        retained = [
            row["doc_id"] in stage_ids[1] for row in labels if row["toxic"] == label
        ]
        assert min_rate <= sum(retained) / len(retained) <= max_rate
    final_rows = stage_outputs[-1].to_pylist()
    (deduped_doc,) = (row for row in final_rows if row["doc_id"] == 5003)
    assert (deduped_doc["text"], deduped_doc["n_chars"]) == (
        generate_text(6, 100),
        len(generate_text(6, 100)),
    )
    assert {piece.doc_id for piece in pieces} == stage_ids[-1]
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(row["text"])) + 1 for row in final_rows
    )


def test_every_stage_handles_empty_corpus(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), sample_dir).collect() == []
