"""CLI tests for listing and running the built-in jobs. End-to-end CLI runs are covered in ``test_releases``."""

import json

import pyarrow.parquet as pq

from panelspark.cli import main
from panelspark.queries.names_sql import MATCH_COUNTS
from tests.support.checks import assert_same_rows, run_sql


def test_run_writes_output_and_refuses_to_overwrite(spark, awkward_dir, tmp_path):
    command = [
        "run",
        "match_counts",
        "--data",
        awkward_dir,
        "--out",
        str(tmp_path / "counts"),
    ]
    assert [main(command), main(command)] == [0, 1]
    assert_same_rows(
        pq.read_table(tmp_path / "counts").to_pylist(),
        run_sql(awkward_dir, MATCH_COUNTS).to_pylist(),
    )


def test_missing_input_fails_ingest_stage(spark, tmp_path, capsys):
    missing_path = str(tmp_path / "absent")
    assert (
        main(
            [
                "build",
                "--panel",
                missing_path,
                "--shapes",
                missing_path,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "error: stage 'ingest_panel' failed" in capsys.readouterr().err
