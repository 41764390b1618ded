"""Test that raw CSV files are either fully loaded or fully rejected. All malformed inputs are synthetic."""

from collections import Counter

import pytest

from panelspark.columns import REQUIRED_COLUMNS
from panelspark.errors import PanelError
from panelspark.queries.deliveries import raw_csv_gate
from panelspark.sources.raw_csv import read_panel_csv
from tests.support import awkward, plain
from tests.support.checks import assert_same_rows, read_input_rows, settings
from tests.support.layouts import run_job

HEADER = ",".join(REQUIRED_COLUMNS)
MULTILINE_CSV = f'{HEADER},Sumber Data\r\n"A\r\n\nB",Kota A,,1,2,"x ""y"""\r\n\r\nA"a,A,2016,3\nA\ra,A,2015.0,-,5,\n,,x\n""\n'
MALFORMED_CSV_CASES = [
    (
        "bad_quote",
        f'{HEADER}\nA,A,2015,1,2\n"B,B,2016,1,2\nC,C,2017,1,2\nD,D,2018,1,2\n',
    ),
    ("bad_quote", f'{HEADER}\n"A\nB"x,A,2015,1,2\nA,A,2015,1,2,3\n'),
    ("too_wide", f'{HEADER}\nA,A,2015,70,5,12,3\n"A'),
    ("too_wide", f"{HEADER}\nA,A,2015,70,5,12,3\n"),
    ("bad_header", f"\n{HEADER}\n"),
    ("bad_header", "wilayah,tahun\nA,2015"),
    ("empty", ""),
]


@pytest.mark.on_sample
def test_raw_csv_validation_matches_reference_parser(spark, data_dir, tmp_path):
    texts = [
        *(file["file_text"] for file in read_input_rows(data_dir, "panel_files")),
        MULTILINE_CSV,
    ]
    texts += [text for _, text in MALFORMED_CSV_CASES]
    expected_rows = []
    for file_id, text in enumerate(texts):
        status, rows = plain.read_raw_csv(text)
        expected_rows += [(file_id, 0, status, *[None] * 7)] * (status != "ok")
        key_counts = Counter()
        sorted_by_year = sorted(
            (row["tahun"] is None, row["tahun"] or 0, idx, row)
            for idx, row in enumerate(rows, start=1)
        )
        for *_, record_no, row in sorted_by_year:
            key_counts.update([key := plain.clean(row["geo_name"])])
            expected_rows.append(
                (file_id, record_no, "ok", *row.values(), key, key_counts[key])
            )

    input_dir = awkward.write_tables(
        tmp_path,
        panel_files=[(idx, "panel.csv", text) for idx, text in enumerate(texts)],
    )
    assert_same_rows(
        run_job(raw_csv_gate, spark, input_dir, str(tmp_path / "out")), expected_rows
    )
    stored_df = spark.read.parquet(str(tmp_path / "out" / "records")).filter(
        f"file_id = {texts.index(MULTILINE_CSV)}"
    )
    assert stored_df.filter("record_no = 1").first()["Sumber Data"] == 'x "y"'


def test_reports_first_error_of_each_malformed_file(spark, tmp_path):
    for idx, text in enumerate(
        [*(text for _, text in MALFORMED_CSV_CASES), MULTILINE_CSV]
    ):
        (tmp_path / f"panel {idx}.csv").write_text(text, newline="")
    with pytest.raises(PanelError) as exc_info:
        read_panel_csv(spark, str(tmp_path))
    for idx, (status, _) in enumerate(MALFORMED_CSV_CASES):
        assert f"{idx}.csv: {status}" in str(exc_info.value)
    assert f"{len(MALFORMED_CSV_CASES)}.csv" not in str(exc_info.value)


def test_combines_multiline_and_single_line_csv_files(spark, tmp_path):
    texts = [
        MULTILINE_CSV,
        '\N{BYTE ORDER MARK}tahun,ipm,kemiskinan,geo_name,wilayah\r\n\r\n2020,1,NA,"B,b",B\rb\r\n',
    ]
    for idx, text in enumerate(texts):
        (tmp_path / f"{idx}.csv").write_text(text, newline="", encoding="utf-8")
    actual_rows = (
        read_panel_csv(spark, str(tmp_path))
        .orderBy("src_order")
        .select(*REQUIRED_COLUMNS)
        .collect()
    )
    assert [row.asDict() for row in actual_rows] == [
        row for text in texts for row in plain.read_raw_csv(text)[1]
    ]


def test_parallel_read_preserves_line_order(spark, tmp_path):
    for filename, years in (("b.csv", range(500, 3000)), ("a.csv", range(500))):
        lines = [
            "tahun,kemiskinan,ipm,geo_name,wilayah",
            *(f"{year},-,n/a,NULL, Alfa" for year in years),
        ]
        (tmp_path / filename).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        panel_df = read_panel_csv(spark, str(tmp_path))
    assert panel_df.rdd.getNumPartitions() > 10
    actual_rows = panel_df.orderBy("src_order").select(*REQUIRED_COLUMNS).collect()
    assert actual_rows == [(" Alfa", None, year, None, None) for year in range(3000)]


def test_existing_src_order_is_preserved_and_must_be_unique(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(f"src_order,{HEADER}\n10,A,A,2015,1,1\n9,A,A,2015,2,2\n")
    assert_same_rows(
        read_panel_csv(spark, str(path)).select("src_order", "ipm"),
        [(10, 1.0), (9, 2.0)],
    )
    path.write_text(f"src_order,{HEADER}\n9,A,A,2015,1,1\n9,A,A,2015,2,2\n")
    with pytest.raises(PanelError, match="src_order must be"):
        read_panel_csv(spark, str(path))
