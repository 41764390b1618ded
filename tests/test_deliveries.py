"""Test ingestion of delivered CSV and GeoJSON files against pure-Python reference parsers."""

import json
from pathlib import Path

import pytest

from panelspark.queries import deliveries, streams
from panelspark.sources import csv_delivery
from tests.support import awkward, plain
from tests.support.checks import assert_same_rows, read_input_rows, records
from tests.support.layouts import run_job

HEADER = "wilayah,geo_name,tahun,ipm,kemiskinan"


def delivery(spark, *texts):
    rows = [
        (file_id, f"file-{file_id}", text)
        for file_id, text in enumerate(texts, start=1)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, file_text string"
    )


@pytest.mark.on_sample
def test_csv_ingest(spark, data_dir):
    expected = plain.accepted_lines(read_input_rows(data_dir, "panel_files"))
    assert_same_rows(run_job(deliveries.panel_csv_ingest, spark, data_dir), expected)


def test_file_validation(spark, data_dir):
    files = read_input_rows(data_dir, "panel_files")
    expected = []
    for file in files:
        status, lines = plain.read_csv_file(file["file_text"])
        errors = [line["fault"] for line in lines]
        first_file_id = min(
            other["file_id"]
            for other in files
            if other["file_text"] == file["file_text"]
        )
        counts = (len(lines), *map(errors.count, (None, "malformed", "bad_year")))
        unparseable_count = sum(line.get("unreadable", 0) for line in lines)
        duplicate_of = (
            first_file_id
            if file["file_text"] and first_file_id < file["file_id"]
            else None
        )
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                status,
                *counts,
                unparseable_count,
                duplicate_of,
            )
        )
    assert_same_rows(
        run_job(deliveries.panel_file_validation, spark, data_dir), expected
    )


def test_streaming_csv_returns_rows_matching_a_boundary(spark, data_dir):
    features = plain.extract_features(read_input_rows(data_dir, "boundary_files"))
    names = (
        plain.as_object(feature.get("properties")).get("name")
        for _, _, feature in features
    )
    join_keys = {plain.clean(plain.coerce_name(name)) for name in names} - {None, ""}
    expected = [
        line
        | {
            "wilayah_clean": plain.clean(line["wilayah"]),
            "geo_name_clean": plain.clean(line["geo_name"]),
        }
        for line in plain.accepted_lines(read_input_rows(data_dir, "panel_files"))
        if plain.clean(line["geo_name"]) in join_keys
    ]
    assert_same_rows(run_job(streams.stream_csv_prepare, spark, data_dir), expected)


def test_quarantine_preserves_raw_text_and_reason(spark):
    # The malformed lines and files are synthetic test data.
    files_df = delivery(
        spark,
        f'{HEADER}\nA,A,2015,1,2\n"A,A,2015\nA,A,2015,1,2,3\n\n{HEADER}',
        "a;b",
        None,
    )
    assert_same_rows(
        csv_delivery.quarantined(csv_delivery.parse_delivery(files_df)),
        [
            (1, 3, "broken_quoting", '"A,A,2015'),
            (1, 4, "too_many_cells", "A,A,2015,1,2,3"),
            (1, 6, "bad_year", HEADER),
            (2, None, "bad_header", "a;b"),
            (3, None, "empty", None),
        ],
    )


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    text = "\n".join(
        [
            HEADER,
            *(
                f'"{"x" * (line_no == 7) * 100_000}A",A,{line_no},1,2'
                for line_no in range(2, 20_001)
            ),
        ]
    )
    accepted_df = csv_delivery.accepted(
        csv_delivery.parse_delivery(delivery(spark, text))
    )
    summary_df = accepted_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*)",
        "bool_and(line_no = tahun)",
        "count(DISTINCT task) > 2",
        "max(length(wilayah))",
    )
    assert tuple(summary_df.first()) == (19_999, True, True, 100_001)


def test_extra_csv_columns_are_added_to_panel(spark):
    extra_header = ",".join(f"k{i}" for i in range(70))
    files_df = delivery(
        spark,
        f"Provinsi,{HEADER},Kode Pos,ipm,,a.`b\nUtara,A,A,2015,1,2,70,3,x,y",
        f"{HEADER},provinsi,{extra_header}\nB,B,2016,4,5,Barat,{extra_header.upper()}",
    )
    first_row, second_row = records(
        csv_delivery.to_raw_panel(csv_delivery.parse_delivery(files_df)).orderBy(
            "src_order"
        )
    )
    expected_values = {
        "ipm": 1.0,
        "Provinsi": "Utara",
        "Kode Pos": "70",
        "ipm.1": "3",
        ".1": "x",
        "a.`b": "y",
        "k69": None,
    }
    assert first_row.items() >= expected_values.items()
    assert (
        second_row.items()
        >= {"Provinsi": None, "provinsi.1": "Barat", "k0": "K0", "k69": "K69"}.items()
    )


@pytest.mark.on_sample
def test_geojson_ingest(spark, data_dir):
    expected = []
    for file_id, index, feature in plain.extract_features(
        read_input_rows(data_dir, "boundary_files")
    ):
        properties = plain.as_object(feature.get("properties"))
        geometry_type = plain.as_object(feature.get("geometry")).get("type")
        names = (plain.coerce_name(properties.get(key)) for key in ("name", "alt_name"))
        geometry_type = geometry_type if isinstance(geometry_type, str) else None
        expected.append(
            (
                file_id,
                index,
                *names,
                "alt_name" in properties,
                geometry_type,
                plain.canonical(feature),
            )
        )
    actual = records(run_job(deliveries.boundary_geojson_ingest, spark, data_dir))
    normalized = [
        row | {"feature_json": plain.canonical(json.loads(row["feature_json"]))}
        for row in actual
    ]
    assert_same_rows(normalized, expected)


def test_collections_rewrite(spark, data_dir, folder):
    expected = []
    for file in read_input_rows(data_dir, "boundary_files"):
        document = plain.read_collection(file["file_text"])
        features = [
            element
            for element in (document or {}).get("features", [])
            if isinstance(element, dict)
        ]
        for feature in features:
            properties = plain.as_object(feature.get("properties"))
            names = {
                "name_clean": properties.get("name"),
                "alt_name_clean": properties.get("alt_name", properties.get("name")),
            }
            feature["properties"] = properties | {
                key: plain.clean(plain.coerce_name(value))
                for key, value in names.items()
            }
        named_count = sum(
            bool(feature["properties"]["name_clean"]) for feature in features
        )
        expected.append(
            (
                file["file_id"],
                document is not None,
                len(features),
                named_count,
                plain.canonical(document),
            )
        )

    rewritten_df = run_job(
        deliveries.boundary_collections_rewrite, spark, data_dir, out=folder.path
    )
    actual = records(rewritten_df.orderBy("file_id"))
    output_paths = map(
        Path,
        map(
            folder.path_of, folder.read_json("manifest.json")["outputs"]["collections"]
        ),
    )
    assert [
        (path.parent.name, path.read_text(encoding="utf-8")) for path in output_paths
    ] == [
        (f"collection={row['file_id']}", row["output_text"])
        for row in actual
        if row["usable"]
    ]
    assert all(row["usable"] or row["output_text"] is None for row in actual)
    assert not any(
        "\\u00e9" in row["output_text"].lower() for row in actual if row["usable"]
    )
    normalized = [
        row | {"output_text": plain.canonical(plain.parse_json(row["output_text"]))}
        for row in actual
    ]
    assert_same_rows(normalized, expected)


def test_collections_rewrite_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = records(
        run_job(deliveries.boundary_collections_rewrite, spark, awkward_dir)
    )
    files = [
        (row["file_id"], "peta.geojson", row["output_text"]) for row in first_run_rows
    ]
    rewritten_dir = awkward.write_tables(tmp_path, boundary_files=files)
    assert_same_rows(
        run_job(deliveries.boundary_collections_rewrite, spark, rewritten_dir),
        first_run_rows,
    )
