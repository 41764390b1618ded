"""End-to-end pipeline tests. Outputs are read with Python's csv and json modules, as a dashboard would read them."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from panelspark.cli import main
from panelspark.columns import MEASURES, REQUIRED_COLUMNS
from panelspark.plans.release import Stage
from panelspark.queries.inputs_sql import build_profiles_sql, two_decimals_sql
from panelspark.queries.names_sql import MATCH_COUNTS, UNMATCHED_KEY_SAMPLE
from tests.support import plain
from tests.support.checks import assert_same_rows, expected, records
from tests.support.tiers import COLORS, LABELS, assert_valid_tiers

MAP = Stage.MAP.value

# Synthetic panel: unsorted rows, missing values, four spellings of one name, and a city and regency sharing a join key.
PANEL_CSV = """wilayah,geo_name,tahun,ipm,kemiskinan
Kota Alfa,Kota Alfa,2024,86,3
Kota Alfa,Kota Alfa,2021,80,6
Kota Alfa,Kota Alfa,2022,,NA
Kota Alfa,Kota Alfa,2023,,4
Beta Raya,  kab.   Beta  Raya,2021,,12
Beta Raya,KAB Beta Raya,2022,70,11
Beta Raya,Kabupaten Beta Raya,2023,72,10
Beta Raya,Beta Raya,2024,,
Gama,Kabupaten Gama,2019,60,22
Gama,Kabupaten Gama,2020,,
Gama,Kabupaten Gama,2024,65,18
Delta,Kabupaten Delta,2023,64,16
Delta,Kabupaten Delta,2024,66,14
Kota Delta,Kota Delta,2023,76,8
Kota Delta,Kota Delta,2024,78,6
Kotabaru,Kotabaru,2024,40,40
Zeta,Kabupaten Zeta,2023,,30
Zeta,Kabupaten Zeta,2024,,28
Eta,Kabupaten Eta,2024,99,1
"""
TRIANGLE_GEOMETRY = {
    "type": "Polygon",
    "coordinates": [[[0, 0], [1.0, 0], [1, 1.5], [0, 0]]],
}
BOUNDARIES_GEOJSON = {
    "type": "FeatureCollection",
    "name": "tiny",
    "features": [
        {
            "type": "Feature",
            "id": idx,
            "properties": properties,
            "geometry": TRIANGLE_GEOMETRY if idx < 2 else None,
        }
        for idx, properties in enumerate(
            [
                {"name": "KOTA ALFA", "alt_name": "Kota Alfé"},
                {"name": "Kab. Beta Raya", "alt_name": None},
                {"name": "Gama", "cluster": "stale", "code": 17},
                {"name": "Kabupaten Delta"},
                {"name": "Kota Delta"},
                {"name": "Kabupaten Kotabaru"},
                {"name": "Zeta"},
                {"name": "Kota Theta"},
                {"name": "Iota", "name_clean": "GAMA"},
            ]
        )
    ],
}


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for part_file in list_part_files(directory):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def documents(directory: Path) -> list[dict]:
    return [
        json.loads(part_file.read_bytes()) for part_file in list_part_files(directory)
    ]


def snapshot_files(directory: Path) -> dict[Path, tuple]:
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in directory.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def command(spark, tmp_path):
    (tmp_path / "panel.csv").write_text(PANEL_CSV)
    (tmp_path / "shapes.geojson").write_text(json.dumps(BOUNDARIES_GEOJSON, indent=1))

    def run_cli(subcommand: str, *options: str) -> int:
        panel_args = (
            [] if subcommand == "segment" else ["--panel", str(tmp_path / "panel.csv")]
        )
        path_args = [
            "--shapes",
            str(tmp_path / "shapes.geojson"),
            "--out",
            str(tmp_path / "out"),
        ]
        return main([subcommand, *panel_args, *path_args, *options])

    return run_cli


def test_build_with_missing_values_imputed(command, tmp_path):
    (tmp_path / "panel.csv").write_text(PANEL_CSV, encoding="utf-8-sig", newline="\r\n")
    assert command("build") == 0
    output_dir = tmp_path / "out"

    (series,) = documents(output_dir / "timeseries")
    assert {
        key: (entry["ipm"], entry["kemiskinan"], entry["cluster"])
        for key, entry in series.items()
    } == {
        "ALFA": ([80, 82, 84, 86], [6, 5, 4, 3], "Klaster 1"),
        "BETA RAYA": ([70, 70, 72, 72], [12, 11, 10, 10], "Klaster 1"),
        "DELTA": ([64, 76, 66, 78], [16, 8, 14, 6], "Klaster 2"),
        "GAMA": ([60, 62.5, 65], [22, 20, 18], "Klaster 3"),
        "KOTABARU": ([40], [40], "Klaster 4"),
        "ZETA": ([71, 71], [30, 28], "Klaster 3"),
    }
    assert list(series["GAMA"]) == [
        "wilayah",
        "years",
        "ipm",
        "kemiskinan",
        "cluster",
        "cluster_color",
    ]
    assert list(read_csv_rows(output_dir / "cluster_summary")[2].values()) == (
        [
            "DELTA",
            "Delta",
            "71.0",
            "78.0",
            "11.0",
            "6.0",
            "14.0",
            "-10.0",
            "Klaster 2",
            "#3b82f6",
        ]
    )
    assert documents(output_dir / "stats") == [
        {
            "total_wilayah": 6,
            "latest_year": 2024,
            "ipm_nasional": 68.29,
            "kemiskinan_nasional": 17.0,
            "ipm_tertinggi": {"nama": "Kota Alfa", "nilai": 86.0},
            "ipm_terendah": {"nama": "Kotabaru", "nilai": 40.0},
            "kemiskinan_tertinggi": {"nama": "Kotabaru", "nilai": 40.0},
            "cluster_counts": {
                "Klaster 1": 2,
                "Klaster 3": 2,
                "Klaster 2": 1,
                "Klaster 4": 1,
            },
            "years": [2019, 2020, 2021, 2022, 2023, 2024],
            "color_map": {label: COLORS[label] for label in LABELS},
        }
    ]

    (tier_map,) = documents(output_dir / MAP)
    assert "Alfé" in list_part_files(output_dir / MAP)[0].read_text(encoding="utf-8")
    properties = [feature.pop("properties") for feature in tier_map["features"]]
    features_without_properties = [
        {name: value for name, value in feature.items() if name != "properties"}
        for feature in BOUNDARIES_GEOJSON["features"]
    ]
    assert plain.canonical(tier_map) == plain.canonical(
        BOUNDARIES_GEOJSON | {"features": features_without_properties}
    )
    assert [props["cluster"][-1] for props in properties] == list("1132243a3")
    assert (
        properties[2]["code"],
        properties[7]["wilayah"],
        properties[7]["ipm_mean"],
    ) == (17, "THETA", None)
    assert properties[8]["wilayah"] == "Gama"


def test_prepare_then_segment_with_missing_values_kept(command, tmp_path):
    options = ["--gaps", "keep", "--missing-token=-", "--no-data-color", "#000000"]
    assert command("prepare", "--panel-format", "delivery", *options) == 0
    output_dir = tmp_path / "out"
    assert json.loads((output_dir / "panel_lines" / "_report.json").read_text()) == {
        "kept": 19,
        "set_aside": {},
    }
    assert [
        row["ipm"] for row in read_csv_rows(output_dir / "dataset_processed")[:4]
    ] == ["80.0", "-", "-", "86.0"]
    assert json.loads(
        (output_dir / "dataset_processed" / "_report.json").read_text()
    ) == {
        "panel_rows": 19,
        "display_names": 8,
        "features": 9,
        "boundary_keys": 8,
        "matched_keys": 6,
        "unmatched_keys": 1,
        "matched_rows": 18,
        "matched_features": 7,
        "first_unmatched_keys": ["ETA"],
        "missing_before": {"ipm": 7, "kemiskinan": 3},
    }

    assert command("segment", *options) == 0
    summary = read_csv_rows(output_dir / "cluster_summary")
    assert [row["cluster"] for row in summary] == [
        f"Klaster {rank}" for rank in (1, 3, 2, 3, 4)
    ] + ["No Data"]
    assert list(summary[-1].values()) == [
        "ZETA",
        "Zeta",
        "",
        "",
        "29.0",
        "28.0",
        "0.0",
        "-2.0",
        "No Data",
        "#000000",
    ]
    assert documents(output_dir / "timeseries")[0]["ALFA"]["ipm"] == [80, "-", "-", 86]
    theta_properties = documents(output_dir / MAP)[0]["features"][7]["properties"]
    assert (theta_properties["ipm_trend"], theta_properties["cluster_color"]) == (
        "-",
        "#000000",
    )
    (stats,) = documents(output_dir / "stats")
    assert (
        stats["ipm_nasional"],
        stats["kemiskinan_nasional"],
        stats["cluster_counts"]["No Data"],
    ) == (67.0, 18.17, 1)


def test_rerun_on_changed_input_requires_rebuild_flag(command, tmp_path, capsys):
    def read_first_ipm() -> str:
        return read_csv_rows(tmp_path / "out" / "dataset_processed")[0]["ipm"]

    assert [command("prepare"), command("prepare")] == [0, 0]
    (tmp_path / "panel.csv").write_text(PANEL_CSV.replace("2021,80,", "2021,81,"))
    assert command("prepare") == 1
    assert "was made from other input" in capsys.readouterr().err
    assert read_first_ipm() == "80.0"
    assert command("prepare", "--rebuild") == 0
    assert read_first_ipm() == "81.0"


def test_malformed_raw_file_fails_run_until_fixed(command, tmp_path, capsys):
    # The malformed line is synthetic.
    (tmp_path / "panel.csv").write_text(PANEL_CSV + "Gama,Gama,2015,70,5,12,3\n")
    assert command("prepare") == 1
    assert (
        "panel.csv: too_wide at 'Gama,Gama,2015,70,5,12,3'" in capsys.readouterr().err
    )

    extra_columns = ",".join(f"Kolom {idx}" for idx in range(70))
    header = f"{','.join(REQUIRED_COLUMNS)},Provinsi,{extra_columns}"
    lines = [
        header,
        "Gama,Gama,,90,1",
        f"Gama,Gama,2015,,1,Utara,{extra_columns}",
        "Gama,Gama,2016,60",
    ]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    assert command("prepare") == 0
    rows = read_csv_rows(tmp_path / "out" / "dataset_processed")
    assert [(row["tahun"], row["ipm"]) for row in rows] == [
        ("2015", "60.0"),
        ("2016", "60.0"),
        ("", "90.0"),
    ]
    assert (rows[0]["Provinsi"], rows[0]["Kolom 69"]) == ("Utara", "Kolom 69")


def test_external_processed_panel_resolves_columns_by_header(command, tmp_path):
    header = "kemiskinan,geo_name_clean,ipm,tahun,wilayah"
    lines = [header, "9,ALFA,70,2020,Satu", "x,ALFA,75,2020,Dua", "30,GAMA,50,2020,"]
    (tmp_path / "processed.csv").write_text("\n".join(lines))
    assert (
        command(
            "segment",
            "--processed",
            str(tmp_path / "processed.csv"),
            "--palette",
            "green",
            "red",
        )
        == 0
    )
    alfa, gama = read_csv_rows(tmp_path / "out" / "cluster_summary")
    assert list(alfa.values()) == [
        "ALFA",
        "Satu",
        "72.5",
        "75.0",
        "9.0",
        "9.0",
        "5.0",
        "0.0",
        "Klaster 1",
        "green",
    ]
    assert gama["cluster_color"] == "red"


@pytest.mark.parametrize(
    ("panel", "options", "message"),
    [
        (
            PANEL_CSV,
            ["--gaps", "keep", "--incomplete", "error"],
            "1 region(s) have no value at all",
        ),
        (
            PANEL_CSV + "Zeta,Zeta,,1,1\n",
            [],
            "1 row(s) of the processed panel have no year",
        ),
        ("\n".join(PANEL_CSV.splitlines()[:12]), [], "fewer than 4 distinct"),
    ],
    ids=["incomplete", "undated", "too few"],
)
def test_failed_stage_is_reported_and_publishes_no_output(
    command, tmp_path, capsys, panel, options, message
):
    (tmp_path / "panel.csv").write_text(panel)
    assert command("build", *options) == 1
    assert f"error: stage 'segment' failed: {message}" in capsys.readouterr().err
    published = sorted(path.name for path in (tmp_path / "out").glob("[a-z]*"))
    assert published == ["boundary_parts", "dataset_processed", "panel_lines"]


def assert_run_result_matches(result_df, data_dir: str, cte_name: str) -> None:
    """Assert that an end-to-end result matches the profiles, counts and summary statistics of the CTE ``cte_name``."""
    national_mean_exprs = (
        f"(SELECT {two_decimals_sql(f'avg({name})')} FROM {cte_name} WHERE tahun = latest_year)"
        for name in MEASURES
    )
    expected_rows = expected(
        data_dir,
        f"""SELECT p.*, size, size AS points, coalesce(mapped, 0), count(*) OVER (), latest_year, {", ".join(national_mean_exprs)}
        FROM ({build_profiles_sql(cte_name)}) p
        JOIN (SELECT geo_name_clean, count(*) AS size, max(max(tahun)) OVER () AS latest_year FROM {cte_name} GROUP BY 1)
            USING (geo_name_clean)
        LEFT JOIN (SELECT lookup_key, count(*) AS mapped FROM shapes GROUP BY 1) ON lookup_key = geo_name_clean""",
    )
    assert_same_rows(
        result_df.drop("cluster", "cluster_color"),
        [tuple(row.values()) for row in expected_rows],
    )
    assert_valid_tiers(records(result_df))
