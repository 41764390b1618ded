"""Small input tables covering edge cases. All names, values and malformed text are synthetic.

The data is skewed: one hot key accounts for a third of the panel and many of the boundary features, and one row
receives a third of the revisions.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.columns import FEATURE_COLUMNS
from panelspark.operators.tier_model import SCALE_COLUMNS

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_VALUE_FIELDS = {
    "wilayah": _TEXT,
    "geo_name": _TEXT,
    "tahun": pa.int32(),
    "ipm": _DOUBLE,
    "kemiskinan": _DOUBLE,
    "provinsi": _TEXT,
    "catatan": _TEXT,
}
_FEED_FIELDS = {
    "revision_id": _LONG,
    "src_order": _LONG,
    "change_kind": _TEXT,
    "issued_at": _TIME,
    "received_at": _TIME,
}
_DELIVERY_FIELDS = {"file_id": _LONG, "file_name": _TEXT, "file_text": _TEXT}
_BOUNDARY_FIELDS = {
    "feature_pos": _LONG,
    "properties_json": _TEXT,
    "geometry_json": _TEXT,
}
SCHEMAS = {
    "region_panel": {"src_order": _LONG, **_VALUE_FIELDS},
    "boundary_features": _BOUNDARY_FIELDS,
    "boundary_mosaic": _BOUNDARY_FIELDS,
    "panel_revisions": _FEED_FIELDS | _VALUE_FIELDS,
    "panel_files": _DELIVERY_FIELDS,
    "boundary_files": _DELIVERY_FIELDS,
    "tier_model": {
        "cluster_raw": _LONG,
        **dict.fromkeys(FEATURE_COLUMNS + SCALE_COLUMNS, _DOUBLE),
    },
}

YEARS = (2015, 2016, 2017, 2019, 2020, 2024)
HEAVY = "Kota Raya"
REGULAR_NAMES = [
    f"{prefix}{suffix}"
    for prefix in ("Ba", "Cira", "Dumo", "Fenu", "Galo", "Hi")
    for suffix in "klmnprs"
]
EDGE_CASE_NAMES = [
    "Kabupaten Kota Baru",
    "Kota",
    "Kab.Alfa",
    "12",
    "NA",
    "-",
    'Koma, "Kutip"',
    "Back\\slash",
    "Stra\N{LATIN SMALL LETTER SHARP S}e",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Nol\N{ZERO WIDTH SPACE}Lebar",
    "\N{GRINNING FACE} Ria",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}ona",
    "Panjang " * 30,
]
UNMATCHED_NAMES = [
    *(None, "", " \t", "Tanpa Bentuk"),
    *("Cirakk", "Dmuok", "X", "Lama Satu", "Lama Ganda", "Ria", "Panjang " * 29),
]
EDGE_CASE_PROPERTIES = [
    None,
    "",
    "null",
    "[]",
    '"Bak"',
    '{"name": "Terpotong"',
    '{"name": "Tanpa Bentuk"} x',
    "{'name': 'Tanpa Bentuk'}",
    "{}",
    '{"name": null}',
    '{"name": " "}',
    '{"name": 12}',
    '{"name": 13.0, "luas": 7.0, "nol": -0.0}',
    '{"name": true}',
    '{"Name": "Tanpa Bentuk", "tag.peta": ["\\u00e9", 0], "sumber": {"name": "Tanpa Bentuk"}}',
    '{"name": "Tanpa Bentuk", "kode": 1, "name": "Tanpa Data", "kode": "01"}',
    '{"n\\u0061me": "B\\u0061l", "alt_name": null, "cluster": "lama", "ipm_mean": "-"}',
    '{"name": "Bam", "name_clean": "BAK"}',
    '{"name": "Ban", "name_clean": null}',
    '{"name": "Bap", "name_clean": "Kota Bap"}',
    '{"name": "Bar", "alt_name": "Kab. Lama Satu", "name_clean": 12}',
    '{"name": "Bar", "alt_name": "Lama Ganda"}',
    '{"name": "Bas", "alt_name": "Lama Ganda", "catatan": "7.0 \\" 8.0"}',
    '{"alt_name": "X"}',
]
GEOMETRIES = [
    None,
    '{"type":"Polygon","coordinates":[[[0,0],[1.0,0],[1,1.50],[0,0]]]}',
    '{\n "type": "MultiPolygon",\n "coordinates": [[[[2e1,-0.123456789012345],[3,0],[3,1]]]]\n}',
]
EDGE_CASE_CSV_FILES = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "\nwilayah,geo_name,tahun,ipm,kemiskinan\n",
    "wilayah;geo_name;tahun;ipm;kemiskinan\nBak;Bak;2015;1;2\n",
    '"wilayah,geo_name,tahun,ipm,kemiskinan\n',
    "wilayah,geo_name,Tahun,ipm,kemiskinan\nBak,Bak,2015,1,2\n",
    "wilayah,geo_name,tahun,ipm,kemiskinan",
    "ipm,tahun,geo_name,ipm,wilayah,kemiskinan,,Kode Pos,series_pos\r\n61,2016,Bak,99,Bak,12,a,b,c\r\n\r\n62,2017\r\n",
    "\n".join(
        [
            '\N{BYTE ORDER MARK}"wilayah","geo_name","tahun","ipm","kemiskinan"',
            '"Bal, ""Tua""", Kab. Bal ,2019.0,"7,5",12%',
            'B"al,Bal,2.02e3, 7. ,.5',
            '"NA","",+2016,-,1d',
            "None,Bal,2017,inf,1e999",
            "Bal,Bal,2024,N/A,+1E1",
            "Bal\rBaru,Bal,2015,\t7,\N{ARABIC-INDIC DIGIT SEVEN}",
            "",
            " ",
            '"Bal,Bal,2015,1,2',
            '"Bal"x,Bal,2015,1,2',
            '"Bal" ,Bal,2015,1,2',
            "Bal,Bal,2015,1,2,",
            "Bal,Bal,2015.5,1,2",
            "Bal,Bal,2147483648,1,2",
            "Bal,Bal,,1,2",
            "wilayah,geo_name,tahun,ipm,kemiskinan",
        ]
    ),
]
EDGE_CASE_COLLECTIONS = [
    None,
    "",
    "[]",
    '{"features": {}}',
    '{"features": "[]"}',
    '{"type": "FeatureCollection"}',
    '{"features": [{"properties": {"name": "Terpotong"}}',
    '{"features": []} {"features": []}',
    '{"features": [{"luas": NaN}]}',
    '{"features": []}',
    '{"features":1,"features":[null, 7.0, "{}", [{}], {}, {"properties":null}, {"properties":[1],"geometry":3}]}',
    '{"features": [{"geometry": {"type": 5}, "properties": {"name": 123456789012345678901234567890}}], "n": "\\u00e9"}',
]


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet, leaving those with no rows supplied empty."""
    for table_name, fields in SCHEMAS.items():
        records = [
            dict(zip(fields, row, strict=False)) for row in rows.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    values = [_values(rng) for _ in range(600)]
    src_orders = [-(2**62), 2**62, *rng.sample(range(-1000, 10**6), len(values) - 2)]
    properties = _generate_properties(rng)
    return {
        "region_panel": [
            (src_order, *row)
            for src_order, row in zip(
                src_orders, values[:-10] + values[:10], strict=True
            )
        ],
        "boundary_features": [
            (3 * i - 5, text, rng.choice(GEOMETRIES))
            for i, text in enumerate(properties)
        ],
        "boundary_mosaic": _generate_mosaic(random.Random(seed), properties),
        "panel_revisions": _generate_revisions(rng, src_orders, values),
        "panel_files": _to_delivery_rows(
            EDGE_CASE_CSV_FILES + [_to_csv(values[i::4]) for i in (0, 1, 2, 3, 3, 3)]
        ),
        "boundary_files": _to_delivery_rows(
            EDGE_CASE_COLLECTIONS
            + [_to_feature_collection(properties[i::3]) for i in (0, 1, 2, 2)]
        ),
        "tier_model": [
            (9, 80.0, 6.0, 3.0, -1.0, 8.0, 7.0, 9.0, 0.0),
            (-2, 55.0, 30.0, 0.0, 0.0, 8.0, 7.0, 9.0, 9.0),
            (4, 68.0, 14.0, 5.0, -4.0, 9.0, 6.0, 8.0, 7.0),
            (7, 68.0, 14.0, 5.0, -4.0, 9.0, 6.0, 8.0, 7.0),
            (5, 70.0, 20.0, -9.0, 6.0, 8.0, 7.0, 9.0, 9.0),
        ],
    }


def _values(rng: random.Random) -> tuple:
    name = (
        HEAVY
        if rng.random() < 1 / 3
        else rng.choice(REGULAR_NAMES + EDGE_CASE_NAMES + UNMATCHED_NAMES)
    )
    raw_name = name
    if name in REGULAR_NAMES:
        prefix = rng.choice(
            [
                "",
                "Kota ",
                "Kabupaten ",
                "KAB\t",
                " kab.\N{NO-BREAK SPACE}\n",
                "\x1fKOTA  ",
            ]
        )
        raw_name = prefix + rng.choice([name, name.lower(), name + " "])

    def generate_measure(
        low: float, high: float, always_missing_for: tuple[str, ...]
    ) -> float | None:
        if name in always_missing_for or rng.random() < (0.7 if name == HEAVY else 0.2):
            return rng.choice([None, None, float("nan"), float("inf"), float("-inf")])
        return rng.choice(
            [round(rng.uniform(low, high), 3)] * 6 + [low + 2.675, 0.0, high]
        )

    return (
        rng.choice([raw_name] * 6 + [None, "", "NA", " Lain\r\n"]),
        raw_name,
        rng.choice(YEARS),
        generate_measure(40, 90.0, ("Hik", "Hil")),
        generate_measure(-1, 40.0, ("Hil", "Him")),
        rng.choice(["Utara"] * 6 + ["Selatan"] * 4 + ["utara", "", None]),
        rng.choice(
            [None] * 5 + ["", "-", 'a "b", c\\', "satu\r\ndua\rtiga\n", " #", "\0"]
        ),
    )


def _generate_properties(rng: random.Random) -> list[str | None]:
    names = REGULAR_NAMES + EDGE_CASE_NAMES + [HEAVY] * 40
    alias_chain = [f"Rantai {i}" for i in rng.sample(range(100), 25)] + ["Galok"]
    alias_pairs = [
        *pairwise(alias_chain),
        ("Putar A", "Putar B"),
        ("Putar B", "Putar A"),
    ]
    alias_pairs += [(HEAVY, f"Distrik {i}") for i in range(20)]
    valid_props = [{"name": name} for name in names] + [
        {"name": name, "alt_name": alias} for name, alias in alias_pairs
    ]
    texts = [
        json.dumps(props, ensure_ascii=rng.random() < 0.5) for props in valid_props
    ] + EDGE_CASE_PROPERTIES
    return rng.sample(texts, len(texts))


def _generate_mosaic(rng: random.Random, properties: list[str | None]) -> list[tuple]:
    """Generate grid squares in varied GeoJSON encodings, plus some duplicates and a few unusable geometries."""

    def make_square(index: int) -> str:
        x, y = divmod(index, 12)
        ring = [
            [x - 1, y],
            [float(x), y, 7],
            [x, y + 1],
            [-(1.0 - x), y + 1],
            [x - 1, y],
        ]
        geometries = [
            {"type": "Polygon", "coordinates": [ring]},
            {"coordinates": [[], [ring]], "type": "MultiPolygon"},
        ]
        return json.dumps(rng.choice(geometries), indent=rng.choice([None, 1]))

    bad_geometries = [
        None,
        make_square(3)[:-1],
        make_square(4) + "x",
        '{"type":"Point","coordinates":[1,1]}',
        '{"type":"Polygon"}',
    ]
    features = [(text, make_square(i)) for i, text in enumerate(properties)]
    features += features[:20] + [
        (json.dumps({"name": REGULAR_NAMES[i]}), text)
        for i, text in enumerate(bad_geometries)
    ]
    return [(2 * i, *feature) for i, feature in enumerate(features)]


def _generate_revisions(
    rng: random.Random, src_orders: list[int], values: list[tuple]
) -> list[tuple]:
    start = datetime(2026, 1, 5, tzinfo=UTC)
    revisions = []
    target_keys = src_orders[:60] + list(range(2 * 10**6, 2 * 10**6 + 20))
    changes = [
        (
            src_orders[5] if rng.random() < 1 / 3 else rng.choice(target_keys),
            rng.choice(["upsert"] * 7 + ["delete"] * 3 + ["Upsert", None]),
            _values(rng),
        )
        for _ in range(200)
    ]
    changes.append((src_orders[7], "upsert", ("Bak", "Bak", None, 1.0, 1.0)))
    changes.append((-5000, "upsert", ("Baru", "Tanpa Data", 2025, 70.0, 9.0)))
    changes += [
        (src_order, "delete", ())
        for src_order, row in zip(src_orders, values, strict=True)
        if row[1] == "Kab.Alfa"
    ]
    for revision_id, (src_order, change_kind, row) in enumerate(changes):
        issued_at = start + timedelta(hours=rng.randrange(0, 120, 6))
        delay = timedelta(seconds=rng.choice([60, 86_400, 86_400.000001, 9 * 86_400]))
        revisions.append(
            (revision_id, src_order, change_kind, issued_at, issued_at + delay, *row)
        )
    return revisions + rng.choices(revisions, k=20) + revisions[:1] * 30


def _to_csv(rows: list[tuple]) -> str:
    def format_cell(value: object) -> str:
        return (
            ""
            if value is None
            else '"' + " ".join(str(value).replace('"', '""').splitlines()) + '"'
        )

    return "\r\n".join(
        [",".join(_VALUE_FIELDS), *(",".join(map(format_cell, row)) for row in rows)]
    )


def _to_feature_collection(properties: list[str | None]) -> str:
    json_objects = [
        text
        for text in properties
        if text and text.startswith('{"') and text.endswith("}")
    ]
    features = (
        f'{{"type": "Feature", "id": {i}, "properties": {text}, "geometry": {GEOMETRIES[i % 3] or "null"}}}'
        for i, text in enumerate(json_objects)
    )
    return f'{{"type": "FeatureCollection", "bbox": [0.0, 1],\n"features": [{", ".join(features)}], "crs": null}}'


def _to_delivery_rows(texts: list[str | None]) -> list[tuple]:
    return [(2**40 + 7 * i, f"file-{i % 9}", text) for i, text in enumerate(texts)]
