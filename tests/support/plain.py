"""Single-machine reference implementations of jobs that cannot be expressed in SQL. They favour clarity over speed."""

import json
import math
import re

import numpy as np

from panelspark.columns import MEASURES, REQUIRED_COLUMNS

NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
}


def clean(name: str | None) -> str | None:
    if name is None:
        return None
    words = name.upper().split()
    return " ".join(
        words[1:]
        if len(words) > 1 and words[0] in ("KABUPATEN", "KAB", "KAB.", "KOTA")
        else words
    )


def number(text: str | None) -> float | None:
    if text is None or not set(text) <= set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def split_cells(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                cells[-1] += char
        elif char == ",":
            cells.append("")
            state = "start"
        elif char == '"' and state != "bare":
            cells[-1] += '"' * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "bare"
    return None if state == "quoted" else cells


def read_csv_file(text: str | None) -> tuple[str, list[dict]]:
    """Return the file status and, for each data line, its line number, parse error (if any) and values."""
    if not text:
        return "empty", []
    header_line, *data_lines = re.split(
        "\r?\n", text.removeprefix("\N{BYTE ORDER MARK}")
    )
    header = split_cells(header_line)
    if header is None or not set(REQUIRED_COLUMNS) <= set(header):
        return "bad_header", []
    return "ok", [
        {"line_no": i, **_parse_line(header, line)}
        for i, line in enumerate(data_lines, start=2)
        if line
    ]


def read_raw_csv(text: str | None) -> tuple[str, list[dict]]:
    """Parse a CSV file in strict mode and return its status and records. Invalid files return no records."""
    if not text:
        return "empty", []
    header, rows, buffer = None, [], ""
    for line, line_ending in re.findall(
        "(?s)(.*?)(\r?\n|\\Z)", text.removeprefix("\N{BYTE ORDER MARK}")
    ):
        buffer += line
        cells = split_cells(buffer)
        if cells is None and line_ending and split_cells(buffer + '"') is not None:
            buffer += line_ending
            continue
        if cells is None:
            return "bad_quote", []
        if header is None:
            header = cells
            if not set(REQUIRED_COLUMNS) <= set(header):
                return "bad_header", []
        elif len(cells) > len(header):
            return "too_wide", []
        elif buffer:
            rows.append(_values(header, cells))
        buffer = ""
    return "ok", rows


def positions(geometry_json: str | None) -> list[tuple[float, float]]:
    geometry = as_object(parse_json(geometry_json))
    coordinates = geometry.get("coordinates") or []
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
        geometry.get("type"), []
    )
    return [
        (float(lon), float(lat))
        for rings in polygons
        for ring in rings
        for lon, lat, *_ in ring
    ]


def accepted_lines(files: list[dict]) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            **{name: line[name] for name in ("line_no", *REQUIRED_COLUMNS)},
        }
        for file in files
        for line in read_csv_file(file["file_text"])[1]
        if line["fault"] is None
    ]


def parse_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def canonical(value: object) -> str:
    """Serialize a value to canonical JSON for comparison, keeping 7 and 7.0 distinct."""
    return json.dumps(value, sort_keys=True)


def as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def coerce_name(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def read_collection(text: str | None) -> dict | None:
    document = as_object(parse_json(text))
    return document if isinstance(document.get("features"), list) else None


def extract_features(files: list[dict]) -> list[tuple[int, int, dict]]:
    return [
        (file["file_id"], index, element)
        for file in files
        for index, element in enumerate(
            (read_collection(file["file_text"]) or {}).get("features", []), start=1
        )
        if isinstance(element, dict)
    ]


def bounded_edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, capped at ``max_distance + 1``."""
    prefix_len = next(
        (
            i
            for i, pair in enumerate(zip(left, right, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    if prefix_len is None or abs(len(left) - len(right)) > max_distance:
        return min(abs(len(left) - len(right)), max_distance + 1)
    if max_distance == 0:
        return 1
    edit_offsets = ((1, 0), (0, 1), (1, 1))
    return 1 + min(
        bounded_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_distance - 1
        )
        for a, b in edit_offsets
    )


def matrix(rows: list[dict], columns: tuple[str, ...]) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], float)


def z_scores(points: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = points if reference is None else reference
    return (points - reference.mean(axis=0)) / np.where(
        reference.std(axis=0) > 1e-12, reference.std(axis=0), np.inf
    )


def pairwise_squared_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return sum(
        (points[:, None, axis] - other_points[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final labels and centroids. Empty clusters keep their centroid."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, pairwise_squared_distances(
            points, centroids
        ).argmin(axis=1)
        means = {
            label: points[labels == label].mean(axis=0) for label in np.unique(labels)
        }
        centroids = np.array(
            [means.get(label, centroid) for label, centroid in enumerate(centroids)]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = pairwise_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        costs.append(kmeans_cost(points, run_lloyd(points, centroids)[0]))
    return min(costs)


def compute_silhouettes(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's silhouette score and next-best cluster, using pairwise squared distances."""
    sq_distances = pairwise_squared_distances(points, points)
    cluster_ids = np.unique(labels)
    is_member = labels[:, None] == cluster_ids
    counts_excluding_self = is_member.sum(axis=0) - is_member
    mean_distances = (sq_distances @ is_member) / counts_excluding_self.clip(1)
    intra_cluster = mean_distances[is_member]
    inter_cluster = np.where(is_member, np.inf, mean_distances)
    scores = (inter_cluster.min(axis=1) - intra_cluster) / np.maximum(
        inter_cluster.min(axis=1), intra_cluster
    )
    return (
        np.where(counts_excluding_self[is_member] > 0, scores, 0.0),
        cluster_ids[inter_cluster.argmin(axis=1)],
    )


def _parse_line(header: list[str], line: str) -> dict:
    cells = split_cells(line)
    if cells is None or len(cells) > len(header):
        return {"fault": "malformed"}
    cells = [None if cell in NULL_TOKENS else cell for cell in cells] + [None] * len(
        header
    )
    raw_values = {name: cells[header.index(name)] for name in REQUIRED_COLUMNS}
    year = number(raw_values["tahun"])
    if year is None or not year.is_integer() or not -(2**31) <= year < 2**31:
        return {"fault": "bad_year"}
    unparseable_count = sum(
        raw_values[name] not in (None, "-") and number(raw_values[name]) is None
        for name in MEASURES
    )
    measures = {name: number(raw_values[name]) for name in MEASURES}
    return {
        "fault": None,
        "unreadable": unparseable_count,
        **raw_values,
        "tahun": int(year),
        **measures,
    }


def _values(header: list[str], cells: list[str]) -> dict:
    cells = [None if cell in NULL_TOKENS else cell for cell in cells] + [None] * len(
        header
    )
    raw_values = {name: cells[header.index(name)] for name in REQUIRED_COLUMNS}
    year = number(raw_values["tahun"])
    year = (
        int(year)
        if year is not None and year.is_integer() and -(2**31) <= year < 2**31
        else None
    )
    return (
        raw_values
        | {"tahun": year}
        | {name: number(raw_values[name]) for name in MEASURES}
    )
