"""Test neighbourhood, zone and hotspot queries against a brute-force pairwise comparison of geometries."""

import math
from collections import Counter, defaultdict
from itertools import permutations, product
from statistics import fmean, pstdev

import pytest

from panelspark.columns import REGION_KEY, MEASURES
from panelspark.queries import space
from tests.support import plain
from tests.support.checks import assert_same_rows, expected, read_input_rows
from tests.support.layouts import run_job


@pytest.fixture
def neighbours(data_dir) -> dict[str, set[str]]:
    vertices = defaultdict(set)
    adjacency = defaultdict(set)
    for feature in read_input_rows(data_dir, "boundary_mosaic"):
        properties = plain.as_object(plain.parse_json(feature["properties_json"]))
        key = plain.coerce_name(
            properties.get(
                "name_clean", plain.clean(plain.coerce_name(properties.get("name")))
            )
        )
        vertices[key].update(plain.positions(feature["geometry_json"]))
    for left, right in permutations(vertices, 2):
        if not vertices[left].isdisjoint(vertices[right]):
            adjacency[left].add(right)
    return adjacency


@pytest.fixture
def regions(data_dir) -> dict[str, dict]:
    return {
        row[REGION_KEY]: row
        for row in expected(data_dir, "FROM scored WHERE cluster != 'No Data'")
    }


@pytest.fixture
def figures(data_dir) -> dict[tuple, dict[str, float]]:
    values_by_group = defaultdict(dict)
    for row in expected(data_dir, "FROM figures"):
        values_by_group[row["tahun"], row["measure"]][row[REGION_KEY]] = row["figure"]
    return values_by_group


def test_tier_neighbourhoods(spark, data_dir, neighbours, regions):
    tiers = {key: region["cluster"] for key, region in regions.items()}
    edge_counts = Counter(
        (tiers[key], tiers[other])
        for key in tiers
        for other in neighbours[key]
        if other in tiers
    )
    tier_sizes = Counter(tiers.values())
    expected_rows = []
    for src, dst in product(tier_sizes, repeat=2):
        baseline = (
            edge_counts.total()
            * tier_sizes[src]
            * (tier_sizes[dst] - (src == dst))
            / math.perm(len(tiers), 2)
        )
        observed = edge_counts[src, dst]
        expected_rows.append(
            (
                src,
                dst,
                tier_sizes[src],
                observed,
                baseline,
                observed / baseline if baseline else None,
            )
        )
    assert edge_counts
    assert_same_rows(run_job(space.tier_neighbourhoods, spark, data_dir), expected_rows)


def test_tier_zones(spark, data_dir, neighbours, regions):
    expected_rows, unvisited = [], set(regions)
    while unvisited:
        zone = [unvisited.pop()]
        tier = regions[zone[0]]["cluster"]
        for key in zone:
            new_members = {
                other
                for other in neighbours[key] & unvisited
                if regions[other]["cluster"] == tier
            }
            zone += new_members
            unvisited -= new_members
        means = [
            fmean(regions[key][f"{measure}_mean"] for key in zone)
            for measure in MEASURES
        ]
        expected_rows += [(key, tier, min(zone), len(zone), *means) for key in zone]
    assert max(row[3] for row in expected_rows) > 2
    assert_same_rows(run_job(space.tier_zones, spark, data_dir), expected_rows)


def test_yearly_hotspots(spark, data_dir, neighbours, figures):
    expected_rows = []
    for group, values in figures.items():
        n = len(values)
        mean = fmean(values.values())
        stddev = pstdev(values.values())
        for key in values:
            local_values = [
                values[other] for other in {key} | neighbours[key] if other in values
            ]
            w, z_score = len(local_values), None
            if 1 < w < n and stddev:
                z_score = (
                    (fmean(local_values) - mean)
                    / stddev
                    * math.sqrt(w * (n - 1) / (n - w))
                )
            label = (
                "none"
                if z_score is None or abs(z_score) <= 1.96
                else "high" if z_score > 0 else "low"
            )
            expected_rows.append(
                (key, *group, w - 1, fmean(local_values), z_score, label)
            )
    assert_same_rows(run_job(space.yearly_hotspots, spark, data_dir), expected_rows)


def test_spatial_autocorrelation(spark, data_dir, neighbours, figures):
    expected_rows = []
    for group, values in figures.items():
        mean, stddev = fmean(values.values()), pstdev(values.values())
        scores = {key: (value - mean) / stddev for key, value in values.items()}
        products = [
            scores[key] * scores[other]
            for key in scores
            for other in neighbours[key]
            if other in scores
        ]
        expected_rows.append(
            (
                *group,
                len(scores),
                len(products),
                fmean(products),
                -1 / (len(scores) - 1),
            )
        )
    assert_same_rows(
        run_job(space.spatial_autocorrelation, spark, data_dir), expected_rows
    )


def test_neighbour_gap_estimates(spark, data_dir, neighbours, figures):
    expected_rows = []
    for row, measure in product(expected(data_dir, "FROM yearly"), MEASURES):
        values = figures[row["tahun"], measure]
        nearby = [
            values[other] for other in neighbours[row[REGION_KEY]] if other in values
        ]
        if row[measure] is None:
            expected_rows.append(
                (
                    row[REGION_KEY],
                    row["tahun"],
                    measure,
                    len(nearby),
                    fmean(nearby) if nearby else None,
                )
            )
    assert_same_rows(
        run_job(space.neighbour_gap_estimates, spark, data_dir), expected_rows
    )
