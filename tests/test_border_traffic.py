"""Test that shuffle volume scales with the number of neighbour pairs, not with pairs times years."""

from statistics import fmean

import pytest

from panelspark.columns import REGION_KEY
from panelspark.operators.neighbours import (
    NEIGHBOUR,
    autocorrelation,
    estimates_from_neighbours,
    hot_spots,
)
from tests.support.checks import assert_same_rows, executions, settings

REGIONS, YEARS = 200, 20
REACH = 10


@pytest.fixture
def star(spark):
    """Return yearly values and neighbour pairs for a star graph in which all other regions border only region 0."""
    yearly_df = spark.range(REGIONS * YEARS, numPartitions=4).selectExpr(
        f"string(id div {YEARS}) AS {REGION_KEY}",
        f"int(id % {YEARS}) AS tahun",
        "double(id) ipm",
        "double(NULL) kemiskinan",
    )
    symmetric_pairs_expr = (
        f"stack(2, '0', string(id), string(id), '0') AS ({REGION_KEY}, {NEIGHBOUR})"
    )
    return yearly_df, spark.range(1, REGIONS).selectExpr(symmetric_pairs_expr)


@pytest.mark.usefixtures("as_if_large")
def test_local_mean_of_high_degree_region_includes_all_neighbours(star):
    actual_df = (
        hot_spots(*star)
        .filter("tahun = 0")
        .select(REGION_KEY, "neighbours", "local_mean")
    )
    hub_row = ("0", REGIONS - 1, fmean(range(0, REGIONS * YEARS, YEARS)))
    assert_same_rows(
        actual_df,
        [hub_row, *((str(key), 1, key * YEARS / 2) for key in range(1, REGIONS))],
    )


@pytest.mark.parametrize(
    "operator", [hot_spots, estimates_from_neighbours, autocorrelation]
)
def test_time_series_are_shuffled_per_region_not_per_year(spark, star, operator):
    with executions(spark) as runs:
        assert operator(*star).collect()
    assert sum(run.rows_shuffled for run in runs) < REGIONS * YEARS


@pytest.fixture
def ring(spark):
    """Yield random yearly values with one null, and neighbour pairs for regions within ``REACH`` on a ring."""
    yearly_df = spark.range(REGIONS * YEARS, numPartitions=4).selectExpr(
        f"string(id div {YEARS}) AS {REGION_KEY}",
        f"int(id % {YEARS}) AS tahun",
        f"CASE WHEN id = 0 THEN NULL WHEN id % {YEARS} = 0 THEN 7D ELSE rand(1) END AS ipm",
        "rand(2) AS kemiskinan",
    )
    offsets_df = (
        spark.range(REGIONS)
        .selectExpr("id", f"explode(sequence(-{REACH}, {REACH})) AS step")
        .filter("step != 0")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield yearly_df, offsets_df.selectExpr(
            f"string(id) AS {REGION_KEY}",
            f"string(pmod(id + step, {REGIONS})) AS {NEIGHBOUR}",
        )


def test_neighbour_imputation_shuffles_only_years_with_missing_values(spark, ring):
    with executions(spark) as runs:
        assert_same_rows(
            estimates_from_neighbours(*ring), [("0", 0, "ipm", 2 * REACH, 7.0)]
        )
    full_shuffle_bytes = REGIONS * 2 * REACH * YEARS * 16
    assert sum(run.bytes_shuffled for run in runs) < full_shuffle_bytes / 2


def test_autocorrelation_shuffles_each_neighbour_pair_in_one_direction(spark, ring):
    link_count = REGIONS * 2 * REACH
    with executions(spark) as runs:
        actual = autocorrelation(*ring).collect()
    assert sorted(row["links"] for row in actual) == [link_count - 4 * REACH] + [
        link_count
    ] * (2 * YEARS - 1)
    assert sum(run.rows_shuffled for run in runs) < 1.5 * link_count
