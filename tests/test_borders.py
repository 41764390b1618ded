"""Test that finding neighbour pairs shuffles each polygon vertex only once."""

import json

from panelspark.operators.frames import create_local_df
from panelspark.operators.neighbours import find_neighbour_pairs
from tests.support.checks import assert_same_rows, executions, settings


def test_vertices_are_shuffled_once_and_signed_zeros_match(spark):
    def make_feature(name: str | None, ring: list) -> tuple[str, str]:
        return json.dumps({"name": name}), json.dumps(
            {"type": "Polygon", "coordinates": [ring]}
        )

    long_ring = [[0.0, lat] for lat in range(80)]
    rows = [
        make_feature("A", long_ring),
        make_feature("B", [[-0.0, 1]]),
        make_feature("B", [[-0.0, 1]]),
        make_feature(None, [[0.0, 1]]),
    ]
    features_df = create_local_df(
        spark,
        [*rows, make_feature("C", [[5, 5]])],
        "properties_json string, geometry_json string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), executions(
        spark
    ) as runs:
        assert_same_rows(find_neighbour_pairs(features_df), [("A", "B"), ("B", "A")])
    assert sum(run.rows_shuffled for run in runs) < 100
