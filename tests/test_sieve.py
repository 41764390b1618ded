"""Test that the bitmap join filter keeps unmatched rows out of the shuffle without changing results."""

import pytest

from panelspark.operators.revisions import apply_revisions
from panelspark.operators.skew import MAX_BROADCAST_BYTES_CONF, BitmapJoinFilter
from tests.support.checks import assert_same_rows, executions, settings


@pytest.mark.parametrize(
    ("limit", "kind"),
    [("0", "bigint"), ("16", "bigint"), ("9000", "bigint"), ("9000", "int")],
)
def test_bitmap_filter_matches_anti_join_at_any_size(spark, limit, kind):
    df = spark.range(600).selectExpr("nullif(id % 300 - 100, 7) AS id")
    lookup_df = spark.range(-70, 200, 7).selectExpr(f"{kind}(nullif(id, 0)) AS id")
    with settings(spark, {MAX_BROADCAST_BYTES_CONF: limit}):
        assert_same_rows(
            BitmapJoinFilter(lookup_df, ["id"]).without_partner(df),
            df.join(lookup_df, "id", "left_anti").collect(),
        )


def test_unrevised_rows_are_not_shuffled(spark):
    panel_df = spark.range(10_000).selectExpr(
        "id AS src_order", "1D AS ipm", "2D AS kemiskinan"
    )
    latest_revisions_df = spark.range(0, 10_000, 100).selectExpr(
        "id AS src_order", "true AS deleted"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), executions(
        spark
    ) as runs:
        assert apply_revisions(panel_df, latest_revisions_df).count() == 9900
    assert sum(run.rows_shuffled for run in runs) < 1000
