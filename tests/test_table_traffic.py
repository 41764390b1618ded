"""Test that reading a stored table shuffles only the rows affected by changes, not the whole snapshot."""

import pytest

from panelspark.operators.skew import MAX_BROADCAST_BYTES_CONF
from panelspark.sources import stored_tables
from tests.support.checks import assert_same_rows, executions, settings

ROW_COUNT = 20_000


@pytest.fixture
def table(spark, folder):
    upsert_table = stored_tables.UpsertTable(folder, ["id"])
    upsert_table.replace(0, spark.range(ROW_COUNT).selectExpr("id", "false AS changed"))
    upsert_table.upsert(
        1, spark.range(0, ROW_COUNT, 100).selectExpr("id", "true AS changed")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MAX_BROADCAST_BYTES_CONF: "1600",
        },
    ):
        yield upsert_table


def test_unchanged_rows_are_not_shuffled(spark, table):
    with executions(spark) as runs:
        assert_same_rows(
            table.read(), [(key, key % 100 == 0) for key in range(ROW_COUNT)]
        )
    assert sum(run.rows_shuffled for run in runs) < ROW_COUNT / 4


def test_unaffected_rows_are_not_shuffled_when_affected_keys_exceed_broadcast_limit(
    spark, table
):
    affected_keys = stored_tables.AffectedKeys(spark.range(0, ROW_COUNT, 50))
    assert not affected_keys.is_small
    with executions(spark) as runs:
        assert_same_rows(
            table.read(touched=affected_keys),
            [(key, key % 100 == 0) for key in range(0, ROW_COUNT, 50)],
        )
    assert sum(run.rows_shuffled for run in runs) < ROW_COUNT / 2
