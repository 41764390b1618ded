"""Test folder publishing, upsert tables, the panel store, version history and incremental profile refresh."""

from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from panelspark.columns import REGION_KEY, PROFILE_COLUMNS, REQUIRED_COLUMNS
from panelspark.errors import PanelError
from panelspark.operators.frames import create_local_df
from panelspark.operators.revisions import (
    apply_revisions,
    snapshot_as_of,
    build_version_history,
    get_latest_revisions,
)
from panelspark.operators.weekly_panels import get_weekly_snapshot
from panelspark.plans.panel_store import PanelStore, refresh_profiles
from panelspark.queries.inputs import QueryInputs
from panelspark.queries.revisions import panel_as_of
from panelspark.queries.revisions_sql import PROFILE_INCREMENTAL_REFRESH
from panelspark.sources.folders import Folder
from panelspark.sources.stored_tables import AffectedKeys, UpsertTable
from panelspark.streaming.replay import split_by_arrival
from tests.support.checks import assert_same_rows, expected, records, run_sql


def test_publish_is_atomic_and_never_overwrites(spark, folder):
    with pytest.raises(InterruptedError), folder.publishing("numbers") as path:
        spark.range(3).write.parquet(path)
        raise InterruptedError
    assert folder.names() == []

    folder.publish_table("numbers", spark.range(2))
    with pytest.raises(PanelError, match="exists already"):
        folder.publish_table("numbers", spark.range(5))
    assert spark.read.parquet(folder.path_of("numbers")).count() == 2


def test_upsert_table_handles_deletes_replays_and_snapshots(spark, folder):
    def make_df(**values):
        return create_local_df(spark, values.items(), "key string, value int")

    table = UpsertTable(folder, ["key"], max_changes=3)
    table.replace(0, make_df(a=1, b=2, c=3))
    for version, change in enumerate(
        [{"a": 10, "b": None}, {"b": 20, "c": None}, {"d": 4}, {"a": None}], start=1
    ):
        table.upsert(version, make_df(**change), removed=col("value").isNull())
        table.upsert(version, make_df(replayed=0))

    reopened = UpsertTable(folder, ["key"])
    assert [
        dict(reopened.read(version).collect()) for version in (None, 3, 2, 1, 0)
    ] == [
        {"b": 20, "d": 4},
        {"a": 10, "b": 20, "d": 4},
        {"a": 10, "b": 20},
        {"a": 10, "c": 3},
        {"a": 1, "b": 2, "c": 3},
    ]
    assert folder.has("snapshot-0000000003")


def test_compacts_small_changes_without_rewriting_large_snapshot(spark, folder):
    table = UpsertTable(folder, ["id"], max_changes=2)
    table.replace(0, spark.range(100).withColumn("value", lit(0)))
    for version in (1, 2, 3):
        table.upsert(
            version,
            spark.range(version, 5).withColumn("value", lit(version)),
            removed=col("id") == 2,
        )
    assert [name for name in folder.names() if name.startswith("snapshot")] == [
        "snapshot-0000000000"
    ]

    expired = [path.rpartition("/")[2] for path in table.superseded(3)]
    assert expired == ["changes-0000000001", "changes-0000000002", "merged-0000000002"]
    assert not any(
        name in path for name in expired for path in table.read().inputFiles()
    )
    assert table.read().count() == 99
    assert dict(table.read(touched=AffectedKeys(spark.range(6))).collect()) == {
        0: 0,
        1: 1,
        3: 3,
        4: 3,
        5: 0,
    }


def test_scratch_folder_is_deleted_on_failure(spark):
    with pytest.raises(InterruptedError), Folder.scratch(spark, "trial") as scratch:
        scratch.publish_json("note.json", 1)
        raise InterruptedError
    assert not scratch.has("note.json")


@pytest.mark.parametrize("apply", [PanelStore.merge, PanelStore.backfill])
def test_out_of_order_replayed_and_retried_merges_produce_same_panel(
    spark, awkward_dir, folder, apply
):
    inputs = QueryInputs(spark, awkward_dir)
    store = PanelStore(folder)
    early_df, late_df = split_by_arrival(inputs.revisions, "issued_at", 2)
    store.load(inputs.panel)
    apply(store, 1, late_df)

    rows_before_failure = records(store.rows())
    upserts_df = early_df.filter("change_kind = 'upsert' AND tahun > 0")
    failing_df = upserts_df.withColumn(
        "catatan", raise_error("lost the disk").cast("string")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        apply(store, 2, failing_df)
    assert_same_rows(PanelStore(folder).rows(), rows_before_failure)

    apply(store, 2, early_df)
    apply(store, 3, inputs.revisions)
    assert store.table.changes(3).isEmpty()
    assert_same_rows(
        store.rows().select(*inputs.panel.columns, "revision_id"),
        expected(awkward_dir, "FROM merged"),
    )
    invalid_ids_sql = "SELECT revision_id FROM panel_revisions EXCEPT SELECT revision_id FROM valid_revisions"
    invalid_ids = expected(awkward_dir, invalid_ids_sql)
    assert_same_rows(
        store.quarantine.read().filter("version = 3").select("revision_id"), invalid_ids
    )
    assert_same_rows(
        store.quarantine.read().select("reason").distinct(),
        [("missing_year",), ("unknown_change_kind",)],
    )


def test_version_history_rebuilds_point_in_time_snapshot(spark, awkward_dir):
    inputs = QueryInputs(spark, awkward_dir)
    as_of = lit(datetime(2026, 1, 7, 6, tzinfo=UTC))
    expected_df = apply_revisions(
        inputs.panel,
        get_latest_revisions(inputs.revisions.filter(col("issued_at") <= as_of)),
    )
    columns = ["src_order", "revision_id", *REQUIRED_COLUMNS]
    snapshot_df = snapshot_as_of(
        build_version_history(inputs.panel, inputs.revisions), as_of
    )
    assert_same_rows(snapshot_df.select(columns), records(expected_df.select(columns)))


def test_stored_weekly_versions_rebuild_full_snapshots(spark, awkward_dir, folder):
    panel_as_of(spark, awkward_dir, folder.path)
    versions_df = spark.read.parquet(folder.path_of("versions"))
    assert_same_rows(
        get_weekly_snapshot(versions_df, date(2026, 1, 5)),
        expected(awkward_dir, "FROM merged"),
    )
    assert (
        get_weekly_snapshot(versions_df, date(2025, 12, 29))
        .filter("revision_id IS NULL")
        .count()
        == 600
    )


def test_incremental_refresh_writes_only_affected_keys_and_handles_new_revisions(
    spark, awkward_dir, folder
):
    inputs = QueryInputs(spark, awkward_dir)
    expected_table = run_sql(awkward_dir, PROFILE_INCREMENTAL_REFRESH)
    early_df = inputs.revisions.filter("issued_at < timestamp '2026-01-06 00:00:00Z'")
    profiles_df = refresh_profiles(folder, inputs.panel, early_df, inputs.keys)
    assert_same_rows(
        UpsertTable(folder, [REGION_KEY]).changes(1),
        records(profiles_df.filter("refreshed")),
    )
    assert not profiles_df.filter("NOT refreshed").isEmpty()
    for version in (2, 3):
        profiles_df = refresh_profiles(
            folder, inputs.panel, inputs.revisions, inputs.keys, version
        )
        assert_same_rows(
            profiles_df.select(*PROFILE_COLUMNS),
            expected_table.drop_columns("refreshed").to_pylist(),
        )
