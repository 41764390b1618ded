"""Batch queries that apply panel revisions: corrections, inserts for new years and deletes."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import SOURCE_ORDER, PROFILE_COLUMNS
from panelspark.operators.revisions import (
    summarize_revision_sizes,
    build_version_history,
    get_latest_revisions,
)
from panelspark.operators.tier_changes import compare_releases
from panelspark.operators.weekly_panels import list_revision_weeks, compute_weekly_stats
from panelspark.plans.panel_store import PanelStore, RevisedRegions, refresh_profiles
from panelspark.queries.inputs import QueryInputs
from panelspark.sources.folders import Folder
from panelspark.streaming.replay import split_by_arrival


def panel_revision_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the panel, merge the revision batches into it in arrival order, and return the merged table."""
    inputs = QueryInputs(spark, data_dir)
    store = PanelStore(Folder.for_output(spark, out, "panel"))
    store.load(inputs.panel)
    for version, batch_df in enumerate(
        split_by_arrival(inputs.revisions, "received_at"), start=1
    ):
        store.backfill(version, batch_df)
    return store.rows().select(*inputs.panel.columns, "revision_id")


def panel_revision_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every version of each panel row with its validity period (SCD Type 2), so past releases can be rebuilt."""
    inputs = QueryInputs(spark, data_dir)
    history_df = build_version_history(inputs.panel, inputs.revisions)
    return Folder.for_output(spark, out, "history").publish_table(
        "versions", history_df
    )


def panel_as_of(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the panel's version history and return counts and means as of the end of each week in the feed."""
    inputs = QueryInputs(spark, data_dir)
    history_df = build_version_history(
        inputs.panel, inputs.revisions, inputs.panel.drop(SOURCE_ORDER).columns
    )
    stored_df = Folder.for_output(spark, out, "weekly-panels").publish_table(
        "versions", history_df
    )
    return compute_weekly_stats(
        stored_df, inputs.keys, list_revision_weeks(inputs.revisions)
    )


def revision_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and magnitude per year and measure, to assess how reliable initial values are."""
    inputs = QueryInputs(spark, data_dir)
    return summarize_revision_sizes(
        inputs.panel, get_latest_revisions(inputs.revisions)
    )


def profile_incremental_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the profiles and refresh them incrementally, rewriting only the regions affected by revisions."""
    inputs = QueryInputs(spark, data_dir)
    profiles_df = refresh_profiles(
        Folder.for_output(spark, out, "profiles"),
        inputs.panel,
        inputs.revisions,
        inputs.keys,
    )
    return profiles_df.select(*PROFILE_COLUMNS, "refreshed")


def release_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a release: list the regions that revisions add, remove, move to another tier or give new values."""
    inputs = QueryInputs(spark, data_dir)
    revised = RevisedRegions(inputs.panel, inputs.revisions, inputs.keys)
    before_df, after_df = (
        df.filter("panel_rows IS NOT NULL") for df in (revised.before, revised.after)
    )
    return compare_releases(before_df, after_df, inputs.model)
