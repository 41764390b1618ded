"""Validate panel revisions, resolve the latest one per row and build the version history.

A revision upserts or deletes the whole row identified by ``src_order``. The latest ``issued_at`` takes
precedence, with ties broken by the highest ``revision_id``, so results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from panelspark.columns import SOURCE_ORDER, MEASURES, REQUIRED_COLUMNS, YEAR
from panelspark.functions.numbers import finite_or_null
from panelspark.operators.frames import unpivot_cases
from panelspark.operators.skew import BitmapJoinFilter, split_skewed_groups
from panelspark.session import checkpoint

VERSION_COLUMNS = ("issued_at", "revision_id")
_FEED_COLUMNS = (SOURCE_ORDER, *VERSION_COLUMNS, "change_kind", "received_at")


def is_delete() -> Column:
    """Return whether the revision is a valid delete. Never null."""
    return col("change_kind").eqNullSafe("delete")


def is_upsert() -> Column:
    """Return whether the revision is a valid upsert, which requires a year. Never null."""
    return col("change_kind").eqNullSafe("upsert") & col(YEAR).isNotNull()


def invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that cannot be applied, deduplicated and with a ``reason`` column."""
    reason = when(col("change_kind") == "upsert", "missing_year").otherwise(
        "unknown_change_kind"
    )
    return (
        revisions.filter(~is_delete() & ~is_upsert())
        .distinct()
        .withColumn("reason", reason)
    )


def get_baseline_versions(panel: DataFrame) -> DataFrame:
    """Return the panel rows in the ``get_latest_revisions`` schema, as versions that predate all revisions."""
    return panel.withColumns(
        {name: finite_or_null(col(name)) for name in MEASURES}
    ).select(
        SOURCE_ORDER,
        lit(None).cast("bigint").alias("revision_id"),
        lit(None).cast("timestamp").alias("issued_at"),
        lit(False).alias("deleted"),
        *panel.drop(SOURCE_ORDER).columns,
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per ``src_order``. Deletes are flagged ``deleted`` and have null values."""
    versions = _get_valid_versions(revisions)
    latest = max_by(
        struct(*versions.drop(SOURCE_ORDER).columns), struct(*VERSION_COLUMNS)
    )
    return (
        versions.groupBy(SOURCE_ORDER)
        .agg(latest.alias("newest"))
        .select(SOURCE_ORDER, "newest.*")
    )


def filter_newer_revisions(
    latest_revisions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Keep revisions newer than the stored version of their row. Stored tombstones stop stale upserts from undoing deletes."""
    stored_revisions = stored_versions.filter(col("revision_id").isNotNull()).select(
        SOURCE_ORDER, struct(*VERSION_COLUMNS).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
    return (
        latest_revisions.join(stored_revisions, SOURCE_ORDER, "left")
        .filter(is_newer)
        .drop("_stored")
    )


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out deleted versions and drop the ``deleted`` flag."""
    return versions.filter(~col("deleted")).drop("deleted")


def apply_revisions(panel: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_revisions`` into the panel. Unrevised rows have a null ``revision_id``."""
    unrevised_df = BitmapJoinFilter(latest_revisions, [SOURCE_ORDER]).without_partner(
        get_baseline_versions(panel)
    )
    return drop_tombstones(
        unrevised_df.unionByName(latest_revisions, allowMissingColumns=True)
    )


def summarize_revision_sizes(
    panel: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Summarize how the latest revisions changed the panel's values, by originally reported year and measure.

    A value is ``supplied`` (null to non-null), ``withdrawn`` (non-null to null) or ``corrected``. A
    ``mean_correction`` far from 0 indicates bias in the initial reports.
    """
    final_df = latest_revisions.select(
        SOURCE_ORDER, *(col(name).alias(f"{name}_final") for name in MEASURES)
    )
    cases = {
        name: {"first": col(name), "final": col(f"{name}_final")} for name in MEASURES
    }
    value_pairs = unpivot_cases(
        get_baseline_versions(panel).join(final_df, SOURCE_ORDER),
        [YEAR],
        "measure",
        cases,
    )
    correction = nullif(col("final") - col("first"), lit(0.0))
    return value_pairs.groupBy(YEAR, "measure").agg(
        count("*").alias("revised_rows"),
        expr("count_if(first IS NULL AND final IS NOT NULL)").alias("supplied"),
        expr("count_if(first IS NOT NULL AND final IS NULL)").alias("withdrawn"),
        count(correction).alias("corrected"),
        avg(correction).alias("mean_correction"),
        avg(F.abs(correction)).alias("mean_abs_correction"),
    )


def build_version_history(
    panel: DataFrame, revisions: DataFrame, value_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from issue until the next event. A delete only closes a version."""
    columns = [SOURCE_ORDER, *VERSION_COLUMNS, "deleted", *value_cols]
    changes = checkpoint(_get_valid_versions(revisions).select(*columns).distinct())
    events = get_baseline_versions(panel).select(*columns).unionByName(changes)

    # Revisions can be heavily skewed towards one row, so its events are numbered in blocks.
    split = split_skewed_groups(
        events.withColumn("_issued", unix_micros("issued_at")),
        [SOURCE_ORDER],
        ["_issued", "revision_id"],
    )
    version_count = count_if(~col("deleted"))
    block_boundaries = (
        split.heavy_rows.groupBy(*split.unit)
        .agg(version_count.alias("made"), F.min("issued_at").alias("opened"))
        .select(
            *split.unit,
            (F.sum("made").over(split.across_blocks) - col("made")).alias(
                "_made_earlier"
            ),
            lead("opened").over(split.across_blocks).alias("_next_opened"),
        )
    )
    timeline = split.rows.join(block_boundaries, split.unit, "left").withColumns(
        {
            "version_no": version_count.over(split.within_block)
            + zeroifnull("_made_earlier"),
            "valid_from": col("issued_at"),
            "valid_to": coalesce(
                lead("issued_at").over(split.within_block), "_next_opened"
            ),
        }
    )
    is_current = col("valid_to").isNull().alias("is_current")
    versions = drop_tombstones(timeline)
    return versions.select(
        SOURCE_ORDER,
        "version_no",
        "revision_id",
        *value_cols,
        "valid_from",
        "valid_to",
        is_current,
    )


def snapshot_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the point-in-time snapshot of the panel at ``timestamp``, given the output of ``build_version_history``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired)


def _get_valid_versions(revisions: DataFrame) -> DataFrame:
    valid_df = revisions.filter(is_delete() | is_upsert()).withColumns(
        {name: finite_or_null(col(name)) for name in MEASURES}
    )
    value_cols = (
        when(~is_delete(), col(name)).alias(name)
        for name in revisions.drop(*_FEED_COLUMNS).columns
    )
    return valid_df.select(
        SOURCE_ORDER,
        "revision_id",
        "issued_at",
        is_delete().alias("deleted"),
        *value_cols,
    )
