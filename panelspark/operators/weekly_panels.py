"""Point-in-time snapshots of the panel at the end of each week in which revisions were issued.

All snapshots are views over one ``build_version_history`` result, so an unrevised row is stored and
aggregated once regardless of the number of weeks. Weeks begin on Monday at 00:00 UTC.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    explode,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from panelspark.columns import REGION_KEY, MEASURES, YEAR
from panelspark.operators.frames import collect_bounded
from panelspark.operators.matching import keyed
from panelspark.operators.revisions import is_delete, is_upsert
from panelspark.session import checkpoint

MAX_WEEKS = 10_000

_MICROS_PER_DAY = 86_400_000_000
# The Unix epoch, 1 January 1970, was a Thursday.
_FIRST_MONDAY_EPOCH_DAY = 4


def list_revision_weeks(revisions: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks in which a valid revision was issued."""
    weeks_df = (
        revisions.filter(is_delete() | is_upsert())
        .select(_truncate_to_week("issued_at"))
        .distinct()
    )
    return sorted(
        week_start
        for (week_start,) in collect_bounded(weeks_df, MAX_WEEKS, "weeks of revisions")
    )


def get_weekly_snapshot(history: DataFrame, week_start: date) -> DataFrame:
    """Return the full panel as of the end of a week, with the ``revision_id`` that produced each row, if any."""
    snapshot_df = history.filter(
        _is_valid_at_week_end(
            _truncate_to_week("valid_from"),
            _truncate_to_week("valid_to"),
            lit(week_start),
        )
    )
    data_cols = snapshot_df.drop(
        "version_no", "revision_id", "valid_from", "valid_to", "is_current"
    ).columns
    return snapshot_df.select(*data_cols, "revision_id")


def compute_weekly_stats(
    history: DataFrame, region_keys: DataFrame, weeks: list[date]
) -> DataFrame:
    """Compute total, revised and matched row counts, matched region counts and national means per week and year."""
    agg_exprs = {
        "panel_rows": count("*"),
        "revised_rows": count("revision_id"),
        **{f"{name}_sum": F.sum(name) for name in MEASURES},
        **{f"{name}_values": count(name) for name in MEASURES},
    }
    intervals = keyed(history).groupBy(
        REGION_KEY,
        YEAR,
        _truncate_to_week("valid_from").alias("since"),
        _truncate_to_week("valid_to").alias("until"),
    )
    intervals = checkpoint(
        intervals.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).join(
            region_keys.withColumn("matched", lit(True)), REGION_KEY, "left"
        )
    )
    all_weeks = lit(weeks).cast("array<date>")

    # Aggregate across region keys first so that only the reduced rows are exploded per week.
    interval_totals = intervals.groupBy(YEAR, "since", "until", "matched").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
    valid_weeks = F.filter(
        all_weeks, lambda week: _is_valid_at_week_end(col("since"), col("until"), week)
    )
    mean_exprs = (
        f"try_divide(sum({name}_sum) FILTER (WHERE matched), sum({name}_values) FILTER (WHERE matched)) {name}_nasional"
        for name in MEASURES
    )
    weekly_stats = (
        interval_totals.withColumn("week_start", explode(valid_weeks))
        .groupBy("week_start", YEAR)
        .agg(
            F.sum("panel_rows").alias("panel_rows"),
            F.sum("revised_rows").alias("revised_rows"),
            F.expr("sum(if(matched, panel_rows, 0)) AS matched_rows"),
            *map(F.expr, mean_exprs),
        )
    )

    interval_set = sort_array(collect_set(struct("since", "until"))).alias("spans")
    interval_set_counts = (
        intervals.filter("matched")
        .groupBy(REGION_KEY, YEAR)
        .agg(interval_set)
        .groupBy(YEAR, "spans")
        .count()
    )
    active_weeks = F.filter(
        all_weeks,
        lambda week: exists(
            "spans",
            lambda span: _is_valid_at_week_end(span["since"], span["until"], week),
        ),
    )
    region_counts = (
        interval_set_counts.withColumn("week_start", explode(active_weeks))
        .groupBy("week_start", YEAR)
        .agg(F.sum("count"))
    )
    return weekly_stats.join(
        region_counts.toDF("week_start", YEAR, "regions"), ["week_start", YEAR], "left"
    ).select(
        *weekly_stats.columns[:5],
        zeroifnull("regions").alias("regions"),
        *weekly_stats.columns[5:],
    )


def _is_valid_at_week_end(
    from_week: Column, to_week: Column, week_start: Column
) -> Column:
    """Check whether a version created in ``from_week`` and closed in ``to_week`` is valid at the end of a week."""
    return (from_week.isNull() | (from_week <= week_start)) & (
        to_week.isNull() | (to_week > week_start)
    )


def _truncate_to_week(timestamp_col: str) -> Column:
    micros_into_week = f"pmod(unix_micros({timestamp_col}) - {_FIRST_MONDAY_EPOCH_DAY * _MICROS_PER_DAY}, {7 * _MICROS_PER_DAY})"
    return F.expr(
        f"date_from_unix_date(int((unix_micros({timestamp_col}) - {micros_into_week}) div {_MICROS_PER_DAY}))"
    )
