"""Region profiles: each region's time series aggregated to the mean, latest value and trend of both measures.

Every profile column is a plain aggregate that Spark partially computes before the shuffle. A skewed region
with a third of all rows therefore costs no more than any other, and the same code runs on a stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from panelspark.columns import (
    MEASURE_DIRECTION,
    FEATURE_COLUMNS,
    GEO_NAME,
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    NAME,
    SERIES_ORDER,
    YEAR,
)
from panelspark.functions.names import CITY_PREFIXES, has_prefix
from panelspark.functions.numbers import round_scaled
from panelspark.operators.frames import unpivot_cases
from panelspark.operators.ranking import top_n_per_group
from panelspark.operators.series import year_nulls_last


def first_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate function: return the first non-null value when sorted by ``order_by``."""
    return min_by(column, _rank_if_not_null(column, order_by))


def last_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate function: return the last non-null value when sorted by ``order_by``."""
    return max_by(column, _rank_if_not_null(column, order_by))


def trend(first: Column, last: Column) -> Column:
    """Return the rounded difference ``last - first`` (not a slope), or 0 if there are no values."""
    return coalesce(round_scaled(last - first), lit(0.0))


def profile_regions(
    df: DataFrame,
    by: Sequence[str] = (REGION_KEY,),
    order_by: Sequence[str] = SERIES_ORDER,
    labels: Sequence[str] = (NAME,),
) -> DataFrame:
    """Build one profile per group, ignoring nulls.

    A profile contains the first non-null value of each column in ``labels``, the ``panel_rows`` count, and
    each measure's ``_mean``, ``_latest``, ``_trend`` and non-null count (``_values``).
    """
    agg_exprs = [first_non_null(label, order_by).alias(label) for label in labels]
    for name in MEASURES:
        latest = last_non_null(name, order_by)
        agg_exprs += [
            avg(name).alias(f"{name}_mean"),
            latest.alias(f"{name}_latest"),
            trend(first_non_null(name, order_by), latest).alias(f"{name}_trend"),
            count(name).alias(f"{name}_values"),
        ]
    return df.groupBy(*by).agg(*agg_exprs, count("*").alias("panel_rows"))


def profile_by_region_type(df: DataFrame) -> DataFrame:
    """Build profiles by key and ``is_city``, keeping a city separate from the regency of the same name."""
    return profile_regions(
        df.withColumn("is_city", has_prefix(col(GEO_NAME), CITY_PREFIXES)),
        [REGION_KEY, "is_city"],
    )


def cumulative_features(df: DataFrame) -> DataFrame:
    """Compute the four features for each key and year, using the key's rows up to and including that year."""
    cumulative_window = (
        Window.partitionBy(REGION_KEY)
        .orderBy(YEAR)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_exprs, features = [], {}
    for name in MEASURES:
        agg_exprs += [
            F.sum(name).alias(f"{name}_sum"),
            count(name).alias(f"{name}_values"),
            first_non_null(name, [SOURCE_ORDER]).alias(f"{name}_first"),
            last_non_null(name, [SOURCE_ORDER]).alias(f"{name}_last"),
        ]
        features[f"{name}_mean"] = try_divide(
            F.sum(f"{name}_sum").over(cumulative_window),
            F.sum(f"{name}_values").over(cumulative_window),
        )
        features[f"{name}_trend"] = trend(
            F.first(f"{name}_first", ignorenulls=True).over(cumulative_window),
            F.last(f"{name}_last", ignorenulls=True).over(cumulative_window),
        )
    # Aggregate first so the window processes one row per year, however many rows the key has.
    return (
        df.groupBy(REGION_KEY, YEAR)
        .agg(*agg_exprs)
        .withColumns(features)
        .select(REGION_KEY, YEAR, *FEATURE_COLUMNS)
    )


def find_incomplete_profiles(profiles: DataFrame) -> DataFrame:
    """Return the regions that have no values for at least one measure and so cannot be clustered."""
    absent_flags = [
        (col(f"{name}_values") == 0).alias(f"{name}_absent") for name in MEASURES
    ]
    flagged = profiles.select(REGION_KEY, NAME, "panel_rows", *absent_flags)
    return flagged.filter(" OR ".join(f"{name}_absent" for name in MEASURES))


def get_top_movers(profiles: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` regions with the ``best`` and ``worst`` trends per measure, among those with at least two values."""
    measures = {
        name: {
            "trend": col(f"{name}_trend"),
            "gain": col(f"{name}_trend") * MEASURE_DIRECTION[name],
            "known": col(f"{name}_values"),
        }
        for name in MEASURES
    }
    trends = unpivot_cases(profiles, [REGION_KEY, NAME], "measure", measures).filter(
        col("known") >= 2
    )
    directions = {"best": {"place": -col("gain")}, "worst": {"place": col("gain")}}
    candidates = unpivot_cases(
        trends, [REGION_KEY, NAME, "measure", "trend"], "direction", directions
    )
    ranked = top_n_per_group(
        candidates, ["measure", "direction"], [col("place"), col(REGION_KEY)], n
    )
    return ranked.select("measure", "direction", "list_pos", REGION_KEY, NAME, "trend")


def _rank_if_not_null(column: str, order_by: Sequence[str]) -> Column:
    sort_cols = [year_nulls_last() if name == YEAR else col(name) for name in order_by]
    # A numeric sort key instead of a struct lets Spark use hash aggregation rather than sort aggregation.
    sort_key = sort_cols[0] if len(sort_cols) == 1 else struct(*sort_cols)
    return when(col(column).isNotNull(), sort_key)
