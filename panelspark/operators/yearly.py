"""Comparisons across years.

Most functions take ``yearly_df``, the output of ``deduplicate_by_year``. It has at most one row per key
and year, so windows partitioned by key are small. A single year holds a large share of all rows, so no
window is partitioned by year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    covar_pop,
    element_at,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    regr_slope,
    row_number,
    signum,
    sort_array,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from panelspark.columns import (
    MEASURE_DIRECTION,
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    PROVINCE,
    YEAR,
)
from panelspark.operators.frames import collect_bounded, unpivot_cases
from panelspark.operators.matching import filter_matched_regions
from panelspark.operators.profiles import last_non_null
from panelspark.operators.ranking import compute_rank_counts
from panelspark.operators.series import estimate, with_neighbours
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint

MAX_YEARS = 10_000


def deduplicate_by_year(df: DataFrame) -> DataFrame:
    """Return one row per key and year with each measure's last non-null value.

    ``conflicting`` flags duplicates that report different values.
    """
    conflict_condition = " OR ".join(f"min({name}) != max({name})" for name in MEASURES)
    return df.groupBy(REGION_KEY, YEAR).agg(
        *(last_non_null(name, [SOURCE_ORDER]).alias(name) for name in MEASURES),
        count("*").alias("reports"),
        F.expr(f"({conflict_condition}) IS TRUE").alias("conflicting"),
    )


def list_panel_years(df: DataFrame) -> list[int]:
    """Return the distinct years in ascending order."""
    return sorted(
        year
        for (year,) in collect_bounded(
            df.select(YEAR).distinct(), MAX_YEARS, "distinct years"
        )
    )


def totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate ``panel_rows`` and each measure's sum and non-null count per group, for ``pooled_mean``."""
    agg_exprs = (
        expr
        for name in MEASURES
        for expr in (f"sum({name}) AS {name}_sum", f"count({name}) AS {name}_values")
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("panel_rows"), *map(F.expr, agg_exprs)
    )


def pooled_mean(measure: str) -> Column:
    """Return an aggregate over ``totals`` output that gives the unweighted mean of the underlying rows."""
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_values"))


def compute_area_means(df: DataFrame, region_keys: DataFrame) -> DataFrame:
    """Compute unweighted national and provincial means per year over the rows matching ``region_keys``."""
    region_totals = totals(
        df.withColumn(PROVINCE, coalesce(PROVINCE, lit(""))), REGION_KEY, YEAR, PROVINCE
    )
    area_groups = filter_matched_regions(region_totals, region_keys).groupingSets(
        [[YEAR], [YEAR, PROVINCE]], YEAR, PROVINCE
    )
    means_df = area_groups.agg(
        F.sum("panel_rows").alias("panel_rows"),
        count_distinct(REGION_KEY).alias("regions"),
        *(pooled_mean(name).alias(f"{name}_mean") for name in MEASURES),
    )
    return means_df.select(
        when(col(PROVINCE).isNull(), "national")
        .otherwise("province")
        .alias("area_level"),
        coalesce(PROVINCE, lit("")).alias(PROVINCE),
        *means_df.drop(PROVINCE).columns,
    )


def compute_year_coverage(df: DataFrame) -> DataFrame:
    """Return one row per key with the ``years`` it appears in and, per measure, the years with a non-null value."""
    non_null_years = (
        collect_set(when(col(name).isNotNull(), col(YEAR))).alias(name)
        for name in MEASURES
    )
    return df.groupBy(REGION_KEY).agg(collect_set(YEAR).alias("years"), *non_null_years)


def find_gap_runs(coverage_df: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive panel years in which a key is missing a measure.

    ``coverage_df`` is the output of ``compute_year_coverage``.
    """
    coverage_df = checkpoint(coverage_df)
    years = list_panel_years(coverage_df.select(explode("years").alias(YEAR)))
    all_years = _years_array(years)
    end_sentinel = len(years) + 1

    def to_year_indices(years_col: str) -> Column:
        return transform(
            sort_array(years_col),
            lambda year: array_position(all_years, year).cast("int"),
        )

    # Year indices are 1-based. With sentinels at 0 and past the end, every gap lies between two known indices.
    index_pairs = unpivot_cases(
        coverage_df,
        [REGION_KEY],
        "measure",
        {name: {"known": to_year_indices(name)} for name in MEASURES},
    ).select(
        REGION_KEY,
        "measure",
        inline(
            arrays_zip(array_prepend("known", 0), array_append("known", end_sentinel))
        ).alias("before", "after"),
    )
    prev_idx = col("before")
    next_idx = col("after")
    is_leading = prev_idx == 0
    is_trailing = next_idx == end_sentinel
    placement = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return index_pairs.filter(next_idx - prev_idx > 1).select(
        REGION_KEY,
        "measure",
        element_at(all_years, prev_idx + 1).alias("first_year"),
        element_at(all_years, next_idx - 1).alias("last_year"),
        (next_idx - prev_idx - 1).alias("gap_years"),
        placement.otherwise("inner").alias("placement"),
    )


def balance_panel(yearly_df: DataFrame, years: list[int]) -> DataFrame:
    """Return a row for every key in each of the panel's ``years``, interpolating gaps by calendar year."""
    region_window = Window.partitionBy(REGION_KEY).orderBy(YEAR)
    all_years = _years_array(years)
    year_idx = array_position(all_years, col(YEAR)).cast("int")

    # Explode each row to cover the missing years after it. A key's first row also covers those before it.
    year_ranges = yearly_df.select(
        REGION_KEY,
        col(YEAR).alias("reported"),
        *MEASURES,
        when(row_number().over(region_window) == 1, 1)
        .otherwise(year_idx)
        .alias("start"),
        lead(year_idx, 1, len(years) + 1).over(region_window).alias("stop"),
    )
    dense_df = year_ranges.withColumn(
        YEAR, explode(F.slice(all_years, col("start"), col("stop") - col("start")))
    ).select(
        REGION_KEY,
        YEAR,
        *(
            when(col(YEAR) == col("reported"), col(name)).alias(name)
            for name in MEASURES
        ),
    )
    return with_neighbours(dense_df, region_window, YEAR, MEASURES).select(
        REGION_KEY,
        YEAR,
        *(coalesce(name, estimate(name, YEAR)).alias(name) for name in MEASURES),
        *(
            (col(name).isNull() & estimate(name, YEAR).isNotNull()).alias(
                f"{name}_filled"
            )
            for name in MEASURES
        ),
    )


def rank_regions(yearly_df: DataFrame) -> DataFrame:
    """Compute each region's rank and quintile per year and measure. 1 is best, and ties share a rank."""
    long_df = _unpivot_measures(
        checkpoint(yearly_df.select(REGION_KEY, YEAR, *MEASURES))
    )
    higher_is_better = col("measure").isin(
        *(name for name in MEASURES if MEASURE_DIRECTION[name] > 0)
    )
    num_better = when(higher_is_better, F.expr("total - below - ties")).otherwise(
        col("below")
    )
    ranks = compute_rank_counts(long_df, [YEAR, "measure"], "figure").select(
        YEAR,
        "measure",
        "figure",
        (num_better + 1).alias("national_rank"),
        col("total").alias("regions"),
    )
    ranked_df = LookupTable(ranks, [YEAR, "measure", "figure"]).join(
        long_df, [REGION_KEY]
    )
    return ranked_df.select(
        REGION_KEY,
        *ranks.columns,
        F.expr("int(1 + 5 * (national_rank - 1) div regions)").alias("quintile"),
    )


def compute_annual_changes(yearly_df: DataFrame) -> DataFrame:
    """Compute each value's annualized change since the key's previous value, and the mean change across keys."""
    series_window = Window.partitionBy(REGION_KEY, "measure").orderBy(YEAR)
    lagged_df = _unpivot_measures(yearly_df).withColumns(
        {
            "previous_year": lag(YEAR).over(series_window),
            "previous_figure": lag("figure").over(series_window),
        }
    )
    annual_change = F.expr(
        f"(figure - previous_figure) / (bigint({YEAR}) - previous_year)"
    )
    changes_df = checkpoint(
        lagged_df.filter("previous_year IS NOT NULL").withColumn(
            "annual_change", annual_change
        )
    )
    national_df = changes_df.groupBy("measure", YEAR).agg(
        avg("annual_change").alias("national_change")
    )
    joined_df = LookupTable(national_df, ["measure", YEAR]).join(
        changes_df, [REGION_KEY]
    )
    return joined_df.select(
        REGION_KEY,
        "measure",
        YEAR,
        "figure",
        "previous_year",
        "previous_figure",
        "annual_change",
        "national_change",
    )


def correlate_measures(yearly_df: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of the two measures per year, over keys that have both."""
    has_both = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))
    pairs = checkpoint(
        yearly_df.select(
            REGION_KEY,
            YEAR,
            *(when(has_both, col(name)).alias(name) for name in MEASURES),
        )
    )
    rank_counts = checkpoint(
        compute_rank_counts(_unpivot_measures(pairs), [YEAR, "measure"], "figure")
    )
    for name in MEASURES:
        mean_ranks = rank_counts.filter(col("measure") == name).selectExpr(
            YEAR, f"figure AS {name}", f"below + (ties + 1) / 2 AS {name}_rank"
        )
        pairs = LookupTable(mean_ranks, [YEAR, name]).join(pairs, [REGION_KEY], "left")

    x_col, y_col = MEASURES
    return pairs.groupBy(YEAR).agg(
        count(x_col).alias("regions"),
        _safe_corr(x_col, y_col).alias("pearson"),
        _safe_corr(f"{x_col}_rank", f"{y_col}_rank").alias("spearman"),
    )


def compute_inequality(yearly_df: DataFrame) -> DataFrame:
    """Compute the coefficient of ``variation`` and the Gini coefficient across regions per year and measure.

    In the sum of pairwise differences that Gini needs, each value is added once per smaller value and
    subtracted once per larger value, so the sum can be computed from rank counts without a self-join.
    """
    mean = "sum(ties * figure) / sum(ties)"
    variance = f"greatest(sum(ties * figure * figure) / sum(ties) - pow({mean}, 2), 0)"
    pairwise_diff_sum = "sum(ties * figure * (2 * below + ties - total))"
    rank_counts = compute_rank_counts(
        _unpivot_measures(yearly_df), [YEAR, "measure"], "figure"
    )
    return rank_counts.groupBy(YEAR, "measure").agg(
        F.sum("ties").alias("regions"),
        F.expr(mean).alias("mean"),
        F.expr(f"try_divide(sqrt({variance}), {mean})").alias("variation"),
        F.expr(f"try_divide({pairwise_diff_sum}, pow(sum(ties), 2) * {mean})").alias(
            "gini"
        ),
    )


def forecast(yearly_df: DataFrame) -> DataFrame:
    """Fit a least-squares line per key and measure, and extrapolate it to the year after the panel ends."""

    def predict(year: Column) -> Column:
        return col("level") + col("slope") * (year - col("mid_year"))

    # Compute residuals in a second pass, since deriving them from sums loses half the digits of a close fit.
    series_window = Window.partitionBy(REGION_KEY, "measure")
    fit_params = {
        "slope": coalesce(regr_slope("figure", YEAR).over(series_window), lit(0.0)),
        "mid_year": avg(when(col("figure").isNotNull(), col(YEAR))).over(series_window),
        "level": avg("figure").over(series_window),
    }
    fits_df = checkpoint(
        unpivot_cases(
            yearly_df,
            [REGION_KEY, YEAR],
            "measure",
            {name: {"figure": col(name)} for name in MEASURES},
        )
        .withColumns(fit_params)
        .groupBy(REGION_KEY, "measure")
        .agg(
            *(first(name).alias(name) for name in fit_params),
            count("figure").cast("int").alias("years_used"),
            sqrt(avg(F.pow(col("figure") - predict(col(YEAR)), 2))).alias("fit_error"),
            F.max(YEAR).alias("last_year"),
        )
    )
    forecast_year = lit(fits_df.agg(F.max("last_year")).first()[0]).cast("int") + 1
    forecast_df = fits_df.filter("years_used > 0").withColumns(
        {"forecast_year": forecast_year, "forecast": predict(forecast_year)}
    )
    return forecast_df.select(
        REGION_KEY,
        "measure",
        "years_used",
        "slope",
        "forecast_year",
        "forecast",
        "fit_error",
    )


def _unpivot_measures(yearly_df: DataFrame) -> DataFrame:
    """Unpivot to one row per key, year and measure, dropping rows where ``figure`` is null."""
    long_df = unpivot_cases(
        yearly_df,
        [REGION_KEY, YEAR],
        "measure",
        {name: {"figure": col(name)} for name in MEASURES},
    )
    return long_df.filter(col("figure").isNotNull())


def _years_array(years: list[int]) -> Column:
    return F.expr(f"cast(array({', '.join(map(str, years))}) as array<int>)")


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Return an aggregate for the Pearson correlation that is null if either column is constant."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    corr = try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col))
    return when(has_variance, signum(corr) * least(F.abs(corr), lit(1.0)))
