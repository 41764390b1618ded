"""Queries for yearly statistics."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import sketches, yearly
from panelspark.queries.inputs import QueryInputs


def one_row_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the last record per region and year, flagging years with conflicting records."""
    return QueryInputs(spark, data_dir).yearly


def yearly_means_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national and provincial means of both measures for each year."""
    inputs = QueryInputs(spark, data_dir)
    return yearly.compute_area_means(inputs.rows, inputs.keys)


def yearly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions per year on both measures and assign quintiles for the choropleth map."""
    return yearly.rank_regions(QueryInputs(spark, data_dir).yearly)


def year_over_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's annualized change alongside the national average, to detect shocks and data entry errors."""
    return yearly.compute_annual_changes(QueryInputs(spark, data_dir).yearly)


def measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between poverty and the development index across regions for each year."""
    return yearly.correlate_measures(QueryInputs(spark, data_dir).yearly)


def regional_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inequality between regions per year and measure, to track regional convergence."""
    return yearly.compute_inequality(QueryInputs(spark, data_dir).yearly)


def region_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each region and forecast the next year's values."""
    return yearly.forecast(QueryInputs(spark, data_dir).yearly)


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles (class breaks and median) per year and measure, for the map legend."""
    return sketches.yearly_quantiles(QueryInputs(spark, data_dir).matched_rows)
