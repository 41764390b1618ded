"""Jobs that audit missing values, impute them and measure the impact of imputation."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import MEASURES
from panelspark.operators import imputation, yearly
from panelspark.operators.frames import create_local_df
from panelspark.operators.matching import filter_matched_regions
from panelspark.operators.tier_changes import compare_gap_treatments
from panelspark.plans.prepare import prepare_panel
from panelspark.plans.release import Options, Release, Stage
from panelspark.queries.inputs import QueryInputs
from panelspark.session import checkpoint
from panelspark.sources.folders import Folder


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's missing values before and after imputation, and the values filled by each method."""
    return imputation.audit_gaps(QueryInputs(spark, data_dir).series)


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imputation accuracy with leave-one-out validation on the observed values."""
    return imputation.backtest(QueryInputs(spark, data_dir).series)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affected region's means and tier with and without imputation."""
    inputs = QueryInputs(spark, data_dir)
    return compare_gap_treatments(
        *imputation.profiles_before_and_after(inputs.series), inputs.model
    )


def approx_median_fill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the panel imputed using an approximate median.

    Returns each measure's median, the number of rows it was computed from and the number of rows it filled.
    """
    inputs = QueryInputs(spark, data_dir)
    release = Release(
        Folder.for_output(spark, out, "release"), Options(gaps="impute_approximately")
    )
    prepare_panel(release, inputs.panel, inputs.features)
    report = release.report(Stage.PREPARE)

    def build_row(measure: str) -> tuple:
        filled_count = report["median_filled"][measure]
        return (
            measure,
            report["matched_rows"] - filled_count - report["missing_after"][measure],
            filled_count,
            report["medians"][measure],
        )

    schema = "measure string, basis_rows bigint, filled_rows bigint, fill_value double"
    return create_local_df(spark, map(build_row, MEASURES), schema)


def year_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's runs of consecutive missing years, so the data can be requested from the source."""
    inputs = QueryInputs(spark, data_dir)
    return yearly.find_gap_runs(
        filter_matched_regions(yearly.compute_year_coverage(inputs.rows), inputs.keys)
    )


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region and year, interpolated by calendar year, so that years are comparable."""
    yearly_df = checkpoint(QueryInputs(spark, data_dir).yearly)
    return yearly.balance_panel(yearly_df, yearly.list_panel_years(yearly_df))
