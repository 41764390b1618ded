"""Queries for region profiles and their clustering features."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import METRIC_COLUMNS, REGION_KEY, NAME, PROFILE_COLUMNS
from panelspark.operators import profiles
from panelspark.operators.matching import filter_matched_regions
from panelspark.operators.scaling import add_principal_components
from panelspark.queries.inputs import QueryInputs


def region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each region's history into the mean, latest value and trend of both measures, ignoring nulls."""
    return QueryInputs(spark, data_dir).profiles.select(*PROFILE_COLUMNS)


def profiles_by_region_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate profiles for cities and regencies that share a name."""
    inputs = QueryInputs(spark, data_dir)
    profiles_df = filter_matched_regions(
        profiles.profile_by_region_type(inputs.rows), inputs.keys
    )
    return profiles_df.select(
        REGION_KEY, "is_city", NAME, *METRIC_COLUMNS, "panel_rows"
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the best trend and the ten with the worst for each measure."""
    return profiles.get_top_movers(QueryInputs(spark, data_dir).profiles)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of the four clustering features for every complete profile."""
    scaled = QueryInputs(spark, data_dir).scaled
    return scaled.points.select(REGION_KEY, *scaled.axes)


def profile_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the four features onto two principal components, to plot regions and inspect tier separation."""
    scaled = QueryInputs(spark, data_dir).scaled
    return add_principal_components(scaled).select(
        REGION_KEY, "pc1", "pc2", "pc1_share", "pc2_share"
    )
