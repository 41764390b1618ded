"""Queries that assign and evaluate tiers using the model saved from an earlier release."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import CLUSTER_ID, COLOR, REGION_KEY, LABEL, NAME
from panelspark.operators import tier_changes, tier_quality
from panelspark.operators.matching import filter_matched_regions
from panelspark.operators.profiles import cumulative_features
from panelspark.queries.inputs import QueryInputs


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every region with the saved model, without refitting, so tiers stay comparable across releases."""
    return QueryInputs(spark, data_dir).scored.select(
        REGION_KEY, NAME, CLUSTER_ID, LABEL, COLOR, "distance"
    )


def saved_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model drift by comparing each saved centroid with its current members and re-ranking the clusters."""
    inputs = QueryInputs(spark, data_dir)
    return tier_quality.compute_model_drift(inputs.profiles, inputs.model)


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's tier as of the end of every year and flag tier changes."""
    inputs = QueryInputs(spark, data_dir)
    return tier_changes.build_tier_history(
        filter_matched_regions(cumulative_features(inputs.rows), inputs.keys),
        inputs.model,
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regions by year, previous tier and current tier, to measure mobility between tiers."""
    return tier_changes.count_tier_transitions(tier_history(spark, data_dir))


def tier_mix_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of regions across tiers for each province."""
    inputs = QueryInputs(spark, data_dir)
    return tier_changes.compute_tier_distribution(
        inputs.model.score(inputs.provincial_profiles)
    )


def tier_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty regions in each tier that are farthest from its centroid, for manual review."""
    inputs = QueryInputs(spark, data_dir)
    return tier_quality.find_tier_outliers(inputs.profiles, inputs.model)


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's silhouette score: how well it fits its own tier relative to the next closest."""
    inputs = QueryInputs(spark, data_dir)
    return tier_quality.compute_silhouettes(inputs.scaled, inputs.model)
