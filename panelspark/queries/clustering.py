"""Jobs that fit k-means models to assign regions to tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, zeroifnull

from panelspark.columns import (
    CLUSTER_ID,
    COLOR,
    FEATURE_COLUMNS,
    REGION_KEY,
    LABEL,
    MEASURES,
    PROFILE_COLUMNS,
    PROVINCE,
    TIERED_PROFILE_COLUMNS,
    YEAR,
)
from panelspark.operators import tier_quality, tiers, yearly
from panelspark.operators.kmeans import KMeansConfig
from panelspark.operators.matching import filter_matched_regions, keyed
from panelspark.operators.profiles import profile_regions
from panelspark.operators.revisions import apply_revisions, get_latest_revisions
from panelspark.operators.tier_model import (
    SCALE_COLUMNS,
    TierModel,
    refit_model,
    train_model,
)
from panelspark.queries.inputs import QueryInputs
from panelspark.session import checkpoint
from panelspark.sources.folders import Folder


def region_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's development tier, fitted on the panel without imputation. Nothing is published."""
    return tiers.fit_tiers(
        QueryInputs(spark, data_dir).profiles.select(*PROFILE_COLUMNS)
    ).select(*TIERED_PROFILE_COLUMNS)


def tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fitted tier: size, colour, mean features and ranking score."""
    return tiers.describe_tiers(
        tiers.fit_tiers(
            QueryInputs(spark, data_dir).profiles.select(REGION_KEY, *FEATURE_COLUMNS)
        )
    )


def approx_tiers_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all regions to tiers using centroids fitted on a 10% sample, for when a full fit is too slow."""
    regions = QueryInputs(spark, data_dir).profiles.select(REGION_KEY, *FEATURE_COLUMNS)
    return tiers.fit_tiers_on_sample(regions).select(
        REGION_KEY, "in_sample", LABEL, COLOR
    )


def tiers_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign regions to tiers within their province, fitting one model per province."""
    regions = (
        QueryInputs(spark, data_dir)
        .provincial_profiles.select(REGION_KEY, PROVINCE, *FEATURE_COLUMNS)
        .fillna({PROVINCE: ""})
    )
    is_fitted = col(CLUSTER_ID).isNotNull().alias("fitted")
    return tiers.fit_tiers_by(regions, PROVINCE).select(
        REGION_KEY, PROVINCE, is_fitted, LABEL
    )


def tiers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tiers separately for each year on that year's two measures, for a year-by-year map."""
    yearly_df = QueryInputs(spark, data_dir).yearly.select(REGION_KEY, YEAR, *MEASURES)
    tiered = tiers.fit_tiers_by(
        yearly_df, YEAR, tiers.TieringConfig(features=MEASURES, ranked_by=MEASURES)
    )
    return tiered.select(*yearly_df.columns, LABEL)


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into tiers by their full yearly time series instead of by mean and trend alone."""
    yearly_df = checkpoint(
        QueryInputs(spark, data_dir).yearly.select(REGION_KEY, YEAR, *MEASURES)
    )
    years = yearly.list_panel_years(yearly_df)
    tiered = tiers.fit_trajectory_tiers(yearly.balance_panel(yearly_df, years), years)
    return tiered.select(REGION_KEY, "ipm_mean", "kemiskinan_mean", LABEL)


def kmeans_restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensitivity to initialisation: the cost of each of ten runs and its agreement with the selected run."""
    return tier_quality.compare_initializations(
        QueryInputs(spark, data_dir).scaled, KMeansConfig()
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and silhouette score for k from 2 to 10, to validate the choice of four tiers."""
    return tier_quality.compare_cluster_counts(
        QueryInputs(spark, data_dir).scaled, range(2, 11), KMeansConfig()
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refit from the saved centroids and save the new model, keeping cluster identities stable across releases."""
    inputs = QueryInputs(spark, data_dir)
    model, assignments = refit_model(inputs.scaled, inputs.model)
    Folder.for_output(spark, out, "warm-start").publish_table(
        "tier_model", model.to_table(spark)
    )
    return assignments.select(
        REGION_KEY, CLUSTER_ID, "start_cluster_raw", LABEL, "distance"
    )


def tier_model_fit_and_apply(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a model on the panel, then load it to score the revised panel.

    Returns one row per tier, with its region counts from training and scoring.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = Folder.for_output(spark, out, "tier-model")
    trained_model, cluster_sizes = train_model(inputs.scaled)
    model = TierModel.from_table(
        folder.publish_table("tier_model", trained_model.to_table(spark))
    )

    revised = keyed(
        apply_revisions(inputs.panel, get_latest_revisions(inputs.revisions))
    )
    scored = model.score(filter_matched_regions(profile_regions(revised), inputs.keys))
    scored_counts = (
        folder.publish_table(
            "tiers", scored.select(REGION_KEY, LABEL, COLOR, "distance")
        )
        .groupBy(LABEL)
        .count()
    )
    return (
        model.labelled_table(spark)
        .join(scored_counts, LABEL, "left")
        .select(
            LABEL,
            *FEATURE_COLUMNS,
            *SCALE_COLUMNS,
            get(lit(cluster_sizes), col(CLUSTER_ID).cast("int"))
            .cast("bigint")
            .alias("trained_regions"),
            zeroifnull("count").alias("applied_regions"),
        )
    )
