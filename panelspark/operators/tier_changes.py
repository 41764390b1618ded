"""Compare tiers from one saved model across years, provinces, releases and missing-value treatments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lag, lit, when

from panelspark.columns import (
    FEATURE_COLUMNS,
    REGION_KEY,
    LABEL,
    MEASURES,
    PROVINCE,
    YEAR,
)
from panelspark.operators.tier_model import TierModel


def build_tier_history(cumulative_df: DataFrame, model: TierModel) -> DataFrame:
    """Assign tiers to the output of ``cumulative_features`` and flag years where a region changed tier as ``moved``."""
    previous_tier = lag(LABEL).over(Window.partitionBy(REGION_KEY).orderBy(YEAR))
    tiers = model.score(cumulative_df).select(
        REGION_KEY,
        YEAR,
        *FEATURE_COLUMNS,
        LABEL,
        previous_tier.alias("previous_cluster"),
    )
    return tiers.withColumn("moved", expr(f"(previous_cluster != {LABEL}) IS TRUE"))


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count regions per year and tier transition in ``build_tier_history`` output, with their ``share`` of the previous tier."""
    origin_cols = [YEAR, "previous_cluster"]
    transitions = (
        history.filter("previous_cluster IS NOT NULL")
        .groupBy(*origin_cols, LABEL)
        .agg(count("*").alias("regions"))
    )
    return transitions.withColumn(
        "share",
        col("regions") / F.sum("regions").over(Window.partitionBy(*origin_cols)),
    )


def compute_tier_distribution(tiered_df: DataFrame) -> DataFrame:
    """Return the count and share of each province's regions per tier. A null province becomes an empty string."""
    counts = tiered_df.groupBy(coalesce(PROVINCE, lit("")).alias(PROVINCE), LABEL).agg(
        count("*").alias("regions")
    )
    return counts.withColumn(
        "province_share",
        col("regions") / F.sum("regions").over(Window.partitionBy(PROVINCE)),
    )


def compare_releases(
    before: DataFrame, after: DataFrame, model: TierModel
) -> DataFrame:
    """Diff two profile tables, returning keys that were ``added`` or ``removed`` or whose tier or latest values changed."""
    compare_cols = [LABEL, *(f"{name}_latest" for name in MEASURES)]
    old_df = _select_with_suffix(model.score(before), compare_cols, "before")
    new_df = _select_with_suffix(model.score(after), compare_cols, "after")
    joined_df = old_df.join(new_df, REGION_KEY, "full")
    tier_changed, *measures_changed = (
        ~col(f"{name}_before").eqNullSafe(col(f"{name}_after")) for name in compare_cols
    )
    outcome = (
        when(col(f"{LABEL}_before").isNull(), "added")
        .when(col(f"{LABEL}_after").isNull(), "removed")
        .when(tier_changed, "tier_changed")
        .when(greatest(*measures_changed), "figures_changed")
    )
    output_cols = (
        f"{name}_{suffix}" for name in compare_cols for suffix in ("before", "after")
    )
    return joined_df.select(REGION_KEY, outcome.alias("outcome"), *output_cols).filter(
        "outcome IS NOT NULL"
    )


def compare_gap_treatments(
    unimputed_df: DataFrame, imputed_df: DataFrame, model: TierModel
) -> DataFrame:
    """Compare the means and tier with and without imputation for each region that has missing values."""
    compare_cols = [*(f"{name}_mean" for name in MEASURES), LABEL]
    missing_count = sum(col("panel_rows") - col(f"{name}_values") for name in MEASURES)
    scored_unimputed = model.score(
        unimputed_df.withColumn("missing_cells", missing_count).filter(
            "missing_cells > 0"
        )
    )
    scored_imputed = _select_with_suffix(
        model.score(imputed_df), compare_cols, "imputed"
    )
    joined_df = _select_with_suffix(
        scored_unimputed, compare_cols, "kept", "missing_cells"
    ).join(scored_imputed, REGION_KEY)
    return joined_df.select(
        REGION_KEY,
        "missing_cells",
        *(
            f"{name}_{suffix}"
            for name in compare_cols
            for suffix in ("kept", "imputed")
        ),
        (col(f"{LABEL}_kept") != col(f"{LABEL}_imputed")).alias("tier_changed"),
    )


def _select_with_suffix(
    df: DataFrame, columns: list[str], suffix: str, *passthrough_cols: str
) -> DataFrame:
    return df.select(
        REGION_KEY,
        *passthrough_cols,
        *(col(name).alias(f"{name}_{suffix}") for name in columns),
    )
