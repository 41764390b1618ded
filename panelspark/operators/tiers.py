"""Tier fitting: k-means clusters of standardized features, ranked from best to worst.

Clusters are ranked by their members' average development index minus their average poverty rate.
Trends do not affect the ranking, and ties go to the cluster containing the smallest region key. Rows
with a missing feature are labelled ``No Data`` and excluded from scaling, fitting and ranking.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelspark.columns import (
    CLUSTER_ID,
    COLOR,
    FEATURE_COLUMNS,
    REGION_KEY,
    LABEL,
    MEASURES,
    YEAR,
)
from panelspark.functions.labels import NO_DATA, Legend
from panelspark.operators import kmeans
from panelspark.operators.frames import union_all, with_group_constants
from panelspark.operators.kmeans import KMeansConfig
from panelspark.operators.scaling import (
    MAX_GROUPS,
    Standardized,
    group_column,
    is_complete,
    standardize,
)
from panelspark.session import checkpoint


@dataclass(frozen=True)
class TieringConfig:
    """Feature columns, the two columns whose difference ranks clusters, k-means settings and the legend."""

    features: tuple[str, ...] = FEATURE_COLUMNS
    ranked_by: tuple[str, str] = ("ipm_mean", "kemiskinan_mean")
    kmeans: KMeansConfig = KMeansConfig()
    legend: Legend = Legend()

    @property
    def score(self) -> Column:
        """The aggregate expression used to rank clusters. Higher is better."""
        positive_col, negative_col = self.ranked_by
        return avg(positive_col) - avg(negative_col)


DEFAULT_TIERING = TieringConfig()


def fit_tiers(df: DataFrame, config: TieringConfig = DEFAULT_TIERING) -> DataFrame:
    """Fit tiers and add ``cluster_raw``, ``cluster`` and ``cluster_color``.

    Raises an error if there are fewer than k distinct complete rows.
    """
    scaled = standardize(checkpoint(df), config.features)
    best_fit = kmeans.get_single_fit(kmeans.fit(scaled, config.kmeans), config.kmeans.k)
    return assign_tiers(scaled, {None: best_fit.centres}, config).drop(*scaled.axes)


def fit_tiers_by(
    df: DataFrame,
    group_col: str,
    config: TieringConfig = DEFAULT_TIERING,
    groups_at_once: int = MAX_GROUPS // 2,
) -> DataFrame:
    """Scale, fit and rank within each non-null ``group_col`` value. Groups with too few points get ``No Data``.

    All groups share each pass over the points, so a group of any size is distributed across all tasks.
    If there are more than ``groups_at_once`` groups, they are hashed into batches that are fitted sequentially.
    """

    def fit_batch(batch_df: DataFrame) -> DataFrame:
        scaled = standardize(batch_df, config.features, group_col)
        centroids = {
            group: best_fit.centres
            for group, best_fit in kmeans.fit(scaled, config.kmeans).items()
        }
        return assign_tiers(scaled, centroids, config).drop(*scaled.axes)

    df = checkpoint(df)
    num_batches = math.ceil(df.select(group_col).distinct().count() / groups_at_once)
    if num_batches <= 1:
        return fit_batch(df)
    batch_id = pmod(xxhash64(group_col), lit(num_batches))
    return union_all(fit_batch(df.filter(batch_id == i)) for i in range(num_batches))


def fit_tiers_on_sample(
    df: DataFrame,
    fraction: float = 0.1,
    min_sample_size: int = 1000,
    config: TieringConfig = DEFAULT_TIERING,
) -> DataFrame:
    """Fit centroids on a random ``fraction`` of the complete rows, flagged ``in_sample``, then tier all rows."""
    scaled = standardize(checkpoint(df), config.features)
    complete_count = sum(moments.count for moments in scaled.moments.values())
    target_size = min(
        complete_count, max(round(complete_count * fraction), min_sample_size)
    )
    is_sampled = (
        kmeans.deterministic_uniform(config.kmeans.seed, "sample") * complete_count
        < target_size
    )
    flagged = replace(
        scaled,
        rows=scaled.rows.withColumn(
            "in_sample", is_complete(config.features) & is_sampled
        ),
    )

    sample = replace(
        flagged,
        rows=flagged.rows.filter("in_sample"),
        moments={
            group: replace(moments, count=target_size)
            for group, moments in scaled.moments.items()
        },
    )
    best_fit = kmeans.get_single_fit(kmeans.fit(sample, config.kmeans), config.kmeans.k)
    return assign_tiers(flagged, {None: best_fit.centres}, config).drop(*scaled.axes)


def fit_trajectory_tiers(
    balanced_df: DataFrame,
    years: Sequence[int],
    config: TieringConfig = DEFAULT_TIERING,
) -> DataFrame:
    """Cluster the regions of a balanced panel on their values in all ``years``, ranking clusters by their means."""
    pivot_exprs = {
        f"{name}_{i}": F.max(when(col(YEAR) == year, col(name)))
        for name in MEASURES
        for i, year in enumerate(years)
    }
    mean_exprs = {f"{name}_mean": avg(name) for name in MEASURES}
    trajectories = balanced_df.groupBy(REGION_KEY).agg(
        *(expr.alias(name) for name, expr in (mean_exprs | pivot_exprs).items())
    )
    return fit_tiers(
        trajectories, replace(config, features=tuple(pivot_exprs or mean_exprs))
    ).drop(*pivot_exprs)


def rank_clusters(
    scaled: Standardized,
    centroids: Mapping[Hashable, np.ndarray],
    config: TieringConfig,
) -> dict[Hashable, list[int]]:
    """Return the indices of each group's non-empty clusters, ordered from best to worst."""
    assigned_df = kmeans.assign_clusters(scaled.rows, scaled.axes, centroids, scaled.by)
    cluster_scores = assigned_df.groupBy(group_column(scaled.by), CLUSTER_ID).agg(
        -config.score, F.min(REGION_KEY)
    )

    clusters_by_group = defaultdict(list)
    for group, cluster, *sort_key in cluster_scores.collect():
        if cluster is not None:
            clusters_by_group[group].append((sort_key, cluster))
    return {
        group: [cluster for _, cluster in sorted(entries)]
        for group, entries in clusters_by_group.items()
    }


def assign_tiers(
    scaled: Standardized,
    centroids: Mapping[Hashable, np.ndarray],
    config: TieringConfig,
) -> DataFrame:
    """Assign each row to its group's nearest centroid, rank the non-empty clusters, and label the rows."""
    assigned_df = kmeans.assign_clusters(scaled.rows, scaled.axes, centroids, scaled.by)
    ranked_df = with_group_constants(
        assigned_df,
        "_best_first",
        "array<int>",
        rank_clusters(scaled, centroids, config),
        scaled.by,
    )
    rank = array_position("_best_first", col(CLUSTER_ID))
    return ranked_df.withColumns(config.legend.columns(rank)).drop("_best_first")


def describe_tiers(
    tiered_df: DataFrame, config: TieringConfig = DEFAULT_TIERING
) -> DataFrame:
    """Return each tier's colour, size, unscaled feature means and ``score``, excluding ``No Data``."""
    tier_stats = tiered_df.groupBy(LABEL, COLOR).agg(
        count_if(col(LABEL) != NO_DATA).alias("regions"),
        *(avg(name).alias(name) for name in config.features),
        config.score.alias("score"),
    )
    return tier_stats.filter("regions > 0")
