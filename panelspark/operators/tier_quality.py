"""Tier quality diagnostics: drift, outliers, silhouettes, sensitivity to initialization and choice of k."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    row_number,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from panelspark.columns import CLUSTER_ID, FEATURE_COLUMNS, REGION_KEY, LABEL, NAME
from panelspark.functions.distances import array_argmin, squared_distances
from panelspark.operators import kmeans, kmeans_tasks
from panelspark.operators.frames import create_local_df, with_group_constants
from panelspark.operators.kmeans import KMeansConfig, PointBlocks
from panelspark.operators.ranking import top_n_per_group
from panelspark.operators.scaling import Standardized, is_complete
from panelspark.operators.tier_model import TierModel


def compute_model_drift(profiles: DataFrame, model: TierModel) -> DataFrame:
    """Return each cluster's current feature means, their distance from the centroid, and its ``present_rank``."""
    cluster_stats = (
        model.score(profiles.filter(is_complete()))
        .groupBy(CLUSTER_ID)
        .agg(
            F.count("*").alias("regions"),
            *(avg(name).alias(name) for name in FEATURE_COLUMNS),
            sqrt(
                sum(avg(col("offsets")[i]) ** 2 for i in range(len(FEATURE_COLUMNS)))
            ).alias("centre_shift"),
            F.min(REGION_KEY).alias("first_key"),
        )
    )
    has_members = col("regions").isNotNull()
    rank_window = Window.partitionBy(has_members).orderBy(
        expr("kemiskinan_mean - ipm_mean"), "first_key"
    )
    cluster_labels = model.labelled_table(profiles.sparkSession).select(
        CLUSTER_ID, LABEL
    )
    return cluster_labels.join(cluster_stats, CLUSTER_ID, "full").select(
        CLUSTER_ID,
        LABEL,
        zeroifnull("regions").alias("regions"),
        *FEATURE_COLUMNS,
        "centre_shift",
        when(has_members, row_number().over(rank_window)).alias("present_rank"),
    )


def find_tier_outliers(
    profiles: DataFrame, model: TierModel, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` regions farthest from each tier's centroid, with the feature that deviates most."""
    scored_df = model.score(profiles.filter(is_complete()))
    outliers_df = top_n_per_group(
        scored_df, [LABEL], [desc("distance"), asc(REGION_KEY)], top_n
    )
    max_offset_idx = array_argmin(transform("offsets", lambda offset: -F.abs(offset)))
    return outliers_df.select(
        LABEL,
        "list_pos",
        REGION_KEY,
        NAME,
        "distance",
        get(lit(list(FEATURE_COLUMNS)), max_offset_idx).alias("main_feature"),
    )


def compute_silhouettes(scaled: Standardized, model: TierModel) -> DataFrame:
    """Return each complete profile's ``silhouette`` under squared distance, and its nearest other tier.

    The mean squared distance to a tier's members equals the squared distance to their mean plus their
    variance, so the result is exact without any pairwise comparison of regions.
    """
    scored_df = model.score(scaled.points)
    scaled_cols = scaled.axes
    stats_df = scored_df.groupBy("tier_rank").agg(
        F.count("*"), array(*map(avg, scaled_cols)), sum(map(var_pop, scaled_cols))
    )
    tier_stats = sorted(stats_df.collect())
    if len(tier_stats) < 2:
        return scored_df.selectExpr(
            REGION_KEY,
            LABEL,
            "string(NULL) AS next_cluster",
            "double(NULL) AS silhouette",
        )

    ranks, sizes, means, variances = map(list, zip(*tier_stats, strict=True))
    tier_idx = (array_position(lit(ranks), col("tier_rank")) - 1).cast("int")
    tier_size = get(lit(sizes), tier_idx)
    mean_distances = [
        col("_to_means")[i] + variance for i, variance in enumerate(variances)
    ]
    distances_df = (
        with_group_constants(scored_df, "_means", "array<array<double>>", {None: means})
        .withColumn(
            "_to_means", squared_distances(scaled_cols, "_means", len(tier_stats))
        )
        .withColumns(
            {
                "inside": try_divide(
                    get(array(*mean_distances), tier_idx) * tier_size, tier_size - 1
                ),
                "others": array(
                    *(
                        when(tier_idx != i, distance)
                        for i, distance in enumerate(mean_distances)
                    )
                ),
            }
        )
    )
    intra_dist = col("inside")
    inter_dist = array_min("others")
    return distances_df.select(
        REGION_KEY,
        LABEL,
        model.legend.label(get(lit(ranks), array_argmin(col("others")))).alias(
            "next_cluster"
        ),
        coalesce(
            try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)),
            lit(0.0),
        ).alias("silhouette"),
    )


def compare_initializations(scaled: Standardized, config: KMeansConfig) -> DataFrame:
    """Return the final centroids and cost for each k-means initialization.

    ``kept`` flags the best run, and ``agreement`` is the adjusted Rand index against that run.
    """
    with PointBlocks(scaled, config.seed) as blocks:
        runs = kmeans.run_lloyd(blocks, kmeans.init_centroids(blocks, config), config)
        best_run = kmeans.get_single_fit(kmeans.select_best_clusterings(runs), config.k)
        contingency_tables = blocks.totals(
            kmeans_tasks.shared_members,
            [(None, (run.centres, best_run.centres)) for run in runs],
        )
    records = (
        (
            run.number,
            run.centres.ravel().tolist(),
            run.cost,
            run is best_run,
            adjusted_rand_index(table, config.k),
        )
        for run, table in zip(runs, contingency_tables, strict=True)
    )
    schema = "start_no int, centres array<double>, cost double, kept boolean, agreement double"
    return create_local_df(scaled.rows.sparkSession, sorted(records), schema)


def compare_cluster_counts(
    scaled: Standardized, k_values: Sequence[int], config: KMeansConfig
) -> DataFrame:
    """Return the best fit for each k with enough distinct points. ``suggested`` flags the highest silhouette."""
    with PointBlocks(scaled, config.seed) as blocks:
        runs = kmeans.run_lloyd(
            blocks, kmeans.init_centroids(blocks, config, k_values), config
        )
        fits = [
            best_run
            for k in sorted(k_values)
            for best_run in kmeans.select_best_clusterings(
                run for run in runs if len(run.centres) == k
            ).values()
        ]
        jobs = [
            (None, (fit.centres, fit.sizes, fit.means, fit.variances)) for fit in fits
        ]
        silhouette_sums = [
            total.item() for total in blocks.totals(kmeans_tasks.silhouette_sum, jobs)
        ]

    records = (
        (
            len(fit.centres),
            int(fit.sizes.sum()),
            fit.centres.ravel().tolist(),
            fit.cost,
            silhouette_sums[i] / fit.sizes.sum(),
            int(fit.sizes.min()),
            i == silhouette_sums.index(max(silhouette_sums)),
        )
        for i, fit in enumerate(fits)
    )
    schema = """k int, regions bigint, centres array<double>, cost double, silhouette double,
        smallest_cluster bigint, suggested boolean"""
    return create_local_df(scaled.rows.sparkSession, records, schema)


def adjusted_rand_index(contingency: np.ndarray, k: int) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from a flattened contingency table."""

    def count_pairs(counts: np.ndarray) -> int:
        return sum(count * (count - 1) // 2 for count in map(int, np.ravel(counts)))

    table = contingency.reshape(k, -1)
    cell_pairs = count_pairs(table)
    row_pairs = count_pairs(table.sum(axis=1))
    col_pairs = count_pairs(table.sum(axis=0))
    total_pairs = count_pairs(table.sum())
    if cell_pairs == row_pairs == col_pairs:
        return 1.0
    return (
        2
        * (cell_pairs * total_pairs - row_pairs * col_pairs)
        / ((row_pairs + col_pairs) * total_pairs - 2 * row_pairs * col_pairs)
    )
