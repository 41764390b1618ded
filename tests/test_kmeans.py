"""Test k-means and cluster ranking on small synthetic inputs and edge cases."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans as MLlibKMeans
from pyspark.ml.feature import VectorAssembler

from panelspark.columns import FEATURE_COLUMNS, REGION_KEY
from panelspark.errors import TooFewPointsError
from panelspark.operators import kmeans
from panelspark.operators.frames import create_local_df
from panelspark.operators.kmeans import KMeansConfig, PointBlocks, CentroidState
from panelspark.operators.scaling import add_principal_components, standardize
from panelspark.operators.tier_model import TierModel, train_model
from panelspark.operators.tier_quality import (
    compare_cluster_counts,
    compare_initializations,
    compute_silhouettes,
)
from panelspark.operators.tiers import fit_tiers, fit_tiers_by
from tests.support.checks import assert_same_rows, records
from tests.support.tiers import assert_valid_tiers


def regions(spark, *vectors):
    rows = [(f"R{idx:03d}", *vector) for idx, vector in enumerate(vectors)]
    return create_local_df(
        spark,
        rows,
        ", ".join(
            [f"{REGION_KEY} string", *(f"{name} double" for name in FEATURE_COLUMNS)]
        ),
    )


def planted(spark, num_rows: int, noise: float):
    """Generate regions around four known centroids. The ``planted`` column holds the rank of the true centroid."""

    def add_noise(expr: str, salt: int) -> str:
        return f"{expr} + {noise}D * (hash(id, {salt}) / 2147483648D + hash({salt}, id) / 2147483648D)"

    return spark.range(num_rows).selectExpr(
        f"string(id) AS {REGION_KEY}",
        "id % 4 + 1 AS planted",
        f"{add_noise('80 - 12 * (id % 4)', 1)} AS ipm_mean",
        f"{add_noise('5 + 10 * (id % 4)', 2)} AS kemiskinan_mean",
        f"{add_noise('20 * (id % 2)', 3)} AS ipm_trend",
        f"{add_noise('-8 * (id % 4)', 4)} AS kemiskinan_trend",
    )


def test_recovers_ground_truth_tiers(spark):
    assert (
        fit_tiers(planted(spark, 20_000, noise=1))
        .filter("cluster != concat('Klaster ', planted)")
        .isEmpty()
    )


def test_cost_on_overlapping_clusters_is_no_worse_than_mllib_and_independent_of_partitioning(
    spark,
):
    df = planted(spark, 30_000, noise=25)
    assert_valid_tiers(records(fit_tiers(df)), extra_cost=0.005)

    scaled = standardize(df)
    original_fit, repartitioned_fit = (
        kmeans.fit(dataset, KMeansConfig())[None]
        for dataset in (scaled, standardize(df.repartition(3, REGION_KEY)))
    )
    vectors_df = VectorAssembler(inputCols=scaled.axes, outputCol="features").transform(
        scaled.points
    )
    assert (
        original_fit.cost
        <= 1.005
        * MLlibKMeans(k=4, seed=1, maxIter=100).fit(vectors_df).summary.trainingCost
    )
    assert repartitioned_fit.cost == pytest.approx(original_fit.cost)


def test_outlier_gets_its_own_cluster(spark):
    df = (
        planted(spark, 50_000, noise=1)
        .drop("planted")
        .union(regions(spark, (1e6, 5.0, 1e6, 0.0)))
    )
    assert [
        row[REGION_KEY]
        for row in fit_tiers(df).filter("cluster = 'Klaster 1'").collect()
    ] == ["R000"]


def test_no_empty_clusters_when_most_points_are_duplicates(spark):
    duplicates_df = (
        planted(spark, 100_000, noise=0).filter("planted <= 2").drop("planted")
    )
    rare_df = regions(spark, (80.0, 5.0, 0.0, 0.5), (68.0, 15.0, 20.5, -8.0))
    sizes_df = fit_tiers(duplicates_df.union(rare_df)).groupBy("cluster").count()
    assert sorted(size for _, size in sizes_df.collect()) == [1, 1, 25_000, 25_000]


@pytest.mark.parametrize(
    "vectors",
    [[], [(1.0, None, 0.0, 0.0)], [(70.1, 9.0, 0.0, idx % 3) for idx in range(30)]],
)
def test_raises_on_too_few_distinct_points(spark, vectors):
    with pytest.raises(TooFewPointsError):
        fit_tiers(regions(spark, *vectors))


def test_score_ties_are_broken_by_smallest_region_key(spark):
    tiers_df = fit_tiers(
        regions(
            spark,
            (70, 10, 9, 0),
            (60, 0, 0, 0),
            (90, 5, 0, 0),
            (70, 10, 0, 0),
            (None, 1, 0, 0),
        )
    )
    labels = [row.cluster for row in tiers_df.orderBy(REGION_KEY).collect()]
    assert labels == ["Klaster 2", "Klaster 3", "Klaster 1", "Klaster 4", "No Data"]


def test_trained_model_breaks_ties_like_fit_tiers(spark):
    df = regions(spark, (70, 10, 9, 0), (60, 0, 0, 0), (65, 5, 0, 9), (80, 20, 9, 9))
    model, _ = train_model(standardize(df))
    expected_rows = [(f"R00{idx}", f"Klaster {idx + 1}") for idx in range(4)]
    for tiers_df in (model.score(df), fit_tiers(df)):
        assert_same_rows(tiers_df.select(REGION_KEY, "cluster"), expected_rows)


def test_restarts_with_different_local_optima_report_low_agreement(spark):
    angles = np.repeat(np.arange(9) * 2 * np.pi / 9, 3)
    ring_df = regions(
        spark, *((np.cos(angle), np.sin(angle), 0, 0) for angle in angles)
    )
    assert (
        min(
            run.agreement
            for run in compare_initializations(
                standardize(ring_df), KMeansConfig()
            ).collect()
        )
        < 0.8
    )


def test_initial_centroids_are_independent_of_partition_count(spark):
    def get_initial_centroids(num_partitions: int) -> np.ndarray:
        with PointBlocks(
            standardize(
                planted(spark, 500, noise=25).repartition(num_partitions, REGION_KEY)
            )
        ) as blocks:
            return np.array(
                [
                    state.centres
                    for state in kmeans.init_centroids(blocks, KMeansConfig(k=2))
                ]
            )

    np.testing.assert_allclose(get_initial_centroids(70), get_initial_centroids(1))


def test_grouped_tiers_are_independent_of_batch_size(spark):
    df = planted(spark, 243, noise=1).selectExpr(
        "*", f"int({REGION_KEY}) div 40 AS area"
    )
    expected_df = df.selectExpr(
        REGION_KEY, "if(area < 6, concat('Klaster ', planted), 'No Data') AS cluster"
    )
    for batch_size in (100, 2):
        tiers_df = fit_tiers_by(df, "area", groups_at_once=batch_size)
        assert_same_rows(tiers_df.select(REGION_KEY, "cluster"), records(expected_df))


def test_cost_decreases_each_iteration_and_is_unaffected_by_cache_eviction(spark):
    scaled = standardize(planted(spark, 2000, noise=25))
    initial_state = CentroidState(None, 1, np.eye(4))
    with PointBlocks(scaled) as blocks:

        def compute_cost(iterations: int) -> float:
            return kmeans.run_lloyd(
                blocks,
                [initial_state],
                replace(KMeansConfig(), max_iterations=iterations),
            )[0].cost

        costs = [compute_cost(iterations) for iterations in (1, 2, 3)]
        spark.catalog.clearCache()
        assert compute_cost(3) == pytest.approx(costs[2])
    assert costs[0] > costs[1] > costs[2]


def test_k_sweep_stops_at_distinct_point_count(spark):
    scaled = standardize(regions(spark, *[(idx % 3, 0, 0, 0) for idx in range(7)]))
    fits_df = compare_cluster_counts(scaled, range(2, 6), KMeansConfig())
    assert_same_rows(fits_df.select("k", "suggested"), [(2, False), (3, True)])
    assert_same_rows(
        fits_df.filter("k = 3").select("cost", "silhouette", "smallest_cluster"),
        [(0.0, 1.0, 2)],
    )


def test_constant_features_standardize_to_zero_despite_floating_point_error(spark):
    scaled = standardize(
        regions(spark, (0.1 + 0.2, 5, 0, 0), (0.3, 5, 0, 0), (None, 99, 7, 7))
    )
    assert_same_rows(
        scaled.rows.select(*scaled.axes), [(0.0,) * 4, (0.0,) * 4, (None,) * 4]
    )
    assert_same_rows(
        add_principal_components(scaled).select("pc1", "pc2", "pc1_share").distinct(),
        [(0.0, 0.0, 0.0)],
    )


def test_silhouettes_for_singleton_cluster_and_single_tier(spark):
    model = TierModel(
        (0, 1), np.array([[80.0, 5, 0, 0], [50, 30, 0, 0]]), np.ones((2, 4))
    )
    nearby_points = [(80, 5, 0, 0), (81, 5, 0, 0)]
    one_tier_df = compute_silhouettes(
        standardize(regions(spark, *nearby_points)), model
    )
    two_tiers_df = compute_silhouettes(
        standardize(regions(spark, *nearby_points, (50, 30, 0, 0))), model
    )
    assert_same_rows(one_tier_df.drop(REGION_KEY), [("Klaster 1", None, None)] * 2)
    assert_same_rows(
        two_tiers_df.filter("cluster = 'Klaster 2'"),
        [("R002", "Klaster 2", "Klaster 1", 0.0)],
    )


def test_model_save_load_roundtrip(spark, folder):
    model_params = np.random.default_rng(0).uniform(0.1, 90, (2, 3, 4))
    loaded_model = TierModel.from_table(
        folder.publish_table(
            "model", TierModel((-4, 2, 2**40), *model_params).to_table(spark)
        )
    )
    assert loaded_model.ids == (-4, 2, 2**40)
    assert np.array_equal([loaded_model.centres, loaded_model.scales], model_params)
