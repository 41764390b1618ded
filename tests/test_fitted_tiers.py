"""Test the k-means jobs against an independent reference fit and the invariants of their output."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from panelspark.columns import FEATURE_COLUMNS, REGION_KEY, MEASURES
from panelspark.operators.tier_model import SCALE_COLUMNS
from panelspark.queries import clustering, profiles, saved_model, streams
from panelspark.queries.gaps_sql import BALANCED_PANEL
from tests.support import plain
from tests.support.checks import (
    assert_same_rows,
    expected,
    read_input_rows,
    records,
    run_sql,
)
from tests.support.layouts import run_job
from tests.support.tiers import COLORS, LABELS, assert_valid_tiers

COMPLETE_PROFILES_CLAUSE = (
    "WHERE ipm_mean IS NOT NULL AND kemiskinan_mean IS NOT NULL ORDER BY geo_name_clean"
)


@pytest.fixture
def complete(data_dir):
    return expected(data_dir, f"SELECT * FROM scored {COMPLETE_PROFILES_CLAUSE}")


@pytest.fixture
def points(complete):
    return plain.z_scores(plain.matrix(complete, FEATURE_COLUMNS))


def with_features(data_dir, rows):
    profiles_by_key = {
        row[REGION_KEY]: row for row in expected(data_dir, "SELECT * FROM profiles")
    }
    assert sorted(row[REGION_KEY] for row in rows) == sorted(profiles_by_key)
    return [profiles_by_key[row[REGION_KEY]] | row for row in rows]


def assert_valid_tiers_by(rows, group_col, features, **kwargs):
    groups = defaultdict(list)
    for row in rows:
        groups[row[group_col]].append(row)
    for group_rows in groups.values():
        vectors = {tuple(row[name] for name in features) for row in group_rows}
        if sum(None not in vector for vector in vectors) >= 4:
            assert_valid_tiers(group_rows, features, **kwargs)
        else:
            assert {row["cluster"] for row in group_rows} == {"No Data"}


def assert_valid_centres(tiers, sizes, complete):
    """Assert that the tier means are the centroids of a near-optimal fit, ordered from best to worst tier."""
    features = plain.matrix(complete, FEATURE_COLUMNS)
    centroids = plain.matrix(tiers, FEATURE_COLUMNS)
    assert [tier["cluster"] for tier in tiers] == LABELS
    assert sum(sizes) == len(complete)
    assert np.average(centroids, axis=0, weights=sizes) == pytest.approx(
        features.mean(axis=0)
    )
    labels = plain.pairwise_squared_distances(
        plain.z_scores(features), plain.z_scores(centroids, features)
    ).argmin(axis=1)
    assert np.abs(np.bincount(labels) - sizes).max() <= 0.01 * len(complete)
    assignments = (
        {"cluster": LABELS[idx], "cluster_color": COLORS[LABELS[idx]]} for idx in labels
    )
    assert_valid_tiers(
        [row | tier for row, tier in zip(complete, assignments, strict=True)]
    )


@pytest.mark.on_sample
def test_region_tiers(spark, data_dir):
    tiers_df = run_job(clustering.region_tiers, spark, data_dir)
    assert_same_rows(
        tiers_df.drop("cluster", "cluster_color"),
        expected(data_dir, "SELECT * FROM profiles"),
    )
    assert_valid_tiers(records(tiers_df))


def test_tier_report(spark, data_dir, complete):
    tiers = records(run_job(clustering.tier_report, spark, data_dir).orderBy("cluster"))
    assert_valid_centres(tiers, [tier["regions"] for tier in tiers], complete)
    for tier in tiers:
        assert tier["score"] == pytest.approx(
            tier["ipm_mean"] - tier["kemiskinan_mean"]
        )
        assert tier["cluster_color"] == COLORS[tier["cluster"]]


@pytest.mark.on_sample
def test_sampled_fit(spark, data_dir, complete):
    rows = with_features(
        data_dir, records(run_job(clustering.approx_tiers_sampled_fit, spark, data_dir))
    )
    assert_valid_tiers(rows, extra_cost=0.10, nearest_share=0.0)
    sample = [row for row in rows if row["in_sample"]]
    assert len(sample) == pytest.approx(
        min(len(complete), max(len(complete) / 10, 1000)), rel=0.15
    )
    assert "No Data" not in {row["cluster"] for row in sample}


@pytest.mark.on_sample
def test_tiers_per_province(spark, data_dir):
    tiers_df = run_job(clustering.tiers_per_province, spark, data_dir)
    provinces_sql = "SELECT geo_name_clean, coalesce(arg_min(provinsi, series_pos), '') AS provinsi FROM matched GROUP BY 1"
    assert_same_rows(
        tiers_df.select(REGION_KEY, "provinsi"), expected(data_dir, provinces_sql)
    )
    rows = with_features(data_dir, records(tiers_df))
    assert all(row["fitted"] == (row["cluster"] != "No Data") for row in rows)
    assert_valid_tiers_by(rows, "provinsi", FEATURE_COLUMNS)


def test_tiers_per_year(spark, data_dir):
    tiers_df = run_job(clustering.tiers_per_year, spark, data_dir)
    assert_same_rows(
        tiers_df.drop("cluster"),
        expected(data_dir, "SELECT * EXCLUDE (reports, conflicting) FROM yearly"),
    )
    assert_valid_tiers_by(records(tiers_df), "tahun", MEASURES, ranked_by=MEASURES)


def test_trajectory_clusters(spark, data_dir):
    trajectories = defaultdict(dict)
    for row in run_sql(data_dir, BALANCED_PANEL).to_pylist():
        trajectories[row[REGION_KEY]].update(
            {(name, row["tahun"]): row[name] for name in MEASURES}
        )
    rows = [
        row | trajectories.pop(row[REGION_KEY])
        for row in records(run_job(clustering.trajectory_clusters, spark, data_dir))
    ]
    assert not trajectories
    feature_keys = tuple(key for key in rows[0] if isinstance(key, tuple))
    assert_valid_tiers(rows, feature_keys)
    for name in MEASURES:
        trajectory_means = plain.matrix(
            rows, tuple(key for key in feature_keys if key[0] == name)
        ).mean(axis=1)
        np.testing.assert_allclose(
            plain.matrix(rows, (f"{name}_mean",))[:, 0], trajectory_means
        )


def test_online_tiers(spark, data_dir):
    tiers_df = run_job(streams.stream_online_tiers, spark, data_dir)
    expected_features = expected(
        data_dir, f"SELECT geo_name_clean, {', '.join(FEATURE_COLUMNS)} FROM profiles"
    )
    assert_same_rows(tiers_df.select(REGION_KEY, *FEATURE_COLUMNS), expected_features)
    assert_valid_tiers(records(tiers_df))


def test_restart_stability(spark, data_dir, points):
    runs = records(
        run_job(clustering.kmeans_restart_stability, spark, data_dir).orderBy(
            "start_no"
        )
    )
    assert [run["start_no"] for run in runs] == list(range(1, 11))
    (best_run,) = (run for run in runs if run["kept"])
    assert best_run is min(runs, key=lambda run: run["cost"])
    assert best_run["cost"] <= 1.05 * plain.best_kmeans_cost(points, 4)

    def compute_squared_distances(run):
        return plain.pairwise_squared_distances(
            points, np.reshape(run["centres"], (4, 4))
        )

    def get_same_cluster_mask(run):
        labels = compute_squared_distances(run).argmin(axis=1)
        return (labels[:, None] == labels)[np.triu_indices(len(points), 1)]

    for run in runs:
        assert run["cost"] == pytest.approx(
            compute_squared_distances(run).min(axis=1).sum()
        )
        assert (
            plain.kmeans_cost(points, compute_squared_distances(run).argmin(axis=1))
            > 0.99 * run["cost"]
        )
        run_mask = get_same_cluster_mask(run)
        best_mask = get_same_cluster_mask(best_run)
        chance_agreement = run_mask.mean() * best_mask.mean()
        adjusted_rand_index = ((run_mask & best_mask).mean() - chance_agreement) / (
            (run_mask.mean() + best_mask.mean()) / 2 - chance_agreement
        )
        assert run["agreement"] == pytest.approx(adjusted_rand_index)


def test_choose_k(spark, data_dir, points):
    fits = records(run_job(clustering.kmeans_choose_k, spark, data_dir).orderBy("k"))
    assert [fit["k"] for fit in fits] == list(range(2, 11))
    assert [fit for fit in fits if fit["suggested"]] == [
        max(fits, key=lambda fit: fit["silhouette"])
    ]
    for fit in fits:
        squared_distances = plain.pairwise_squared_distances(
            points, np.reshape(fit["centres"], (fit["k"], 4))
        )
        assert fit["regions"] == len(points)
        assert fit["cost"] == pytest.approx(squared_distances.min(axis=1).sum())
        assert fit["cost"] <= 1.05 * plain.best_kmeans_cost(points, fit["k"])
        assert (
            fit["smallest_cluster"]
            == np.bincount(squared_distances.argmin(axis=1), minlength=fit["k"]).min()
            > 0
        )
        assert fit["silhouette"] == pytest.approx(
            plain.compute_silhouettes(points, squared_distances.argmin(axis=1))[
                0
            ].mean()
        )


@pytest.mark.on_sample
def test_warm_start(spark, data_dir, complete, points):
    model = sorted(
        read_input_rows(data_dir, "tier_model"),
        key=lambda centroid: centroid["cluster_raw"],
    )
    cluster_ids = [centroid["cluster_raw"] for centroid in model]
    features = plain.matrix(complete, FEATURE_COLUMNS)
    initial_centroids = plain.z_scores(plain.matrix(model, FEATURE_COLUMNS), features)
    initial_labels, (final_labels, centroids) = plain.pairwise_squared_distances(
        points, initial_centroids
    ).argmin(axis=1), plain.run_lloyd(points, initial_centroids)
    ranked_labels = sorted(
        set(final_labels),
        key=lambda label: -(features[final_labels == label] @ [1, -1, 0, 0]).mean(),
    )
    expected_rows = [
        (
            row[REGION_KEY],
            cluster_ids[final],
            cluster_ids[initial],
            f"Klaster {ranked_labels.index(final) + 1}",
            np.linalg.norm(point - centroids[final]),
        )
        for row, point, initial, final in zip(
            complete, points, initial_labels, final_labels, strict=True
        )
    ]
    assert_same_rows(
        run_job(clustering.kmeans_warm_start, spark, data_dir), expected_rows
    )


def test_fit_and_apply(spark, data_dir, complete):
    tiers = records(
        run_job(clustering.tier_model_fit_and_apply, spark, data_dir).orderBy("cluster")
    )
    assert_valid_centres(tiers, [tier["trained_regions"] for tier in tiers], complete)
    scales = plain.matrix(complete, FEATURE_COLUMNS).std(axis=0)
    np.testing.assert_allclose(plain.matrix(tiers, SCALE_COLUMNS), [scales] * 4)

    revised_features = plain.matrix(
        expected(
            data_dir, f"SELECT * FROM revised_profiles {COMPLETE_PROFILES_CLAUSE}"
        ),
        FEATURE_COLUMNS,
    )
    applied_counts = Counter(
        plain.pairwise_squared_distances(
            revised_features / scales, plain.matrix(tiers, FEATURE_COLUMNS) / scales
        ).argmin(axis=1)
    )
    assert [tier["applied_regions"] for tier in tiers] == [
        applied_counts[idx] for idx in range(4)
    ]


def test_silhouettes_match_pairwise_reference(spark, data_dir, complete, points):
    scores, neighbour_tiers = plain.compute_silhouettes(
        points, np.array([row["cluster"] for row in complete])
    )
    results = zip(complete, neighbour_tiers.tolist(), scores.tolist(), strict=True)
    expected_rows = [
        (row[REGION_KEY], row["cluster"], tier, score) for row, tier, score in results
    ]
    assert_same_rows(
        run_job(saved_model.tier_silhouette, spark, data_dir), expected_rows
    )


def test_principal_components_match_svd(spark, data_dir, complete, points):
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    projected = points @ (components[:2] * np.sign(components[:2, :1])).T
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:2].tolist()
    expected_rows = [
        (row[REGION_KEY], *coords, *variance_ratios)
        for row, coords in zip(complete, projected.tolist(), strict=True)
    ]
    assert_same_rows(
        run_job(profiles.profile_principal_components, spark, data_dir), expected_rows
    )
