"""Invariant checks for fitted tiers."""

import numpy as np

from panelspark.columns import FEATURE_COLUMNS
from tests.support import plain

LABELS = ["Klaster 1", "Klaster 2", "Klaster 3", "Klaster 4"]
COLORS = dict(
    zip(
        [*LABELS, "No Data"],
        ["#22c55e", "#3b82f6", "#f59e0b", "#ef4444", "#9ca3af"],
        strict=True,
    )
)


def assert_valid_tiers(
    rows: list[dict],
    features: tuple[str, ...] = FEATURE_COLUMNS,
    ranked_by: tuple[str, str] = ("ipm_mean", "kemiskinan_mean"),
    extra_cost: float = 0.05,
    nearest_share: float = 0.99,
) -> None:
    """Assert that there are four ranked tiers with a k-means cost close to that of an independent reference fit.

    A row must be labelled ``No Data`` if and only if it has a null feature.
    """
    for row in rows:
        assert (row["cluster"] == "No Data") == any(
            row[name] is None for name in features
        )
        assert (
            row.get("cluster_color", COLORS[row["cluster"]]) == COLORS[row["cluster"]]
        )

    complete_rows = [row for row in rows if row["cluster"] != "No Data"]
    points = plain.z_scores(plain.matrix(complete_rows, features))
    labels = np.array([LABELS.index(row["cluster"]) for row in complete_rows])
    assert set(labels) == {0, 1, 2, 3}
    assert (
        plain.kmeans_cost(points, labels)
        <= (1 + extra_cost) * plain.best_kmeans_cost(points, 4) + 1e-9
    )

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        plain.pairwise_squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= nearest_share

    scores = plain.matrix(complete_rows, ranked_by) @ [1, -1]
    assert np.all(
        np.diff([scores[labels == label].mean() for label in range(4)]) <= 1e-9
    )
