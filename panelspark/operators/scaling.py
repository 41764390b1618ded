"""Feature standardization and principal component analysis (PCA)."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, when

from panelspark.columns import FEATURE_COLUMNS
from panelspark.operators.frames import collect_bounded, with_group_constants

# Maximum number of groups scaled and clustered at once. A few statistics per group are collected and broadcast.
MAX_GROUPS = 1024

# Averaging equal values introduces floating-point error. A relative standard deviation below this is treated as 0.
_EPSILON = 1e-10


@dataclass(frozen=True)
class Moments:
    """A group's row count, feature means and population standard deviations (0 for a constant feature)."""

    count: int
    means: np.ndarray
    deviations: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """The standard deviations, with 1 substituted for constant features."""
        return np.where(self.deviations > 0, self.deviations, 1.0)

    def standardize(self, points: np.ndarray) -> np.ndarray:
        """Convert points from the original feature units to z-scores."""
        return np.where(self.deviations > 0, (points - self.means) / self.scales, 0.0)

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Convert z-scores back to the original feature units."""
        return points * self.deviations + self.means


@dataclass(frozen=True)
class Standardized:
    """Rows with a ``_z`` column per feature. The z-scores are null if any feature is null.

    ``moments`` has an entry for each group with complete rows. If ``by`` is unset, its only key is ``None``.
    """

    rows: DataFrame
    features: tuple[str, ...]
    by: str | None
    moments: dict[Hashable, Moments]

    @property
    def axes(self) -> list[str]:
        """The names of the z-score columns."""
        return [f"{name}_z" for name in self.features]

    @property
    def points(self) -> DataFrame:
        """The rows with no null features."""
        return self.rows.filter(is_complete(self.features))


def is_complete(features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return whether all of the row's features are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in features))


def group_column(by: str | None) -> Column:
    """Return the grouping column aliased as ``group``, or a null literal if ``by`` is unset."""
    return (col(by) if by else lit(None).cast("int")).alias("group")


def standardize(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, by: str | None = None
) -> Standardized:
    """Compute z-scores from the mean and population standard deviation, per non-null value of ``by`` if given.

    Incomplete rows are excluded from the statistics, and constant features score 0. ``df`` is scanned
    here and again downstream, so it should be checkpointed.
    """
    stats_df = (
        df.filter(is_complete(features))
        .groupBy(group_column(by))
        .agg(
            F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
        )
    )
    moments = {}
    for group, count, *statistics in collect_bounded(
        stats_df, MAX_GROUPS, "groups to scale at once"
    ):
        means, stddevs = np.array(statistics)
        moments[group] = Moments(
            count, means, np.where(stddevs > _EPSILON * np.abs(means), stddevs, 0.0)
        )

    constants = {
        group: [stats.means.tolist(), stats.deviations.tolist()]
        for group, stats in moments.items()
    }
    z_scores = {
        f"{name}_z": when(
            is_complete(features),
            expr(
                f"coalesce(try_divide(`{name}` - _moments[0][{i}], _moments[1][{i}]), 0)"
            ),
        )
        for i, name in enumerate(features)
    }
    scaled_df = with_group_constants(
        df, "_moments", "array<array<double>>", constants, by
    ).withColumns(z_scores)
    return Standardized(scaled_df.drop("_moments"), tuple(features), by, moments)


def add_principal_components(
    scaled: Standardized, num_components: int = 2
) -> DataFrame:
    """Add the projections ``pc1``, ``pc2``, ... and their explained variance ratios (``_share``) to each point.

    Each component's sign is chosen so that its first non-negligible loading is positive.
    """
    z_cols = scaled.axes
    covariance_exprs = (
        f"coalesce(covar_pop({col_a}, {col_b}), 0)"
        for col_a in z_cols
        for col_b in z_cols
    )
    covariance = np.array(scaled.points.selectExpr(*covariance_exprs).first()).reshape(
        len(z_cols), len(z_cols)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variance_ratios = eigenvalues.clip(0) / (covariance.trace() or 1.0)

    columns = {}
    for component in range(1, num_components + 1):
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings) > 1e-9][0])
        columns[f"pc{component}"] = sum(
            col(z_col) * weight
            for z_col, weight in zip(z_cols, loadings.tolist(), strict=True)
        )
        columns[f"pc{component}_share"] = lit(float(variance_ratios[-component]))
    return scaled.points.withColumns(columns)
