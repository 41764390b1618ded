"""A tier model persisted across releases so that tiers stay comparable."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, col, expr, get, lit, sqrt

from panelspark.columns import CLUSTER_ID, FEATURE_COLUMNS
from panelspark.errors import PanelError, TooFewPointsError
from panelspark.functions.distances import array_argmin, squared_distances
from panelspark.functions.labels import Legend
from panelspark.operators import kmeans
from panelspark.operators.frames import (
    collect_bounded,
    create_local_df,
    require_columns,
    with_group_constants,
)
from panelspark.operators.kmeans import PointBlocks, CentroidState
from panelspark.operators.scaling import Moments, Standardized
from panelspark.operators.tiers import (
    DEFAULT_TIERING,
    TieringConfig,
    assign_tiers,
    rank_clusters,
)

SCALE_COLUMNS = tuple(f"{name}_scale" for name in FEATURE_COLUMNS)
MAX_CENTRES = 256

_SCHEMA = ", ".join(
    [
        f"{CLUSTER_ID} bigint",
        *(f"{name} double" for name in FEATURE_COLUMNS + SCALE_COLUMNS),
    ]
)
_MATRIX_TYPE = "array<array<double>>"


@dataclass(frozen=True, eq=False)
class TierModel:
    """Centroids in original feature units and the scales that normalize offsets from them, ordered by id."""

    ids: tuple[int, ...]
    centres: np.ndarray
    scales: np.ndarray
    legend: Legend = Legend()

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "TierModel":
        """Load a model from ``cluster_raw``, the four features and their ``_scale`` columns.

        A scale of 0 is treated as 1.
        """
        columns = [CLUSTER_ID, *FEATURE_COLUMNS, *SCALE_COLUMNS]
        require_columns(model_df, columns, "the tier model")
        rows = sorted(
            collect_bounded(
                model_df.select(*columns), MAX_CENTRES, "centres in the tier model"
            )
        )
        if not rows:
            raise PanelError("the tier model has no centres")
        centroids, scales = np.hsplit(np.array([row[1:] for row in rows], float), 2)
        return cls(
            tuple(row[0] for row in rows), centroids, np.where(scales == 0, 1.0, scales)
        )

    @classmethod
    def from_standardized(
        cls, centroids: np.ndarray, moments: Moments, ids: tuple[int, ...] = ()
    ) -> "TierModel":
        """Build a model from centroids given as z-scores. Ids default to a sequence starting at 0."""
        scales = np.tile(moments.scales, (len(centroids), 1))
        return cls(
            ids or tuple(range(len(centroids))), moments.restore(centroids), scales
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame that ``from_table`` can load."""
        values = np.hstack([self.centres, self.scales]).tolist()
        return create_local_df(
            spark,
            ([id_, *row] for id_, row in zip(self.ids, values, strict=True)),
            _SCHEMA,
        )

    @property
    def ranks(self) -> list[int]:
        """The rank of each centroid by its development index minus poverty rate. Ties go to the smaller id."""
        positive_idx, negative_idx = (
            FEATURE_COLUMNS.index(name) for name in DEFAULT_TIERING.ranked_by
        )
        rank_order = np.argsort(
            self.centres[:, negative_idx] - self.centres[:, positive_idx], kind="stable"
        )
        return (rank_order.argsort() + 1).tolist()

    def labelled_table(self, spark: SparkSession) -> DataFrame:
        """Return the model table with each centroid's label and colour."""
        rank = get(
            lit(self.ranks),
            array_position(lit(list(self.ids)), col(CLUSTER_ID)).cast("int") - 1,
        )
        return self.to_table(spark).withColumns(self.legend.columns(rank))

    def score(self, profiles: DataFrame) -> DataFrame:
        """Assign each row to its nearest centroid without a shuffle. Ties go to the smaller id.

        Adds ``cluster_raw``, ``tier_rank``, ``cluster``, ``cluster_color``, ``distance`` and
        ``offsets``, the scaled difference from the centroid in each feature. Rows with a missing
        feature get nulls and the label ``No Data``.
        """
        constants = {
            "_centres": (_MATRIX_TYPE, self.centres.tolist()),
            "_scales": (_MATRIX_TYPE, self.scales.tolist()),
            "_ids": ("array<bigint>", self.ids),
            "_ranks": ("array<int>", self.ranks),
        }
        for name, (data_type, value) in constants.items():
            profiles = with_group_constants(profiles, name, data_type, {None: value})
        offsets = (
            f"({name} - _centres[_nearest][{i}]) / _scales[_nearest][{i}]"
            for i, name in enumerate(FEATURE_COLUMNS)
        )
        return (
            profiles.withColumn(
                "_squares",
                squared_distances(
                    FEATURE_COLUMNS, "_centres", len(self.ids), "_scales"
                ),
            )
            .withColumn("_nearest", array_argmin(col("_squares")))
            .withColumns(
                {
                    CLUSTER_ID: expr("_ids[_nearest]"),
                    "tier_rank": expr("_ranks[_nearest]"),
                    "distance": sqrt(array_min("_squares")),
                    "offsets": expr(f"array({', '.join(offsets)})"),
                }
            )
            .withColumns(self.legend.columns(col("tier_rank")))
            .drop(*constants, "_squares", "_nearest")
        )


def train_model(
    scaled: Standardized, config: TieringConfig = DEFAULT_TIERING
) -> tuple[TierModel, list[int]]:
    """Fit a model and return it with its cluster sizes. Ids start at 0 and run from best tier to worst."""
    best_fit = kmeans.get_single_fit(kmeans.fit(scaled, config.kmeans), config.kmeans.k)
    moments = scaled.moments[None]
    rank_order = rank_clusters(scaled, {None: best_fit.centres}, config)[None]
    return (
        TierModel.from_standardized(best_fit.means[rank_order], moments),
        best_fit.sizes[rank_order].astype(int).tolist(),
    )


def refit_model(
    scaled: Standardized, model: TierModel, config: TieringConfig = DEFAULT_TIERING
) -> tuple[TierModel, DataFrame]:
    """Warm-start k-means from the model's centroids and iterate until no assignment changes.

    The refit is deterministic and preserves cluster ids. Returns the new model and the complete
    profiles, each with its initial assignment in ``start_cluster_raw``, its final assignment in
    ``cluster_raw``, its tier and its ``distance`` to the final centroid.
    """
    if not scaled.moments:
        raise TooFewPointsError("no complete profile to refit the model on")
    moments = scaled.moments[None]
    scaled_cols = scaled.axes
    initial_state = CentroidState(None, 1, moments.standardize(model.centres))
    with PointBlocks(scaled) as blocks:
        (final_fit,) = kmeans.run_lloyd(
            blocks, [initial_state], replace(config.kmeans, tolerance=0.0), refill=False
        )

    initial_df = kmeans.assign_clusters(
        scaled.points, scaled_cols, {None: initial_state.centres}
    ).withColumnRenamed(CLUSTER_ID, "_start")
    tiered_df = assign_tiers(
        replace(scaled, rows=initial_df), {None: final_fit.centres}, config
    )
    ids = lit(list(model.ids)).cast("array<bigint>")
    assignments = with_group_constants(
        tiered_df, "_final", _MATRIX_TYPE, {None: final_fit.means.tolist()}
    ).withColumns(
        {
            "distance": sqrt(
                get(
                    squared_distances(scaled_cols, "_final", len(model.ids)), CLUSTER_ID
                )
            ),
            "start_cluster_raw": get(ids, "_start"),
            CLUSTER_ID: get(ids, CLUSTER_ID),
        }
    )
    return TierModel.from_standardized(
        final_fit.means, moments, model.ids
    ), assignments.drop("_final", "_start", *scaled_cols)
