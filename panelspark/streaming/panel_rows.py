"""Streaming jobs for out-of-order panel rows. ``keys_df`` holds the distinct region keys that have a shape."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from panelspark.columns import (
    CLUSTER_ID,
    FEATURE_COLUMNS,
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    PROFILE_COLUMNS,
    YEAR,
)
from panelspark.errors import TooFewPointsError
from panelspark.operators import kmeans
from panelspark.operators.frames import with_group_constants
from panelspark.operators.imputation import gap_estimates
from panelspark.operators.kmeans import PointBlocks, CentroidState
from panelspark.operators.matching import keyed
from panelspark.operators.profiles import profile_regions
from panelspark.operators.scaling import is_complete, standardize
from panelspark.operators.series import build_series
from panelspark.operators.skew import LookupTable
from panelspark.operators.tier_model import TierModel
from panelspark.operators.tiers import DEFAULT_TIERING, TieringConfig, assign_tiers
from panelspark.session import checkpoint
from panelspark.sources.folders import Folder
from panelspark.sources.stored_tables import AffectedKeys, UpsertTable
from panelspark.streaming.job import StatefulJob, StreamJob

# A standard deviation computed from sums of squares is floating-point noise below this fraction of the mean.
_EPSILON = 1e-6


class ProfileStream(StatefulJob):
    """Incrementally updates each region's profile. The state is one fixed-size aggregate per key."""

    def __init__(self, folder: Folder, keys_df: DataFrame):
        super().__init__(folder)
        self.keys = LookupTable(keys_df, [REGION_KEY])
        self.profiles = UpsertTable(folder / "profiles", [REGION_KEY])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return profile_regions(keyed(stream_df)).select(*PROFILE_COLUMNS, "panel_rows")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.profiles.upsert(version, self.keys.join(batch_df, [REGION_KEY]))

    def result(self) -> DataFrame:
        return self.profiles.read()


class OnlineTierStream(ProfileStream):
    """Updates the tier centroids with online k-means and saves them with their scaling after each batch.

    Each cluster is stored as sufficient statistics (count, sums and sums of squares), from which centroids and
    scales are derived. A batch reads only its changed profiles, removing them from their previous clusters and
    adding them to the nearest. Incremental updates can get stuck in a local optimum set by early data, so all
    profiles are refitted, from both the saved centroids and new initializations, when the changes since the last
    fit reach the fraction ``refit_threshold`` of all profiles or a scale shifts by more than that fraction.
    """

    def __init__(
        self,
        folder: Folder,
        keys_df: DataFrame,
        tiering: TieringConfig = DEFAULT_TIERING,
        refit_threshold: float = 0.1,
    ):
        super().__init__(folder, keys_df)
        self.tiering = tiering
        self.upheaval = refit_threshold
        self.members = UpsertTable(folder / "members", [REGION_KEY])
        self.models = UpsertTable(folder / "model", [CLUSTER_ID])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        super().apply(batch_df, version)
        if not self.models.has(version) and not (
            self.models.has(version - 1) and self._follow(version)
        ):
            self._refit(version)

    def result(self) -> DataFrame:
        if not self.models.exists():
            raise TooFewPointsError(
                f"fewer than {self.tiering.kmeans.k} distinct complete feature vectors so far"
            )
        scaled = standardize(checkpoint(self.profiles.read()))
        centroids = scaled.moments[None].standardize(
            TierModel.from_table(self.models.read()).centres
        )
        return assign_tiers(scaled, {None: centroids}, self.tiering).drop(*scaled.axes)

    def _follow(self, version: int) -> bool:
        """Update the clusters incrementally from the batch's profiles. Return False if a full refit is needed."""
        model_df = self.models.read(version - 1)
        changed_df = self.profiles.changes(version)
        clusters = sorted(
            model_df.select(CLUSTER_ID, "sums", "unchallenged_changes").collect()
        )
        old_sums = np.array([cluster.sums for cluster in clusters])
        changes_since_refit = clusters[0].unchallenged_changes + changed_df.count()
        if changes_since_refit >= self.upheaval * old_sums[:, 0].sum():
            return False

        added_df = (
            TierModel.from_table(model_df)
            .score(changed_df.filter(is_complete()))
            .select(REGION_KEY, *FEATURE_COLUMNS, CLUSTER_ID)
        )
        removed_df = self.members.read(
            version - 1, AffectedKeys(changed_df.select(REGION_KEY))
        )
        new_sums = old_sums + self._sums(added_df) - self._sums(removed_df)
        if (
            not new_sums[:, 0].all()
            or np.abs(_scales(new_sums) / _scales(old_sums) - 1).max() > self.upheaval
        ):
            return False
        self.members.upsert(version, added_df)
        self._save(version, new_sums, changes_since_refit)
        return True

    def _refit(self, version: int) -> None:
        scaled = standardize(
            checkpoint(self.profiles.read(version).select(REGION_KEY, *FEATURE_COLUMNS))
        )
        config = self.tiering.kmeans
        if not scaled.moments:
            return
        with PointBlocks(scaled, config.seed) as blocks:
            initial_states = kmeans.init_centroids(blocks, config)
            if self.models.exists():
                centroids = TierModel.from_table(self.models.read()).centres
                initial_states.append(
                    CentroidState(None, 0, scaled.moments[None].standardize(centroids))
                )
            best_fit = kmeans.select_best_clusterings(
                kmeans.run_lloyd(blocks, initial_states, config)
            ).get(None)
        if best_fit:
            assigned_df = kmeans.assign_clusters(
                scaled.points, scaled.axes, {None: best_fit.centres}
            )
            self.members.replace(
                version,
                assigned_df.select(
                    REGION_KEY, *FEATURE_COLUMNS, col(CLUSTER_ID).cast("bigint")
                ),
            )
            self._save(version, self._sums(self.members.read(version)), unchallenged=0)

    def _sums(self, members_df: DataFrame) -> np.ndarray:
        """Return one row of sufficient statistics per cluster: count, feature sums and sums of squares."""
        sum_exprs = (
            F.sum(col(name) ** power) for power in (1, 2) for name in FEATURE_COLUMNS
        )
        sums = np.zeros((self.tiering.kmeans.k, 1 + 2 * len(FEATURE_COLUMNS)))
        for cluster_id, *values in (
            members_df.groupBy(CLUSTER_ID).agg(count("*"), *sum_exprs).collect()
        ):
            sums[cluster_id] = values
        return sums

    def _save(self, version: int, sums: np.ndarray, unchallenged: int) -> None:
        centroids, _ = np.hsplit(sums[:, 1:] / sums[:, :1], 2)
        model = TierModel(
            tuple(range(len(sums))), centroids, np.tile(_scales(sums), (len(sums), 1))
        )
        sums_by_cluster = dict(enumerate(sums.tolist()))
        model_df = with_group_constants(
            model.to_table(self.spark),
            "sums",
            "array<double>",
            sums_by_cluster,
            CLUSTER_ID,
        )
        self.models.replace(
            version,
            model_df.withColumn(
                "unchallenged_changes", lit(unchallenged).cast("bigint")
            ),
        )


class GapFillStream(StreamJob):
    """Imputes missing values as rows arrive.

    A late row shifts positions and changes neighbours, so the estimates for each key in a batch are
    recomputed from its stored series. The series are stored in a table rather than in streaming state,
    where a long series would have to fit into a single value.
    """

    def __init__(self, folder: Folder, keys_df: DataFrame):
        super().__init__(folder)
        self.keys = LookupTable(keys_df, [REGION_KEY])
        self.rows = UpsertTable(folder / "rows", [REGION_KEY, SOURCE_ORDER])
        self.estimates = UpsertTable(folder / "estimates", [SOURCE_ORDER, "measure"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.rows.upsert(
            version,
            self.keys.join(
                keyed(batch_df).select(REGION_KEY, SOURCE_ORDER, YEAR, *MEASURES),
                [SOURCE_ORDER],
            ),
        )
        affected_keys = AffectedKeys(self.rows.changes(version).select(REGION_KEY))
        series = build_series(
            checkpoint(self.rows.read(version, affected_keys)),
            affected_keys.table,
            MEASURES,
        )
        self.estimates.upsert(version, gap_estimates(series))

    def result(self) -> DataFrame:
        return self.estimates.read()


def _scales(sums: np.ndarray) -> np.ndarray:
    """Return each feature's population standard deviation across all clusters, or 1 for a constant feature."""
    means, mean_squares = np.split(sums[:, 1:].sum(axis=0) / sums[:, 0].sum(), 2)
    stddevs = np.sqrt((mean_squares - means**2).clip(0))
    return np.where(stddevs > _EPSILON * np.abs(means), stddevs, 1.0)
