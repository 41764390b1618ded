"""Batched k-means that updates every restart, group and k in a single pass over the points.

MLlib fits one model per call and does not accept initial centroids from Python. Ten restarts for each of
thirty provinces would need three hundred sequential fits, and a warm start would be impossible. Here each
iteration is one Spark job: tasks sum their points by nearest centroid for all models, and only those small
partial aggregates are collected to the driver.

Each restart is initialised by greedy k-means++ over all points, with one pass per centroid shared by all restarts.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelspark.columns import CLUSTER_ID, REGION_KEY
from panelspark.errors import TooFewPointsError
from panelspark.functions.distances import array_argmin, squared_distances
from panelspark.operators import kmeans_tasks
from panelspark.operators.frames import with_group_constants
from panelspark.operators.scaling import Standardized, group_column

cloudpickle.register_pickle_by_value(kmeans_tasks)

# Above this many partitions, partial results are merged in a shuffle first, so the driver collects at most this many per job.
_MAX_RESULTS = 64
# Standardised points whose squared distance is below this threshold are treated as identical.
_SAME_POINT_TOLERANCE = 1e-20


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. A restart converges once an iteration reassigns at most a ``tolerance`` fraction of the points."""

    k: int = 4
    starts: int = 10
    max_iterations: int = 300
    seed: int = 42
    tolerance: float = 0.002


@dataclass(frozen=True, eq=False)
class CentroidState:
    """The centroids of one restart within one group. ``previous`` holds the centroids of the previous iteration."""

    group: Hashable
    number: int
    centres: np.ndarray
    previous: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster statistics from assigning every point of a group to its nearest centroid in ``centres``."""

    group: Hashable
    number: int
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    moved: float

    @classmethod
    def from_sums(cls, state: CentroidState, sums: np.ndarray) -> "Clustering":
        """Build a clustering from the output of ``cluster_sums``. An empty cluster uses its centroid as its mean."""
        sizes, reassigned, squared_norms = sums[:, :3].T
        means = np.divide(
            sums[:, 3:],
            sizes[:, None],
            out=state.centres.copy(),
            where=sizes[:, None] > 0,
        )
        variances = (squared_norms / sizes.clip(1) - (means**2).sum(axis=1)).clip(0)
        moved = sizes.sum() if state.previous is None else reassigned.sum()
        return cls(
            state.group, state.number, state.centres, sizes, means, variances, moved
        )

    @property
    def shifts(self) -> np.ndarray:
        """The squared distance from each centroid to its cluster mean."""
        return ((self.means - self.centres) ** 2).sum(axis=1)

    @property
    def cost(self) -> float:
        """The sum of squared distances from the points to their centroids (inertia)."""
        return float(self.sizes @ (self.variances + self.shifts))

    @property
    def is_full(self) -> bool:
        """Whether every cluster is non-empty."""
        return bool(self.sizes.all())

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence: reassignments are within ``tolerance``, or the centroids already equal the cluster means."""
        return (
            self.moved <= tolerance * self.sizes.sum()
            or self.shifts.max() < _SAME_POINT_TOLERANCE
        )

    def next_start(self, replacement: np.ndarray | None = None) -> CentroidState:
        """Move each centroid to its cluster mean, and reseed the first empty cluster at ``replacement``, if given."""
        centroids = self.means.copy()
        if replacement is not None:
            centroids[self.sizes.argmin()] = replacement
        return CentroidState(self.group, self.number, centroids, self.centres)


class PointBlocks:
    """Context manager that packs standardised points into matrices and caches them until exit.

    The cache is built from checkpointed points, so losing an executor only costs one re-read. Random
    sampling depends on the points' keys and the ``seed``, not on the partitioning.
    """

    def __init__(self, scaled: Standardized, seed: int = KMeansConfig.seed):
        self.scaled = scaled
        points = scaled.points.select(
            group_column(scaled.by), xxhash64(REGION_KEY, lit(seed)), *scaled.axes
        )
        group_type = points.schema["group"].dataType.simpleString()
        sorted_points = points.sortWithinPartitions("group") if scaled.by else points
        self._blocks = sorted_points.mapInArrow(
            kmeans_tasks.pack, f"group {group_type}, tickets binary, matrix binary"
        )
        self._tasks = sorted_points.rdd.getNumPartitions()

    def __enter__(self) -> "PointBlocks":
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def totals(
        self,
        measure: Callable[..., np.ndarray],
        jobs: Sequence[tuple[Hashable, tuple]],
        combine: kmeans_tasks.CombineFn = np.add,
    ) -> list[np.ndarray]:
        """For each ``(group, args)`` job, map ``measure(block, *args)`` over the group's blocks and reduce with ``combine``."""
        jobs_by_group = defaultdict(list)
        for job_id, (group, args) in enumerate(jobs):
            jobs_by_group[group].append((job_id, args))
        map_fn = partial(
            kmeans_tasks.measure_blocks,
            measure=measure,
            combine=combine,
            jobs=dict(jobs_by_group),
        )
        results = self._blocks.mapInArrow(map_fn, kmeans_tasks.RESULT_SCHEMA)
        if self._tasks > _MAX_RESULTS:
            repartitioned = results.repartition(_MAX_RESULTS, spark_partition_id())
            results = repartitioned.mapInArrow(
                partial(kmeans_tasks.merge_results, combine=combine),
                kmeans_tasks.RESULT_SCHEMA,
            )
        totals = kmeans_tasks.read_results(results.collect(), combine)
        return [totals[job_id] for job_id in range(len(jobs))]


def fit(scaled: Standardized, config: KMeansConfig) -> dict[Hashable, Clustering]:
    """Fit k-means and return each group's lowest-cost restart. Groups with fewer than k distinct points are omitted."""
    with PointBlocks(scaled, config.seed) as blocks:
        return select_best_clusterings(
            run_lloyd(blocks, init_centroids(blocks, config), config)
        )


def get_single_fit(fits: Mapping[Hashable, Clustering], k: int) -> Clustering:
    """Return the fit for ungrouped points, or raise ``TooFewPointsError`` if there is none."""
    if None not in fits:
        raise TooFewPointsError(
            f"fewer than {k} distinct complete feature vectors to cluster"
        )
    return fits[None]


def select_best_clusterings(
    clusterings: Iterable[Clustering],
) -> dict[Hashable, Clustering]:
    """Return each group's lowest-cost clustering with no empty clusters. Ties go to the earliest restart."""
    best = {}
    for clustering in sorted(clusterings, key=lambda c: (c.cost, c.number)):
        if clustering.is_full:
            best.setdefault(clustering.group, clustering)
    return best


def init_centroids(
    blocks: PointBlocks, config: KMeansConfig, k_values: Sequence[int] = ()
) -> list[CentroidState]:
    """Sample initial centroids for each group, each of ``k_values`` (default ``config.k``) and each restart, numbered from 1.

    Centroids are sampled sequentially, so those for a smaller k are a prefix of those for the largest k.
    Centroids repeat once a group runs out of distinct points.
    """
    k_values, groups = list(k_values) or [config.k], list(blocks.scaled.moments)
    num_trials = 2 + int(np.log(max(k_values)))
    restart_indices = np.arange(config.starts)
    empty = np.zeros((config.starts, 0, len(blocks.scaled.axes)))
    chosen = dict.fromkeys(groups, empty)
    candidates = dict.fromkeys(groups, empty)
    for _ in range(max(k_values) + 1 if groups else 0):
        jobs = [
            (group, (chosen[group], candidates[group], num_trials)) for group in groups
        ]
        results = blocks.totals(
            kmeans_tasks.draw_candidates, jobs, kmeans_tasks.better_candidates
        )
        for group, samples in zip(groups, results, strict=True):
            best = samples[:, :, 0, 0].argmin(axis=1)
            if candidates[group].size:
                chosen[group] = np.concatenate(
                    [chosen[group], candidates[group][restart_indices, best, None]],
                    axis=1,
                )
            candidates[group] = samples[restart_indices, best, :, 2:]
    return [
        CentroidState(group, restart_number, centroids[:k])
        for group in groups
        for k in k_values
        for restart_number, centroids in enumerate(chosen[group], start=1)
    ]


def run_lloyd(
    blocks: PointBlocks,
    states: Sequence[CentroidState],
    config: KMeansConfig,
    refill: bool = True,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all points until every restart converges or reaches ``max_iterations``.

    With ``refill``, an empty cluster is reseeded at the point farthest from all centroids, so it stays
    empty only if its group has too few distinct points. Without it, the centroid is left unchanged.
    """
    converged, active = [], []
    for _ in range(config.max_iterations):
        if not states:
            break
        clusterings = evaluate_centroids(blocks, states)
        replacements = _find_farthest_points(
            blocks.scaled, [c for c in clusterings if refill and not c.is_full]
        )
        active = []
        for clustering in clusterings:
            is_converged = clustering not in replacements and clustering.has_settled(
                config.tolerance
            )
            (converged if is_converged else active).append(clustering)
        states = [c.next_start(replacements.get(c)) for c in active]
    return converged + active


def evaluate_centroids(
    blocks: PointBlocks, states: Sequence[CentroidState]
) -> list[Clustering]:
    """Assign every point to its nearest centroid and return the clustering for each state, in a single pass."""
    states_by_group_and_k = defaultdict(list)
    for state in states:
        states_by_group_and_k[state.group, len(state.centres)].append(state)
    jobs = []
    for (group, _), batch in states_by_group_and_k.items():
        previous = [
            state.centres if state.previous is None else state.previous
            for state in batch
        ]
        jobs.append(
            (group, (np.stack([state.centres for state in batch]), np.stack(previous)))
        )

    totals = blocks.totals(kmeans_tasks.cluster_sums, jobs)
    return [
        Clustering.from_sums(state, sums)
        for batch, batch_sums in zip(
            states_by_group_and_k.values(), totals, strict=True
        )
        for state, sums in zip(batch, batch_sums, strict=True)
    ]


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: Mapping[Hashable, np.ndarray],
    by: str | None = None,
) -> DataFrame:
    """Add ``cluster_raw``, the index of the group's nearest centroid, or null if features or centroids are missing."""
    k = max(map(len, centroids.values()), default=1)
    constants = {group: matrix.tolist() for group, matrix in centroids.items()}
    with_centroids = with_group_constants(
        df, "_centres", "array<array<double>>", constants, by
    )
    return with_centroids.withColumn(
        CLUSTER_ID, array_argmin(squared_distances(feature_cols, "_centres", k))
    ).drop("_centres")


def deterministic_uniform(seed: int, salt: str) -> Column:
    """Return a pseudo-random number in [0, 1) hashed from the row's key, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(REGION_KEY, lit(seed), lit(salt)), 11) / float(
        2**53
    )


def _find_farthest_points(
    scaled: Standardized, clusterings: Sequence[Clustering]
) -> dict[Clustering, np.ndarray]:
    """Return each clustering's point farthest from its nearest cluster mean, omitting those where all points equal a mean."""
    if not clusterings:
        return {}
    by_group = defaultdict(list)
    for clustering in clusterings:
        by_group[clustering.group].append(clustering)
    means = {
        group: [c.means[c.sizes > 0].tolist() for c in models]
        for group, models in by_group.items()
    }

    distance_sql = " + ".join(
        f"pow(`{axis}` - mean[{i}], 2)" for i, axis in enumerate(scaled.axes)
    )
    farthest = (
        with_group_constants(
            scaled.points, "_models", "array<array<array<double>>>", means, scaled.by
        )
        .select(
            group_column(scaled.by),
            *scaled.axes,
            posexplode("_models").alias("model", "means"),
        )
        .groupBy("group", "model")
        .agg(
            F.max(
                struct(
                    expr(f"array_min(transform(means, mean -> {distance_sql}))"),
                    array(*scaled.axes),
                )
            )
        )
    )
    return {
        by_group[group][model_index]: np.array(point)
        for group, model_index, (distance, point) in farthest.collect()
        if distance > _SAME_POINT_TOLERANCE
    }
