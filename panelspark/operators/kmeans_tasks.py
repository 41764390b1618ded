"""Executor-side NumPy routines that k-means tasks run on blocks of points.

Points have shape (features, points). Centroids have shape (models, clusters, features), so a single
matrix product covers all restarts. This module is pickled by value and shipped with each task, so it
must not import anything else from the library.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maps each group to the jobs to run on its points, as (job id, arguments passed after the block).
JobsByGroup = Mapping[Hashable, Sequence[tuple[int, tuple]]]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

RESULT_SCHEMA = "job bigint, shape array<bigint>, values binary"

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class PointBlock(NamedTuple):
    """A block of points from one group. ``tickets`` holds each point's random seed, hashed from its key."""

    points: np.ndarray
    tickets: np.ndarray


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (group, random seed, coordinates...) into one block per batch and group."""
    for batch in batches:
        matrix, seeds = (
            np.stack([column.to_numpy() for column in batch.columns[2:]]),
            batch.column(1).to_numpy(),
        )
        groups = batch.column(0).dictionary_encode(null_encoding="encode")
        group_masks = [
            groups.indices.to_numpy() == code for code in range(len(groups.dictionary))
        ]
        packed = (
            pa.array([array[..., mask].tobytes() for mask in group_masks], pa.binary())
            for array in (seeds, matrix)
        )
        yield pa.record_batch(
            [groups.dictionary, *packed], ["group", "tickets", "matrix"]
        )


def measure_blocks(
    batches: Iterator[pa.RecordBatch],
    measure: Callable[..., np.ndarray],
    combine: CombineFn,
    jobs: JobsByGroup,
) -> Iterator[pa.RecordBatch]:
    """Apply ``measure`` to each block in the partition for each of its group's jobs, and yield one combined result per job."""

    def iter_results() -> Iterator[tuple[int, np.ndarray]]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            seeds = np.frombuffer(row["tickets"].as_buffer(), np.uint64)
            block = PointBlock(
                np.frombuffer(row["matrix"].as_buffer()).reshape(-1, len(seeds)), seeds
            )
            for job_id, args in jobs.get(row["group"].as_py(), ()):
                yield job_id, measure(block, *args)

    yield _to_record_batch(_combine_results(iter_results(), combine))


def merge_results(
    batches: Iterator[pa.RecordBatch], combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    """Merge the partial results of multiple tasks into one result per job."""
    yield _to_record_batch(
        read_results((row for batch in batches for row in batch.to_pylist()), combine)
    )


def read_results(rows: Iterable[Mapping], combine: CombineFn) -> dict[int, np.ndarray]:
    """Deserialise result rows and combine them by job id."""
    return _combine_results(
        (
            (row["job"], np.frombuffer(row["values"]).reshape(row["shape"]))
            for row in rows
        ),
        combine,
    )


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each model and point. Ties go to the lowest index."""
    num_models, k, num_features = centres.shape
    scores = (centres.reshape(-1, num_features) @ points).reshape(num_models, k, -1)
    scores -= 0.5 * (centres**2).sum(axis=2, keepdims=True)
    best_scores = scores[:, 0]
    labels = np.zeros((num_models, points.shape[1]), np.int16)
    for cluster in np.arange(1, k, dtype=np.int16):
        np.maximum(labels, (scores[:, cluster] > best_scores) * cluster, out=labels)
        best_scores = np.maximum(best_scores, scores[:, cluster])
    return labels


def cluster_sums(
    block: PointBlock, centres: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return, per model and cluster: size, points reassigned to it since ``previous``, and sums of squared norms and coordinates."""
    points = block.points
    labels = nearest_centroid(points, centres)
    membership = _one_hot(labels, centres.shape[1])
    reassigned = (
        membership & (labels != nearest_centroid(points, previous))[:, None]
    ).sum(axis=2)
    sums = _sum_by_cluster(
        membership,
        np.vstack([np.ones(points.shape[1]), (points**2).sum(axis=0), points]),
    )
    return np.insert(sums, 1, reassigned, axis=2)


def shared_members(
    block: PointBlock, centres: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return the flattened contingency table of two models' cluster assignments."""
    cells = (
        nearest_centroid(block.points, centres[None])[0].astype(int) * len(others)
        + nearest_centroid(block.points, others[None])[0]
    )
    return np.bincount(cells, minlength=len(centres) * len(others))


def silhouette_sum(
    block: PointBlock,
    centres: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Sum the block's silhouette coefficients under squared Euclidean distance, using global cluster statistics."""
    points = block.points
    labels = nearest_centroid(points, centres[None])[0]
    indices = np.arange(points.shape[1])
    mean_distances = ((points[None] - means[:, :, None]) ** 2).sum(axis=1) + variances[
        :, None
    ]
    intra_distance = (
        mean_distances[labels, indices]
        * sizes[labels]
        / np.maximum(sizes[labels] - 1, 1)
    )
    mean_distances[labels, indices] = np.inf
    inter_distance = mean_distances.min(axis=0)
    denominator = np.maximum(intra_distance, inter_distance)
    is_valid = (sizes[labels] > 1) & (denominator > 0)
    return ((inter_distance - intra_distance)[is_valid] / denominator[is_valid]).sum(
        keepdims=True
    )


def draw_candidates(
    block: PointBlock, chosen: np.ndarray, options: np.ndarray, trials: int
) -> np.ndarray:
    """Run one step of greedy k-means++ (Arthur and Vassilvitskii, 2007) for all restarts.

    Each restart has its ``chosen`` centroids and candidates for the next one in ``options``; both start out empty.
    Assuming each candidate is selected in turn, ``trials`` points are sampled with probability proportional to
    their squared distance from the nearest centroid. Each sample is the point with the highest priority (that
    distance divided by an exponential variate), so samples can be merged across blocks. The result is indexed
    by restart, candidate and trial, and holds the cost, the sampled point's priority and its coordinates.
    """
    points, num_restarts = block.points, len(chosen)
    distances = (
        _squared_distances(points, options)
        if options.size
        else np.ones((num_restarts, 1, points.shape[1]))
    )
    if chosen.size:
        distances = np.minimum(
            distances, _squared_distances(points, chosen).min(axis=1, keepdims=True)
        )
    draw_offset = (chosen.shape[1] + bool(options.size)) * num_restarts * trials
    variates = _exponential_draws(
        block.tickets, draw_offset + np.arange(num_restarts * trials)
    ).reshape(num_restarts, 1, trials, -1)
    priorities = distances[:, :, None] / variates
    costs = np.broadcast_to(
        distances.sum(axis=2)[:, :, None, None], (*priorities.shape[:3], 1)
    )
    return np.concatenate(
        [
            costs,
            priorities.max(axis=3, keepdims=True),
            points.T[priorities.argmax(axis=3)],
        ],
        axis=3,
    )


def better_candidates(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two ``draw_candidates`` results by summing the costs and keeping the higher-priority sample."""
    merged = np.where(one[..., 1:2] >= other[..., 1:2], one, other)
    merged[..., 0] = one[..., 0] + other[..., 0]
    return merged


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (coords - centres[:, :, i, None]) ** 2 for i, coords in enumerate(points)
    )


def _exponential_draws(seeds: np.ndarray, draw_ids: np.ndarray) -> np.ndarray:
    """Return a deterministic exponential variate for each draw id and seed."""
    bits = seeds + draw_ids[:, None].astype(np.uint64) * _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        bits = (bits ^ bits >> shift) * multiplier
    return -np.log(((bits >> 12) + 0.5) / 2**52)


def _combine_results(
    results: Iterable[tuple[int, np.ndarray]], combine: CombineFn
) -> dict[int, np.ndarray]:
    totals = {}
    for job_id, result in results:
        totals[job_id] = (
            combine(totals[job_id], result)
            if job_id in totals
            else result.astype(float)
        )
    return totals


def _to_record_batch(results: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [
        {"job": job_id, "shape": result.shape, "values": result.tobytes()}
        for job_id, result in results.items()
    ]
    schema = pa.schema(
        {"job": pa.int64(), "shape": pa.list_(pa.int64()), "values": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _one_hot(labels: np.ndarray, k: int) -> np.ndarray:
    return labels[:, None] == np.arange(k, dtype=labels.dtype)[:, None]


def _sum_by_cluster(membership: np.ndarray, values: np.ndarray) -> np.ndarray:
    num_models, k, num_points = membership.shape
    return (membership.reshape(-1, num_points).astype(float) @ values.T).reshape(
        num_models, k, -1
    )
