"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each code is split into 16-bit segments, with one hash table per segment. A search probes the tables in turn,
increasing the radius by one after each full pass. After ``s`` steps, every code at a Hamming distance below
``s`` has been visited, so the search stops as soon as its k-th verified distance is below ``s``.

Codes are hash-partitioned into shards of bounded size, and queries into blocks. Each task indexes one shard and
searches it for one block. Shards are processed in rounds of increasing size, and each query passes its current
k-th best result to the next round. That round stops at this distance and emits only better results, so the
number of rows to merge per query grows logarithmically with the number of shards.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
)

from panelspark.llm.arrays import (
    lengths_to_offsets,
    binary_to_matrix,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
)
from panelspark.operators.frames import repartition_evenly
from panelspark.session import checkpoint, distribute_package

_SEGMENT_BITS = 16
_MASKS_BY_POPCOUNT = [
    np.flatnonzero(np.bitwise_count(np.arange(2**_SEGMENT_BITS)) == bits)
    for bits in range(_SEGMENT_BITS + 1)
]
_MAX_BATCH_SIZE = 2**19
_FIRST_ROUND_SHARDS = 4
_ROUND_GROWTH_FACTOR = 4
_NO_LIMIT = np.iinfo(np.int64).max


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per element: 1 if positive, otherwise 0 (including null and NaN)."""
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_octets = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_octets, ""))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 2**20,
    block_rows: int = 2**17,
) -> DataFrame:
    """Return the ``k`` nearest codes to each query by Hamming distance, excluding the query's own id.

    Both inputs have an integer ``id`` and a binary ``code``. The result has ``query_id``, ``rank`` (1-based),
    ``neighbor_id`` and ``distance``. Ties are broken by the smaller id. Codes of any length are compared in full,
    but only with codes of the same length. Extra columns and rows with a null id or a null or empty code are
    dropped. Duplicate ids keep the smallest code. If either input is empty, the result is empty.
    """
    distribute_package(codes.sparkSession)
    codes, queries = checkpoint(_clean_codes(codes)), checkpoint(_clean_codes(queries))
    num_shards = max(_FIRST_ROUND_SHARDS, math.ceil(codes.count() / shard_rows))
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(parallelism / num_shards, queries.count() / block_rows))
    codes, queries = _with_hash_partition(
        codes, "shard", num_shards
    ), _with_hash_partition(queries, "block", num_blocks)

    def search_round(shard_ids: range, round_queries: DataFrame) -> DataFrame:
        return (
            _replicate_to_tiles(
                codes.filter(col("shard").between(shard_ids[0], shard_ids[-1])),
                "block",
                range(num_blocks),
            )
            .cogroup(_replicate_to_tiles(round_queries, "shard", shard_ids))
            .applyInArrow(
                partial(_search_shard, k),
                "query_id long, neighbor_id long, distance long",
            )
        )

    first_round, *later_rounds = _shard_rounds(num_shards)
    unbounded_queries = queries.withColumns(
        dict.fromkeys(["kth_distance", "kth_id"], lit(None).cast("long"))
    )
    top_k = _ranked(search_round(first_round, unbounded_queries), k)
    for shard_ids in later_rounds:
        top_k = checkpoint(top_k)
        kth_neighbors = top_k.filter(col("rank") == k).select(
            "query_id", "distance", "neighbor_id"
        )
        round_queries = queries.join(
            kth_neighbors.toDF("id", "kth_distance", "kth_id"), "id", "left"
        )
        top_k = _ranked(
            search_round(shard_ids, round_queries).unionByName(top_k.drop("rank")), k
        )
    return top_k


class MultiIndex:
    """Multi-index hash tables built from a matrix with one row per code and one column per segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        # Among duplicate codes, only the k smallest ids can be returned. Keep one more in case one is the query itself.
        order = np.lexsort([ids, *codes.T])
        order = order[_positions_within_runs(*codes[order].T) <= k]
        self._ids = ids[order]
        self._codes = codes[order]
        self._k = k
        self._tables = [
            (
                np.argsort(segment, kind="stable"),
                lengths_to_offsets(np.bincount(segment, minlength=2**_SEGMENT_BITS)),
            )
            for segment in self._codes.T
        ]

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        within: np.ndarray | int = _NO_LIMIT,
    ) -> np.ndarray:
        """Return sorted (query index, distance, neighbour id) rows: each query's top ``k`` up to distance ``within``."""
        top_k = np.zeros((0, 3), np.int64)
        max_distance = len(self._tables) * _SEGMENT_BITS
        kth_distance = np.minimum(np.full(len(queries), max_distance), within)
        for step in range(max_distance + 1):
            active_queries = np.flatnonzero(kth_distance >= step)
            if not active_queries.size:
                break
            for query_idx, rows in self._probe(queries, active_queries, step):
                segment_distances = np.bitwise_count(
                    self._codes[rows] ^ queries[query_idx]
                ).astype(np.int64)
                distances = segment_distances.sum(axis=1)
                is_first_visit = (
                    segment_distances * len(self._tables) + np.arange(len(self._tables))
                ).min(axis=1) == step
                is_new_match = (
                    is_first_visit
                    & (distances <= kth_distance[query_idx])
                    & (self._ids[rows] != query_ids[query_idx])
                )
                top_k = np.concatenate(
                    [
                        top_k,
                        np.stack([query_idx, distances, self._ids[rows]], axis=1)[
                            is_new_match
                        ],
                    ]
                )
                if len(top_k) > self._k * len(queries) + _MAX_BATCH_SIZE:
                    top_k = self._top(top_k)
            top_k = self._top(top_k)
            kth_neighbors = top_k[_positions_within_runs(top_k[:, 0]) == self._k - 1]
            kth_distance[kth_neighbors[:, 0]] = kth_neighbors[:, 1]
        return top_k

    def _probe(
        self, queries: np.ndarray, active_queries: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, row) pairs whose distance in this step's segment equals the step's radius."""
        radius, segment = divmod(step, len(self._tables))
        masks, (rows, offsets) = _MASKS_BY_POPCOUNT[radius], self._tables[segment]
        bucket_sizes = np.diff(offsets)
        for query_batch in np.array_split(
            active_queries,
            math.ceil(len(active_queries) * len(masks) / _MAX_BATCH_SIZE),
        ):
            buckets = (queries[query_batch, segment, None] ^ masks).ravel()
            probes = np.flatnonzero(bucket_sizes.take(buckets))
            starts = offsets[buckets[probes]]
            counts = bucket_sizes[buckets[probes]]
            for chunk in split_by_weight(counts * len(self._tables), _MAX_BATCH_SIZE):
                query_idx = np.repeat(
                    query_batch[probes[chunk] // len(masks)], counts[chunk]
                )
                yield query_idx, rows[concat_ranges(starts[chunk], counts[chunk])]

    def _top(self, found: np.ndarray) -> np.ndarray:
        found = found[np.lexsort(found.T[::-1])]
        return found[_positions_within_runs(found[:, 0]) < self._k]


def _clean_codes(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("id").cast("long").alias("id"), "code").filter(
        "id IS NOT NULL AND length(code) > 0"
    )
    return rows.groupBy("id").agg(F.min("code").alias("code"))


def _with_hash_partition(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    return rows.withColumns(
        {
            partition_col: pmod(F.hash("id", lit(partition_col)), lit(num_partitions)),
            "width": length("code"),
        }
    )


def _shard_rounds(num_shards: int) -> Iterator[range]:
    start, end = 0, _FIRST_ROUND_SHARDS
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _replicate_to_tiles(
    rows: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate rows across the other side's ``partition_ids`` and group them by (width, shard, block) tile."""
    rows = rows.withColumn(
        partition_col, explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))
    )
    return repartition_evenly(rows, "width", "shard", "block").groupBy(
        "width", "shard", "block"
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    return found.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(col("rank") <= k)


def _positions_within_runs(*keys: np.ndarray) -> np.ndarray:
    offsets = find_run_offsets(*keys)
    return np.arange(offsets[-1]) - offsets[offsets_to_parent_indices(offsets)]


def _split_into_segments(rows: pa.Table) -> np.ndarray:
    octets = binary_to_matrix(rows["code"], np.uint8)
    return np.pad(octets, [(0, 0), (0, octets.shape[1] % 2)]).view(np.uint16)


def _search_shard(k: int, codes: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top ``k`` codes that rank ahead of its (``kth_distance``, ``kth_id``) bound, if not null."""
    query_ids = queries["id"].to_numpy()
    found = np.zeros((0, 3), np.int64)
    kth_distance, kth_id = (
        queries[name].fill_null(_NO_LIMIT).to_numpy()
        for name in ("kth_distance", "kth_id")
    )
    if len(codes) and len(queries):
        found = MultiIndex(
            codes["id"].to_numpy(), _split_into_segments(codes), k
        ).search(query_ids, _split_into_segments(queries), kth_distance)
    query_idx, distances, ids = found.T
    is_better = (distances < kth_distance[query_idx]) | (ids < kth_id[query_idx])
    return pa.table(
        {"query_id": query_ids[query_idx], "neighbor_id": ids, "distance": distances}
    ).filter(pa.array(is_better))
