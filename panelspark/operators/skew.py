"""Skew-aware windows and joins that stay parallel when one group holds a large fraction of the rows.

A catch-all name can account for a third of a panel, and a window or join on the name alone would send
all of those rows to one task. ``split_skewed_groups`` splits such skewed (*heavy*) groups into blocks of
consecutive rows and leaves other groups intact. Work then runs per group and block: a join replicates the
other side's row for each block, and a window reads cross-block state from a table with one row per block.

As in Spark's range partitioning, the boundaries come from a small random sample. They only determine
where a row is processed. No rows are dropped, and results do not depend on the sample.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    getbit,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_add,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from panelspark.session import checkpoint, get_parallelism

BLOCK_ID_COL = "_block"
RANGE_ID_COL = "_range"
_POSITION_COL = "_place"

# Session configs: the row count up to which a group is never split, and the maximum size of a broadcast lookup.
SKEW_THRESHOLD_CONF = "spark.panelspark.minHeavyGroupRows"
MAX_BROADCAST_BYTES_CONF = "spark.panelspark.maxBroadcastBytes"
_DEFAULT_SKEW_THRESHOLD = 50_000
_DEFAULT_MAX_BROADCAST_BYTES = 16 * 2**20

# A group is skewed if it exceeds the target partition size, which is half a shuffle partition. Regardless
# of input size, the sample holds at most about _MAX_PARTITIONS * _SAMPLES_PER_PARTITION narrow rows.
_MAX_PARTITIONS = 8192
_SAMPLES_PER_PARTITION = 64
_BLOCKS_PER_PARTITION = 16
# Sorted output gets one range partition for every fifth of the skew threshold's row count.
_RANGES_PER_SKEWED_GROUP = 5
# Size of one row of a BitmapJoinFilter bitmap: the word index plus its 64 bits.
_WORD_BYTES = 16


@dataclass(frozen=True)
class SkewSplit:
    """Rows with a ``BLOCK_ID_COL`` that is non-decreasing in each group's sort order.

    ``heavy_rows`` holds the rows of the skewed groups, which the ``is_heavy`` predicate identifies from the group
    columns. If any group is skewed, ``blocks_of_group`` derives a group's block IDs from the same columns.
    """

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    heavy_rows: DataFrame
    blocks_of_group: Column | None
    is_heavy: Column

    @property
    def unit(self) -> list[str]:
        """The columns that identify one block of one group."""
        return [*self.group, BLOCK_ID_COL]

    @property
    def within_block(self) -> WindowSpec:
        """The window over the rows of one block."""
        return Window.partitionBy(*self.unit).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """The window over a group's blocks, for a table with one row per block."""
        return Window.partitionBy(*self.group).orderBy(BLOCK_ID_COL)

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table with at most one row per group. ``within_block`` can reuse the join's shuffle."""
        if self.blocks_of_group is None:
            return self.rows.join(table, list(self.group), how)
        return self.rows.join(
            table.withColumn(BLOCK_ID_COL, explode(self.blocks_of_group)),
            self.unit,
            how,
        )


def split_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> SkewSplit:
    """Detect skewed groups and split them into blocks by ``order_cols``, which must be unique within a group.

    This counts and samples ``df``, so it should be a plain scan or a checkpoint.
    """
    total_rows = df.count()
    target_size = _share(df.sparkSession, total_rows)
    samples = (
        _probe(
            _places(df, group_cols, order_cols), _SAMPLES_PER_PARTITION / target_size
        )
        if total_rows > target_size
        else []
    )
    sample_counts = Counter(sort_key[0] for sort_key, _ in samples)
    skewed_hashes = {
        group_hash
        for group_hash, count in sample_counts.items()
        if count > min(target_size, _SAMPLES_PER_PARTITION)
    }
    return _assign_blocks(
        df,
        group_cols,
        order_cols,
        skewed_hashes,
        _cuts(
            [sample for sample in samples if sample[0][0] in skewed_hashes], target_size
        ),
    )


def split_skewed_groups_by_size(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sizes: DataFrame,
    extra_cols: Sequence[str],
) -> SkewSplit:
    """Like ``split_skewed_groups``, but only for the groups in ``sizes``, whose last column is their exact row count.

    ``df`` is scanned once if any group is skewed, and not at all otherwise. With skew, ``heavy_rows`` is
    checkpointed with only the group columns, order columns and ``extra_cols``.
    """
    size = col(sizes.columns[-1])
    total_rows, max_size = sizes.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    target_size = _share(df.sparkSession, total_rows)
    if max_size <= target_size:
        return _assign_blocks(df, group_cols, order_cols, (), [])
    skewed_hashes = [
        group_hash
        for (group_hash,) in sizes.filter(size > target_size)
        .select(xxhash64(*group_cols))
        .collect()
    ]
    skewed_df = checkpoint(
        df.select(*group_cols, *order_cols, *extra_cols).filter(
            _group_hash_in(group_cols, skewed_hashes)
        )
    )
    split_points = _cuts(
        _probe(
            _places(skewed_df, group_cols, order_cols),
            _SAMPLES_PER_PARTITION / target_size,
        ),
        target_size,
    )
    return replace(
        _assign_blocks(df, group_cols, order_cols, skewed_hashes, split_points),
        heavy_rows=_assign_blocks(
            skewed_df, group_cols, order_cols, skewed_hashes, split_points
        ).rows,
    )


def range_partition(
    df: DataFrame, order_cols: Sequence[str], probed: DataFrame | None = None
) -> DataFrame:
    """Repartition into balanced, ascending ranges of ``order_cols`` and add the range ID as ``RANGE_ID_COL``.

    Spark's built-in range partitioning computes whole rows to sample them. This samples only ``order_cols``,
    either from ``df`` or from a cheaper substitute passed as ``probed``.
    """
    spark = df.sparkSession
    sort_keys = (df if probed is None else probed).select(*order_cols)
    total_rows = sort_keys.count()
    desired_partitions = math.ceil(
        total_rows
        * _RANGES_PER_SKEWED_GROUP
        / _get_int_conf(spark, SKEW_THRESHOLD_CONF, _DEFAULT_SKEW_THRESHOLD)
    )
    num_partitions = min(desired_partitions, get_parallelism(spark), _MAX_PARTITIONS)
    samples = (
        _probe(sort_keys, _SAMPLES_PER_PARTITION * num_partitions / total_rows)
        if num_partitions > 1
        else []
    )
    split_points = (
        [
            samples[len(samples) * i // num_partitions][1]
            for i in range(1, num_partitions)
        ]
        if samples
        else []
    )
    # One projection per step lets the binary search use codegen. As a single expression it would be interpreted.
    bounds = _bounds(split_points, sort_keys.schema)
    ranged_df = df.withColumns({"_sought": struct(*order_cols), RANGE_ID_COL: lit(0)})
    for step in _bisect_step_sizes(max(len(split_points), 1)):
        ranged_df = ranged_df.withColumn(
            RANGE_ID_COL,
            _bisect_step(col("_sought"), bounds, col(RANGE_ID_COL), lit(step)),
        )
    return ranged_df.drop("_sought").repartitionById(
        len(split_points) + 1, RANGE_ID_COL
    )


def with_partition_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition ID and position so that row order can be restored after storage."""
    return df.withColumns(
        {
            RANGE_ID_COL: spark_partition_id(),
            _POSITION_COL: monotonically_increasing_id(),
        }
    )


def restore_partition_order(stored_df: DataFrame) -> DataFrame:
    """Restore the partitioning and order recorded by ``with_partition_positions``. Needs no sampling and compares only integers."""
    num_partitions = stored_df.agg(zeroifnull(F.max(RANGE_ID_COL)) + 1).first()[0]
    return (
        stored_df.repartitionById(num_partitions, RANGE_ID_COL)
        .sortWithinPartitions(_POSITION_COL)
        .drop(RANGE_ID_COL, _POSITION_COL)
    )


def attach_labels(
    labels: DataFrame,
    payload_df: DataFrame,
    id_cols: Sequence[str],
    partitioner: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the matching ``labels`` columns to each row of ``payload_df``, using only the shuffle from ``partitioner``.

    A join would hash-partition the payload, and partitioning the output would then shuffle it again.
    ``partitioner`` must partition by a subset of ``id_cols``.
    """
    label_cols = [name for name in labels.columns if name not in id_cols]
    packed_labels = labels.select(
        *labels.drop(*label_cols).columns, struct(*label_cols).alias("_labels")
    )
    partitioned_df = partitioner(
        payload_df.withColumn("_is_bulk", lit(True)).unionByName(
            packed_labels, allowMissingColumns=True
        )
    )
    labeled_df = partitioned_df.withColumn(
        "_labels", lag("_labels").over(Window.partitionBy(*id_cols).orderBy("_is_bulk"))
    )
    return (
        labeled_df.filter("_is_bulk")
        .select("*", "_labels.*")
        .drop("_is_bulk", "_labels")
    )


def attach_labels_sorted(
    labels: DataFrame,
    payload_df: DataFrame,
    id_cols: Sequence[str],
    probed: DataFrame | None = None,
) -> DataFrame:
    """Like ``attach_labels``, but globally sorted by ``id_cols``. Range bounds are sampled from ``probed`` (default: ``labels``)."""
    probed = labels if probed is None else probed
    labeled_df = attach_labels(
        labels,
        payload_df,
        [*id_cols, RANGE_ID_COL],
        lambda df: range_partition(df, id_cols, probed),
    )
    return labeled_df.sortWithinPartitions(*id_cols)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], id_cols: Sequence[str], how: str
) -> DataFrame:
    """Join a table with unique join keys ``on``, spreading skewed keys across tasks by ``id_cols``."""
    return split_skewed_groups(df, on, id_cols).join(table, how).drop(BLOCK_ID_COL)


class LookupTable:
    """A typically small table with unique join keys ``on``. It is materialized and sized once, on first use."""

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._source, self.on = table, list(on)

    @cached_property
    def table(self) -> DataFrame:
        """The checkpointed table."""
        return checkpoint(self._source)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table's size, estimated by casting its rows to strings, is within the broadcast limit."""
        size_bytes = (
            self.table.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0]
            or 0
        )
        return size_bytes <= _get_int_conf(
            self.table.sparkSession,
            MAX_BROADCAST_BYTES_CONF,
            _DEFAULT_MAX_BROADCAST_BYTES,
        )

    def join(
        self, df: DataFrame, id_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the table to ``df``, using a broadcast join if it is small and ``salted_join`` otherwise."""
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        return salted_join(df, self.table, self.on, id_cols, how)


class BitmapJoinFilter:
    """A Bloom-style bitmap of a table's hashed join keys, used to filter out unmatched rows before a join's shuffle.

    The bitmap stays within the broadcast limit regardless of table size. False positives only add shuffle
    cost, since the join still checks the keys. A limit of 0 disables the filter.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.values, self.on = table.select(*on), list(on)
        self._words = (
            _get_int_conf(
                table.sparkSession,
                MAX_BROADCAST_BYTES_CONF,
                _DEFAULT_MAX_BROADCAST_BYTES,
            )
            // _WORD_BYTES
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may have a match in the table."""
        return self._sifted(df, True) if self._suits(df) else df

    def without_partner(self, df: DataFrame) -> DataFrame:
        """Return exactly the unmatched rows (a left anti join). ``df`` is read twice, so it should be a plain scan."""
        unmatched_df = self.passed(df).join(self.values, self.on, "left_anti")
        return (
            unmatched_df.unionByName(self._sifted(df, False))
            if self._suits(df)
            else unmatched_df
        )

    def _suits(self, df: DataFrame) -> bool:
        # Join key types must match, because equal values of different types hash differently.
        return self._words > 0 and df.select(*self.on).dtypes == self.values.dtypes

    def _sifted(self, df: DataFrame, keep_hits: bool) -> DataFrame:
        key_hash = xxhash64(*self.on)
        word_index = shiftrightunsigned(key_hash, 6) % self._words
        bit_index = key_hash.bitwiseAND(63).cast("int")
        bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
        bitmap = self.values.groupBy(word_index.alias("_word")).agg(bits.alias("_bits"))
        joined_df = df.join(broadcast(bitmap), word_index == col("_word"), "left")
        return joined_df.filter(
            getbit(zeroifnull("_bits"), bit_index) == int(keep_hits)
        ).drop("_word", "_bits")


def _assign_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    skewed_hashes: Collection[int],
    split_points: list[str],
) -> SkewSplit:
    """Assign block IDs in one sequence across all skewed groups, ordered by group hash. Other groups get block 0."""
    if not split_points:
        unsplit_df = df.withColumn(BLOCK_ID_COL, lit(0))
        return SkewSplit(
            unsplit_df,
            tuple(group_cols),
            tuple(order_cols),
            unsplit_df.filter(lit(False)),
            None,
            lit(False),
        )
    group_hash = xxhash64(*group_cols)
    is_skewed = _group_hash_in(group_cols, skewed_hashes)
    bounds = _bounds(split_points, _places(df, group_cols, order_cols).schema)
    block_id = _bisect_right(
        struct(group_hash.alias("_digest"), *order_cols), bounds, len(split_points)
    )
    split_df = df.withColumn(BLOCK_ID_COL, coalesce(when(is_skewed, block_id), lit(0)))
    first_block, last_block = (
        _bisect_right(hash_bound, bounds["_digest"], len(split_points))
        for hash_bound in (try_add(group_hash, lit(-1)), group_hash)
    )
    block_ids = when(is_skewed, sequence(first_block, last_block)).otherwise(
        array(lit(0))
    )
    return SkewSplit(
        split_df,
        tuple(group_cols),
        tuple(order_cols),
        split_df.filter(is_skewed),
        block_ids,
        is_skewed,
    )


def _share(spark: SparkSession, total_rows: int) -> float:
    num_partitions = min(2 * get_parallelism(spark), _MAX_PARTITIONS)
    return max(
        total_rows / num_partitions,
        _get_int_conf(spark, SKEW_THRESHOLD_CONF, _DEFAULT_SKEW_THRESHOLD),
    )


def _group_hash_in(group_cols: Sequence[str], hashes: Collection[int]) -> Column:
    quoted_cols = ", ".join(f"`{name}`" for name in group_cols)
    return expr(
        f"xxhash64({quoted_cols}) IN ({', '.join(f'{group_hash}L' for group_hash in sorted(hashes))})"
    )


def _places(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    return df.select(xxhash64(*group_cols).alias("_digest"), *order_cols)


def _probe(sort_keys: DataFrame, fraction: float) -> list[tuple[tuple, str]]:
    """Collect a sorted sample of the sort keys as (row, JSON) pairs."""
    sort_key = struct("*")
    return sorted(
        sort_keys.sample(min(1.0, fraction), seed=0)
        .select(sort_key, to_json(sort_key))
        .collect(),
        key=_nulls_first_key,
    )


def _cuts(samples: list[tuple[tuple, str]], target_size: float) -> list[str]:
    step = max(
        1, round(min(target_size, _SAMPLES_PER_PARTITION) / _BLOCKS_PER_PARTITION)
    )
    return [key_json for _, key_json in samples[step::step]]


def _bounds(split_points: list[str], schema: StructType) -> Column:
    return sort_array(from_json(lit(f"[{','.join(split_points)}]"), ArrayType(schema)))


def _nulls_first_key(value: object) -> tuple:
    return value is not None, (
        tuple(map(_nulls_first_key, value)) if isinstance(value, tuple) else value
    )


def _bisect_right(value: Column, bounds: Column, length: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    steps = lit(_bisect_step_sizes(length))
    return aggregate(
        steps, lit(0), lambda index, step: _bisect_step(value, bounds, index, step)
    )


def _bisect_step_sizes(length: int) -> list[int]:
    return [2**bit for bit in reversed(range(length.bit_length()))]


def _bisect_step(value: Column, bounds: Column, index: Column, step: Column) -> Column:
    return when(try_element_at(bounds, index + step) <= value, index + step).otherwise(
        index
    )


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))
