"""Pairwise comparison within groups of any size, using tiles of bounded size.

Each group has a left and a right side, and every left member must be compared with every right member.
An oversized side is hash-partitioned into blocks, and each (left block, right block) pair forms a tile.
Comparisons run inside the task that processes the tile, so the pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, count_if, expr, inline, lit, struct

from panelspark.llm.corpus import BatchColumns, map_batches
from panelspark.operators.frames import repartition_evenly
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint

TileComparator = Callable[[list[tuple]], Iterable[tuple]]


def left(group: Column | str, member: Column | str) -> Column:
    """Build a struct that assigns a member to the left side of a group. Both ids are 64-bit integers."""
    return _assignment_struct(group, member, True)


def right(group: Column | str, member: Column | str) -> Column:
    """Build a struct that assigns a member to the right side of a group."""
    return _assignment_struct(group, member, False)


def assign_to_groups(df: DataFrame, *assignments: Column) -> DataFrame:
    """Explode ``assignments`` into ``group``, ``member`` and ``is_left`` rows, dropping null members."""
    return df.select(inline(array(*assignments))).filter(col("member").isNotNull())


def split_into_tiles(assignments_df: DataFrame, block_size: int) -> DataFrame:
    """Map ``assign_to_groups`` output to ``tile`` and ``member`` rows, up to about twice ``block_size`` per tile."""
    assignments_df = checkpoint(assignments_df.distinct())
    large_groups_df = (
        assignments_df.groupBy("group")
        .agg(
            ceil(count_if("is_left") / block_size).alias("lefts"),
            ceil(count_if(~col("is_left")) / block_size).alias("rights"),
        )
        .filter("least(lefts, rights) > 0 AND lefts + rights > 2")
    )
    sized_df = (
        LookupTable(large_groups_df, ["group"])
        .join(assignments_df, ["member", "is_left"], "left")
        .fillna(1, ["lefts", "rights"])
    )
    return (
        sized_df.withColumn(
            "own", expr("pmod(xxhash64(group, member), if(is_left, lefts, rights))")
        )
        .withColumn(
            "other", expr("explode(sequence(0L, if(is_left, rights, lefts) - 1))")
        )
        .selectExpr(
            "xxhash64(group, if(is_left, own, other), if(is_left, other, own)) AS tile",
            "member",
        )
        .distinct()
    )


def compare_in_tiles(
    tiles_df: DataFrame, payload_df: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    """Call ``compare`` once per tile and return the tuples it yields as a DataFrame.

    ``compare`` receives one tuple for each of the tile's rows in ``payload_df``, without the ``member`` column.
    """
    sorted_df = repartition_evenly(
        tiles_df.join(payload_df, "member").drop("member"), "tile"
    ).sortWithinPartitions("tile")
    return map_batches(sorted_df, partial(_compare_partition, compare), schema)


def _assignment_struct(
    group: Column | str, member: Column | str, is_left: bool
) -> Column:
    return struct(group, member, lit(is_left)).cast(
        "struct<group: long, member: long, is_left: boolean>"
    )


def _compare_partition(
    compare: TileComparator, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    results = (
        result
        for _, tile in groupby(rows, itemgetter(0))
        for result in compare([row[1:] for row in tile])
    )
    while chunk := list(islice(results, 10_000)):
        yield map(list, zip(*chunk, strict=True))
