"""Ordered series per region: row positions, nearest non-null neighbours and linear interpolation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from panelspark.columns import REGION_KEY, SOURCE_ORDER, SERIES_POSITION, YEAR
from panelspark.operators.skew import (
    BLOCK_ID_COL,
    RANGE_ID_COL,
    SkewSplit,
    range_partition,
    split_skewed_groups_by_size,
    split_skewed_groups,
)
from panelspark.session import checkpoint

# Rows are replicated in chunks of this size to avoid building one array element per copy all at once.
_REPEAT_CHUNK_SIZE = 1024


def build_series(
    df: DataFrame, keys: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Select the rows for the distinct ``keys`` and number them from 1 in ``series_pos``, by year then source order.

    Null years sort last. For each of ``measures``, a row also gets the nearest preceding and following
    non-null values, which ``estimate`` and ``placement`` use. Long series are processed in blocks, and
    the join on the keys shares its shuffle with the windows.
    """
    split = split_skewed_groups(
        df.withColumn("_year", year_nulls_last()), [REGION_KEY], ["_year", SOURCE_ORDER]
    )
    numbered_df = (
        split.join(keys.select(REGION_KEY))
        .join(
            _compute_block_boundaries(split, measures).drop("_size"), split.unit, "left"
        )
        .withColumn(
            SERIES_POSITION,
            row_number().over(split.within_block) + zeroifnull("_offset"),
        )
    )
    return _add_cross_block_neighbours(numbered_df, split.within_block, measures).drop(
        BLOCK_ID_COL, "_year", "_offset"
    )


def build_sorted_series(
    df: DataFrame, keys: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Like ``build_series``, but globally sorted by key and position. ``keys`` must include ``panel_rows``.

    Key filtering, windows and output ordering share one shuffle and one sort. Instead of a join, each block
    of a requested key gets a header row that sorts first and holds the block's offset and outside neighbours.
    """
    df = df.withColumn("_year", year_nulls_last())
    sizes = keys.select(REGION_KEY, "panel_rows")
    split = split_skewed_groups_by_size(
        df, [REGION_KEY], ["_year", SOURCE_ORDER], sizes, measures
    )
    blocks = sizes.select(
        REGION_KEY, lit(0).alias(BLOCK_ID_COL), col("panel_rows").alias("_size")
    )
    boundaries = _compute_block_boundaries(split, measures)
    if split.blocks_of_group is not None:
        boundaries = checkpoint(
            boundaries.join(sizes.filter(split.is_heavy), REGION_KEY, "left_semi")
        )
    blocks = blocks.filter(~split.is_heavy).unionByName(
        boundaries, allowMissingColumns=True
    )

    headers = blocks.select(
        *split.unit,
        struct(*boundaries.drop(*split.unit, "_size").columns).alias("_heading"),
    )
    combined_df = split.rows.unionByName(headers, allowMissingColumns=True)
    block_window = Window.partitionBy(*split.unit, RANGE_ID_COL).orderBy(*split.order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = (
        range_partition(combined_df, split.unit, probed=_repeat_rows(blocks, "_size"))
        .withColumns(
            {
                "_heading": first("_heading").over(running_window),
                SERIES_POSITION: row_number().over(running_window),
            }
        )
        .filter("_heading IS NOT NULL AND _year IS NOT NULL")
        .select("*", "_heading.*")
        .withColumn(SERIES_POSITION, col(SERIES_POSITION) - 1 + zeroifnull("_offset"))
    )
    series = _add_cross_block_neighbours(
        numbered_df, block_window, measures
    ).sortWithinPartitions(*split.unit, RANGE_ID_COL, *split.order)
    return series.drop(BLOCK_ID_COL, RANGE_ID_COL, "_year", "_offset", "_heading")


def year_nulls_last() -> Column:
    """Return the year as a sort key that orders nulls last."""
    return coalesce(col(YEAR).cast("long"), lit(2**63 - 1))


def with_neighbours(
    df: DataFrame, window: WindowSpec, at: str, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's nearest non-null point before and after the row in ``window``. ``at`` is the position column."""
    points = {f"_{name}_point": _point(col(at), col(name)) for name in measures}
    neighbours = {}
    for name in measures:
        neighbours[f"_{name}_before"] = _nearest("lag", f"_{name}_point", window)
        neighbours[f"_{name}_after"] = _nearest("lead", f"_{name}_point", window)
    return df.withColumns(points).withColumns(neighbours).drop(*points)


def neighbour_columns(measures: Sequence[str]) -> list[str]:
    """Return the names of the temporary columns that hold the neighbours."""
    return [f"_{name}_{side}" for name in measures for side in ("before", "after")]


def estimate(measure: str, at: str = SERIES_POSITION) -> Column:
    """Interpolate linearly between the row's neighbours, or forward or backward fill if it has only one."""
    before, after = neighbour_columns([measure])
    slope = f"({after}.value - {before}.value) / ({after}.at - {before}.at)"
    return expr(
        f"coalesce({slope} * ({at} - {before}.at) + {before}.value, {before}.value, {after}.value)"
    )


def placement(measure: str) -> Column:
    """Classify the row as ``inner`` (neighbours on both sides), ``edge`` (one side only) or ``none``."""
    has_before, has_after = (
        col(name).isNotNull() for name in neighbour_columns([measure])
    )
    return (
        when(has_before & has_after, "inner")
        .when(has_before | has_after, "edge")
        .otherwise("none")
    )


def _add_cross_block_neighbours(
    numbered_df: DataFrame, block_window: WindowSpec, measures: Sequence[str]
) -> DataFrame:
    """Add each row's neighbours from its own block, falling back to the nearest ones in other blocks."""
    neighbour_cols = neighbour_columns(measures)
    return (
        with_neighbours(numbered_df, block_window, SERIES_POSITION, measures)
        .withColumns({name: coalesce(name, f"{name}_block") for name in neighbour_cols})
        .drop(*(f"{name}_block" for name in neighbour_cols))
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    chunks = df.withColumn(
        "_left", explode(sequence(col(count_col), lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        "_copy", explode(sequence(lit(1), least("_left", lit(_REPEAT_CHUNK_SIZE))))
    )


def _compute_block_boundaries(split: SkewSplit, measures: Sequence[str]) -> DataFrame:
    """Return the size, row offset and nearest outside non-null points for each block of a skewed series."""
    endpoint_aggs = []
    absolute_endpoints = {}
    outside_neighbours = []
    for name in measures:
        point = _point(col("_within"), col(name))
        for agg_func, offset_func, side in (
            (F.max, "lag", "before"),
            (F.min, "lead", "after"),
        ):
            endpoint_col = f"_{name}_{side}_end"
            endpoint_aggs.append(agg_func(point).alias(endpoint_col))
            absolute_endpoints[endpoint_col] = _point(
                col(f"{endpoint_col}.at") + col("_offset"), col(f"{endpoint_col}.value")
            )
            outside_neighbours.append(
                _nearest(offset_func, endpoint_col, split.across_blocks).alias(
                    f"_{name}_{side}_block"
                )
            )

    return (
        split.heavy_rows.withColumn("_within", row_number().over(split.within_block))
        .groupBy(*split.unit)
        .agg(count("*").alias("_size"), *endpoint_aggs)
        .withColumn("_offset", F.sum("_size").over(split.across_blocks) - col("_size"))
        .withColumns(absolute_endpoints)
        .select(*split.unit, "_size", "_offset", *outside_neighbours)
    )


def _point(at: Column, value: Column) -> Column:
    return when(
        value.isNotNull(), struct(at.cast("long").alias("at"), value.alias("value"))
    )


def _nearest(offset_func: str, column: str, window: WindowSpec) -> Column:
    # This runs in linear time, unlike first() over all following rows, which Spark recomputes for each row.
    return expr(f"{offset_func}({column}) IGNORE NULLS").over(window)
