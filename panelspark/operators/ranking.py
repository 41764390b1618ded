"""Exact ranks, medians and top-N queries over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, zeroifnull

from panelspark.operators.frames import unpivot_cases
from panelspark.operators.skew import split_skewed_groups
from panelspark.session import checkpoint


def compute_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and non-null value, count the equal rows (``ties``), smaller rows (``below``) and group ``total``.

    Any rank or quantile can be derived from these three counts.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
    )
    split = split_skewed_groups(checkpoint(counts), group_cols, [value_col])

    block_size = col("_size")
    block_offsets = (
        split.heavy_rows.groupBy(*split.unit)
        .agg(F.sum("ties").alias("_size"))
        .select(
            *split.unit,
            (F.sum(block_size).over(split.across_blocks) - block_size).alias(
                "_earlier"
            ),
            (
                F.sum(block_size).over(Window.partitionBy(*group_cols)) - block_size
            ).alias("_elsewhere"),
        )
    )
    ties = col("ties")
    return split.rows.join(block_offsets, split.unit, "left").select(
        *group_cols,
        value_col,
        ties,
        (F.sum(ties).over(split.within_block) - ties + zeroifnull("_earlier")).alias(
            "below"
        ),
        (
            F.sum(ties).over(Window.partitionBy(*split.unit)) + zeroifnull("_elsewhere")
        ).alias("total"),
    )


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's exact median, or ``None`` if it has no values. Even counts average the two middle values."""
    values = unpivot_cases(
        df, [], "column", {name: {"value": col(name)} for name in columns}
    )
    medians = (
        compute_rank_counts(values, ["column"], "value")
        .filter("2 * below <= total AND 2 * (below + ties) >= total")
        .groupBy("column")
        .agg(avg("value"))
    )
    return dict.fromkeys(columns) | dict(medians.collect())


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``list_pos``.

    Spark rewrites the row number filter as a per-group limit before the shuffle, so each input task
    shuffles at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        "list_pos",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col("list_pos") <= n)
