"""Distributed connected components for graphs of any size.

Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). Each iteration roughly
halves the length of a path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges_df`` has two columns. Edges are undirected; self-loops, duplicates and null endpoints are ignored.
    """
    src, dst = edges_df.columns
    valid_df = edges_df.filter(col(src) != col(dst))
    graph_df = checkpoint(
        valid_df.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        ).distinct()
    )
    while not _is_star_forest(graph_df):
        graph_df = checkpoint(_small_star(checkpoint(_large_star(graph_df))))
    return graph_df.toDF("node", "root")


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's ``endpoint_col`` node and that node's neighbours."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest")
    )
    joined_df = LookupTable(min_neighbours_df, [endpoint_col]).join(
        edges_df, ["high", "low"], "left"
    )
    return joined_df.withColumn("lowest", coalesce("lowest", endpoint_col))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges_df, "low")
        .select("high", col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges_df, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    )
    return node_flags_df.filter("tangled").isEmpty()
