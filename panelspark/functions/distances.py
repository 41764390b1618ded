"""Distances from a row to a small number of centroids.

The sums are unrolled term by term so that they stay within whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_min, array_position, expr


def squared_distances(
    columns: Sequence[str], centroids_col: str, k: int, scales_col: str | None = None
) -> Column:
    """Return an array of the squared Euclidean distances to each of ``k`` centroids.

    ``centroids_col`` is the name of an ``array<array<double>>`` column. If given, ``scales_col`` names a
    column of the same shape, and each difference is divided by the corresponding scale.
    """

    def squared_diff(cluster: int, dim: int) -> str:
        diff = f"`{columns[dim]}` - {centroids_col}[{cluster}][{dim}]"
        return (
            f"pow(({diff}) / {scales_col}[{cluster}][{dim}], 2)"
            if scales_col
            else f"pow({diff}, 2)"
        )

    distance_exprs = (
        " + ".join(squared_diff(cluster, dim) for dim in range(len(columns)))
        for cluster in range(k)
    )
    return expr(f"array({', '.join(distance_exprs)})")


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of the first minimum in an array, or null if all elements are null."""
    return (array_position(values, array_min(values)) - 1).cast("int")
