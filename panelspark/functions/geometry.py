"""Extract coordinates from GeoJSON polygons and compute the web map tiles that cover them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asinh,
    col,
    flatten,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    tan,
    transform,
    when,
)

from panelspark.functions.json_values import member, with_parsed_json

# Latitude limit of Web Mercator, at which the projected map is square.
_MAX_LATITUDE = 85.0511


def with_positions(shapes_df: DataFrame) -> DataFrame:
    """Add a ``positions`` column with the ``lon`` and ``lat`` of every vertex in all rings of ``geometry_json``.

    The array is empty unless the geometry parses as a Polygon or MultiPolygon.
    """
    geometry = col("_geometry")
    geom_type = member(geometry, "type", "string")
    rings = when(
        geom_type == "Polygon",
        member(geometry, "coordinates", "array<array<array<double>>>"),
    ).when(
        geom_type == "MultiPolygon",
        flatten(member(geometry, "coordinates", "array<array<array<array<double>>>>")),
    )
    points = transform(
        flatten(rings),
        lambda pt: struct(get(pt, 0).alias("lon"), get(pt, 1).alias("lat")),
    )
    all_finite = forall(
        "positions", lambda pt: F.abs(pt["lon"]) + F.abs(pt["lat"]) < math.inf
    )
    return (
        with_parsed_json(
            shapes_df, "_geometry", col("geometry_json"), keep_whole_floats=False
        )
        .withColumn("positions", points)
        .withColumn("positions", when(all_finite, col("positions")).otherwise(array()))
        .drop("_geometry")
    )


def tile_columns(positions: Column, zoom: int) -> Column:
    """Return the tile x indices spanning the positions from west to east, or ``[-1]`` if there are no positions."""
    west, east = (
        (lon + 180) / 360 * 2**zoom
        for lon in (array_min(positions["lon"]), array_max(positions["lon"]))
    )
    return _tile_range(positions, west, east, zoom)


def tile_rows(positions: Column, zoom: int) -> Column:
    """Return the tile y indices spanning the positions from north to south, or ``[-1]`` if there are no positions."""
    north, south = (
        (
            1
            - asinh(tan(_within(lat, -_MAX_LATITUDE, _MAX_LATITUDE) * math.pi / 180))
            / math.pi
        )
        * 2.0 ** (zoom - 1)
        for lat in (array_max(positions["lat"]), array_min(positions["lat"]))
    )
    return _tile_range(positions, north, south, zoom)


def _tile_range(positions: Column, first: Column, last: Column, zoom: int) -> Column:
    bounds = (
        floor(_within(bound, 0, 2**zoom - 1)).cast("int") for bound in (first, last)
    )
    return when(size(positions) > 0, sequence(*bounds)).otherwise(array(lit(-1)))


def _within(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
