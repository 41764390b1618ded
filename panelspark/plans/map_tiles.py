"""The tier map partitioned into web map tiles, so that a browser loads only the features in its viewport.

``tiles/tile_x=X/tile_y=Y`` holds one tile's feature collections, with features unclipped and in order. A large
tile spans several files. ``set_aside`` holds features that map to no tile, and ``index`` lists each tile's files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from panelspark.functions.geometry import tile_columns, tile_rows, with_positions
from panelspark.functions.json_values import with_parsed_json
from panelspark.operators.publishing import attach_regions, with_map_properties
from panelspark.operators.skew import RANGE_ID_COL, attach_labels_sorted
from panelspark.plans.release import Options
from panelspark.session import checkpoint
from panelspark.sources import geojson
from panelspark.sources.folders import Folder
from panelspark.sources.json_documents import write_documents, write_grouped_documents
from panelspark.sources.manifest import write_manifest

TILE_COLUMNS = ("tile_x", "tile_y")
MAX_ZOOM = 24

_TILE_PARTITION_SCHEMA = tuple(f"{name} int" for name in TILE_COLUMNS)
_GEOJSON_ENVELOPE = (geojson.OPENING, geojson.CLOSING)


def publish_tiles(
    folder: Folder,
    features: DataFrame,
    tiered_df: DataFrame,
    zoom: int = 8,
    options: Options = Options(),
) -> None:
    """Write every feature, with its region's tier and metrics, to each tile that its bounding box intersects."""
    if not 0 <= zoom <= MAX_ZOOM:
        raise ValueError(f"the zoom must be from 0 to {MAX_ZOOM}")
    positions = col("positions")
    tile_ranges_df = with_positions(features).withColumns(
        {"tile_x": tile_columns(positions, zoom), "tile_y": tile_rows(positions, zoom)}
    )
    labels = attach_regions(
        tile_ranges_df.select("feature_pos", "properties_json", *TILE_COLUMNS),
        ["feature_pos"],
        tiered_df,
    )
    labels = _explode_tiles(
        checkpoint(
            with_map_properties(labels, options.no_data_color, options.missing_token)
        )
    )

    geometries = _explode_tiles(
        tile_ranges_df.select("feature_pos", "geometry_json", *TILE_COLUMNS)
    )
    tiled_df = attach_labels_sorted(
        labels.filter("tile_x >= 0"),
        geometries.filter("tile_x >= 0"),
        [*TILE_COLUMNS, "feature_pos"],
    )
    with folder.publishing("tiles") as path:
        write_grouped_documents(
            geojson.feature_records(tiled_df),
            path,
            RANGE_ID_COL,
            TILE_COLUMNS,
            "feature_pos",
            _GEOJSON_ENVELOPE,
        )

    untiled_labels = labels.filter("tile_x < 0")
    untiled_geometries = features.select("feature_pos", "geometry_json").join(
        untiled_labels, "feature_pos", "left_semi"
    )
    with folder.publishing("set_aside") as path:
        geojson.write_features(
            attach_labels_sorted(untiled_labels, untiled_geometries, ["feature_pos"]),
            path,
        )

    with folder.publishing("index") as path:
        write_documents(
            _build_tile_index(folder), path, f'{{"zoom":{zoom},"tiles":[', "]}"
        )
    write_manifest(folder, ["index", "set_aside"])


def read_tiles(folder: Folder) -> DataFrame:
    """Read one row per feature and tile.

    Features from ``set_aside`` get tile coordinates of -1. Unparsable geometry is returned as null.
    """
    tiled_df = geojson.read_features(
        folder.spark, folder.path_of("tiles"), *_TILE_PARTITION_SCHEMA
    )
    untiled_df = with_parsed_json(
        geojson.read_features(folder.spark, folder.path_of("set_aside")),
        "parsed",
        col("geometry_json"),
    )
    geometry = when(col("parsed").isNotNull(), col("geometry_json"))
    untiled_df = untiled_df.withColumns(
        {"geometry_json": geometry, **dict.fromkeys(TILE_COLUMNS, lit(-1))}
    )
    return tiled_df.unionByName(untiled_df.drop("parsed"))


def _explode_tiles(df: DataFrame) -> DataFrame:
    return df.withColumn("tile_x", explode_outer("tile_x")).withColumn(
        "tile_y", explode_outer("tile_y")
    )


def _build_tile_index(folder: Folder) -> DataFrame:
    files = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path_of("tiles"))
    )
    path_pattern = r"tiles/tile_x=(\d+)/tile_y=(\d+)/[^/]+$"
    tile_coords = (
        regexp_extract("path", path_pattern, i).cast("int").alias(name)
        for i, name in enumerate(TILE_COLUMNS, start=1)
    )
    files_by_tile = files.groupBy(*tile_coords)
    index_df = files_by_tile.agg(
        sort_array(collect_list(regexp_extract("path", path_pattern, 0))).alias("files")
    )
    return index_df.orderBy(*TILE_COLUMNS).select(to_json(struct("*")))
