"""Jobs that ingest and validate raw supplier files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    get_json_object,
    lit,
    row_number,
    zeroifnull,
)

from panelspark.columns import (
    GEO_NAME,
    REGION_KEY,
    SERIES_POSITION,
    REQUIRED_COLUMNS,
    YEAR,
)
from panelspark.functions.names import clean_name
from panelspark.operators.boundaries import store_clean_names
from panelspark.operators.frames import union_all
from panelspark.plans.ingest import (
    ingest_boundary_files,
    ingest_panel_files,
    ingest_valid_files,
)
from panelspark.plans.release import Release
from panelspark.sources import csv_delivery, geojson
from panelspark.sources.folders import Folder
from panelspark.sources.manifest import write_manifest
from panelspark.sources.tables import Tables


def panel_csv_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest CSV files with varying column order into one typed table, quarantining invalid files and lines."""
    lines = ingest_panel_files(
        Release(Folder.for_output(spark, out, "ingest")),
        Tables(spark, data_dir).panel_files,
    )
    return csv_delivery.accepted(lines).select(
        *csv_delivery.LINE_ID_COLUMNS, *REQUIRED_COLUMNS
    )


def panel_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-file report for suppliers of accepted, rejected and duplicate data, with rejection reasons."""
    return csv_delivery.validate_delivery(Tables(spark, data_dir).panel_files)


def raw_csv_gate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load or reject each raw CSV file as a whole, to prevent silently dropped lines or misaligned values."""
    loaded, rejected = ingest_valid_files(
        Folder.for_output(spark, out, "gate"), Tables(spark, data_dir).panel_files
    )
    # Window partitions are bounded: each series is within one file, and each file fit in a single input row.
    series_window = Window.partitionBy("file_id", REGION_KEY).orderBy(
        asc_nulls_last(YEAR), "record_no"
    )
    records = loaded.select(
        "file_id", "record_no", lit("ok").alias("status"), *REQUIRED_COLUMNS
    )
    numbered = records.withColumn(REGION_KEY, clean_name(col(GEO_NAME))).withColumn(
        SERIES_POSITION, row_number().over(series_window)
    )
    rejection_rows = rejected.select("file_id", lit(0).alias("record_no"), "status")
    return union_all(
        [
            numbered.withColumn(SERIES_POSITION, col(SERIES_POSITION).cast("bigint")),
            rejection_rows,
        ]
    )


def boundary_geojson_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest GeoJSON collections into one feature table, preserving all members and quarantining invalid input."""
    release = Release(Folder.for_output(spark, out, "ingest"))
    parts = ingest_boundary_files(release, Tables(spark, data_dir).boundary_files)
    return parts.filter("part = 'feature'").select(
        *geojson.FEATURE_ID,
        "name",
        "alt_name",
        "has_alt_name",
        "geometry_type",
        geojson.part_text().alias("feature_json"),
    )


def boundary_collections_rewrite(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite each GeoJSON collection as a complete document, adding cleaned names and preserving everything else."""
    files = Tables(spark, data_dir).boundary_files
    folder = Folder.for_output(spark, out, "collections")
    with folder.publishing("collections") as staging_path:
        geojson.write_collections(
            store_clean_names(geojson.split_collections(files)), staging_path
        )
    write_manifest(folder, ["collections"])

    path = folder.path_of("collections")
    has_name = get_json_object("properties_json", "$.name_clean") != ""
    counts = (
        geojson.read_collection_features(spark, path)
        .groupBy("collection")
        .agg(count("*").alias("features"), count_if(has_name).alias("named_features"))
    )
    files_with_counts = files.select("file_id", geojson.collection_name()).join(
        counts, "collection", "left"
    )
    return files_with_counts.join(
        geojson.read_collections(spark, path).hint("merge"), "collection", "left"
    ).select(
        "file_id",
        col("file_text").isNotNull().alias("usable"),
        *(zeroifnull(name).alias(name) for name in counts.columns[1:]),
        col("file_text").alias("output_text"),
    )
