"""Readers for input tables and whole-file deliveries, and fingerprinting for change detection."""

import hashlib
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_json, xxhash64

from panelspark.session import configure_session


class Tables:
    """The Parquet tables in a data directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")

    @cached_property
    def panel(self) -> DataFrame:
        """The raw panel, with one row per source line."""
        return self._read("region_panel")

    @cached_property
    def features(self) -> DataFrame:
        """The boundary features: ``feature_pos``, ``properties_json`` and ``geometry_json``."""
        return self._read("boundary_features")

    @cached_property
    def mosaic(self) -> DataFrame:
        """A second boundary table with the same schema, in which adjacent shapes share their border vertices."""
        return self._read("boundary_mosaic")

    @cached_property
    def revisions(self) -> DataFrame:
        """The panel's change feed."""
        return self._read("panel_revisions")

    @cached_property
    def panel_files(self) -> DataFrame:
        """A delivery of CSV files: ``file_id``, ``file_name`` and ``file_text``."""
        return self._read("panel_files")

    @cached_property
    def boundary_files(self) -> DataFrame:
        """A delivery of GeoJSON collections, with the same schema as ``panel_files``."""
        return self._read("boundary_files")

    @cached_property
    def tier_model(self) -> DataFrame:
        """The centroids saved from an earlier release."""
        return self._read("tier_model")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob of UTF-8 files as one row per file, using the path as ``file_id``."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_id"),
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("value").alias("file_text"),
    )


class InputFile(NamedTuple):
    """File system metadata for an input file."""

    path: str
    size: int
    modified: int


def list_input_files(df: DataFrame) -> list[InputFile]:
    """Return the DataFrame's input files, sorted by path."""
    spark = df.sparkSession
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    make_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = {uri: make_path(make_uri(uri)) for uri in sorted(df.inputFiles())}
    statuses = {
        uri: path.getFileSystem(hadoop_conf).getFileStatus(path)
        for uri, path in paths.items()
    }
    return [
        InputFile(uri, status.getLen(), status.getModificationTime())
        for uri, status in statuses.items()
    ]


def compute_fingerprint(df: DataFrame) -> str:
    """Return a digest that changes when the data changes.

    A plain file scan is fingerprinted from its file paths, sizes and modification times without reading
    the data. Any other DataFrame is evaluated and its rows are hashed.
    """
    if df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" and (
        files := list_input_files(df)
    ):
        signature = list(map(tuple, files))
    else:
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)")
        signature = tuple(df.agg(count("*"), F.sum(row_hash)).first())
    return hashlib.sha256(repr((df.dtypes, signature)).encode()).hexdigest()
