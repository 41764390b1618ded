"""Text file ingestion. Each file is parsed once into a Parquet table in the release, which downstream stages read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.columns import REQUIRED_COLUMNS
from panelspark.operators.skew import LookupTable
from panelspark.plans.release import Release, Stage
from panelspark.session import checkpoint
from panelspark.sources.csv_delivery import parse_delivery, with_extra_columns
from panelspark.sources.folders import Folder
from panelspark.sources.geojson import split_collections
from panelspark.sources.raw_csv import parse_raw_files, read_panel_csv, refusals


def ingest_panel_csv(release: Release, path: str) -> DataFrame:
    """Write the output of ``read_panel_csv`` as a typed table. Any malformed file fails the stage."""
    release.run(
        Stage.INGEST_PANEL,
        lambda output_path: read_panel_csv(release.spark, path).write.parquet(
            output_path
        ),
        path,
    )
    return release.spark.read.parquet(release.path_of(Stage.INGEST_PANEL))


def ingest_valid_files(folder: Folder, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write all rows of a delivery's valid files to ``records``, and list the rejected files in ``refusals``."""
    records = checkpoint(parse_raw_files(files))
    rejected_df = folder.publish_table("refusals", refusals(records))
    status_df = LookupTable(rejected_df.select("file_id", "status"), ["file_id"]).join(
        records, ["line_no"], "left"
    )
    valid_df = status_df.filter("status IS NULL").select(
        "file_id", expr("line_no - 1 AS record_no"), *REQUIRED_COLUMNS, "extra"
    )
    return (
        folder.publish_table("records", with_extra_columns(valid_df, reserved=())),
        rejected_df,
    )


def ingest_panel_files(release: Release, files: DataFrame) -> DataFrame:
    """Write the output of ``parse_delivery``, partitioned by ``outcome``.

    The ``outcome=accepted`` partition is the typed table, stored alongside the quarantined rows.
    """
    return _write_with_quarantine(
        release, Stage.INGEST_PANEL, files, parse_delivery(files), "outcome"
    )


def ingest_boundary_files(release: Release, files: DataFrame) -> DataFrame:
    """Write the output of ``split_collections``, partitioned into features, envelopes and quarantined rows."""
    return _write_with_quarantine(
        release, Stage.INGEST_BOUNDARIES, files, split_collections(files), "part"
    )


def _write_with_quarantine(
    release: Release,
    stage: Stage,
    files: DataFrame,
    parsed_df: DataFrame,
    partition_by: str,
) -> DataFrame:
    reader = release.spark.read.schema(parsed_df.schema)

    def write(path: str) -> dict:
        parsed_df.write.partitionBy(partition_by).parquet(path)
        counts_by_reason = dict(
            reader.parquet(path).groupBy("reason").count().collect()
        )
        return {"kept": counts_by_reason.pop(None, 0), "set_aside": counts_by_reason}

    release.run(stage, write, files)
    return reader.parquet(release.path_of(stage))
