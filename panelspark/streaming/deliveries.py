"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from panelspark.columns import REGION_KEY
from panelspark.operators.matching import with_clean_names
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint
from panelspark.sources.csv_delivery import (
    LINE_ID_COLUMNS,
    accepted,
    parse_delivery,
    with_outcome,
)
from panelspark.sources.folders import Folder
from panelspark.sources.stored_tables import AppendTable
from panelspark.streaming.job import StreamJob


class DeliveryStream(StreamJob):
    """Parses, cleans and matches a stream of whole CSV files.

    Matched and quarantined rows are two partitions of one table, so each batch commits both atomically.
    A row whose key is not in ``keys_df`` is quarantined as ``unmatched``, with all its cells preserved.
    """

    def __init__(self, folder: Folder, keys_df: DataFrame):
        super().__init__(folder)
        self.shapes = LookupTable(
            keys_df.withColumn("has_shape", lit(True)), [REGION_KEY]
        )
        self.lines = AppendTable(folder / "lines", ["outcome"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        lines_df = self.shapes.join(
            checkpoint(with_clean_names(parse_delivery(batch_df))),
            LINE_ID_COLUMNS,
            "left",
        )
        reason = coalesce("reason", when(col("has_shape").isNull(), "unmatched"))
        self.lines.append(
            version,
            with_outcome(lines_df.withColumn("reason", reason).drop("has_shape")),
        )

    def result(self) -> DataFrame:
        return accepted(self.lines.read())
