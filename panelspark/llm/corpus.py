"""Helpers for reading a corpus, processing its text in Arrow batches, and filtering its rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.arrays import split_by_weight
from panelspark.operators.frames import quoted
from panelspark.operators.skew import LookupTable
from panelspark.session import distribute_package

# Text is processed in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20

BatchColumns = Iterable[np.ndarray | pa.Array | list]


def prepare_corpus_scan(docs: DataFrame) -> DataFrame:
    """Configure the Arrow batch size and partitioning for a newly read documents table.

    Arrow batches are capped at a few megabytes unless the session already sets a limit. A table with fewer
    partitions than the cluster has cores is repartitioned, because processing text costs far more than shuffling it.
    """
    spark = docs.sparkSession
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join with ``excluded_df`` on ``doc_id``. A small id list is broadcast to avoid shuffling the text."""
    ids = LookupTable(excluded_df.select("doc_id").distinct(), ["doc_id"])
    return (
        drop_null_ids(docs)
        .join(broadcast_if_small(ids), "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )


def broadcast_if_small(lookup: LookupTable) -> DataFrame:
    """Return the lookup table, with a broadcast hint if its measured size is small. Assumes no join key skew."""
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition. It takes Arrow batches and yields lists of columns matching ``schema``."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], BatchColumns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice from ``split_text_batches``. ``df`` must have a non-null ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 1, SLICE_BYTES
        ):
            yield batch[row_slice]
