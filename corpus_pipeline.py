"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage writes its
output to ``OUT_DIR`` under the stage name, and the next stage reads it back as input.

Every stage drops rows with a null ``doc_id``. Null and empty texts are kept unchanged and are packed as a
single end token. Texts are never truncated. Deduplication keeps the smallest ``doc_id``, and identical rows
are kept or dropped together. Extra columns, regardless of name or nulls, pass through the first four stages,
except that ``n_chars`` is recomputed after line deduplication. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelspark.llm.corpus import read_table, prepare_corpus_scan
from panelspark.llm.decontamination import drop_contaminated
from panelspark.llm.line_dedup import drop_repeated_lines
from panelspark.llm.near_dedup import drop_near_duplicates
from panelspark.llm.packing import chunk_documents, pack_pieces
from panelspark.llm.toxicity import drop_toxic
from panelspark.llm.training import is_held_out
from panelspark.session import session_builder
from panelspark.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being toxic is above 0.5."""
    return drop_toxic(
        prepare_corpus_scan(docs),
        read_table(spark, sf_dir, "labels").filter(~is_held_out()),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that contain only duplicate lines."""
    return drop_repeated_lines(prepare_corpus_scan(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(prepare_corpus_scan(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        prepare_corpus_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into 1,024-token sequences."""
    # Keep the cache small: executors have little free memory after the shuffles in the earlier stages.
    return pack_pieces(
        chunk_documents(prepare_corpus_scan(docs), end_id=0, cached_ids=2**20)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing to the new folder ``out`` or, by default, to the shared folder."""
    folder = Folder(spark, out) if out else Folder.fresh(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.publish_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir, arguments.out_dir)
