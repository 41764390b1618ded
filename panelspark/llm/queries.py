"""Predefined jobs that each run one operator, with production settings, on a full table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Jobs whose operator
produces large output return checksums instead, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from panelspark.llm.corpus import read_table, prepare_corpus_scan
from panelspark.llm.decontamination import find_contamination
from panelspark.llm.hamming_search import find_nearest_codes, binary_quantize
from panelspark.llm.line_dedup import dedup_lines
from panelspark.llm.near_dedup import ChosenPathConfig, find_near_duplicates
from panelspark.llm.packing import chunk_documents, pack_pieces
from panelspark.llm.quality import score_quality
from panelspark.llm.token_files import read_token_store, write_token_store
from panelspark.llm.toxicity import score_toxicity
from panelspark.llm.training import is_held_out
from panelspark.sources.folders import Folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the sequence id and offset of each piece."""
    pieces = chunk_documents(_read_documents(spark, data_dir), end_id=0)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return token counts and checksums."""
    store = Folder(spark, out) if out else Folder.fresh(spark, "tokens")
    write_token_store(_read_documents(spark, data_dir), store, end_id=2)
    return read_token_store(store).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(array_sort(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8 and flag the lowest id in each cluster."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), ChosenPathConfig(shingle_words=2)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding, by Hamming distance between sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter(col("id") % 100 == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels for evaluation."""
    return _with_held_out_flag(
        score_quality(
            _read_documents(spark, data_dir),
            _read_training_labels(spark, data_dir),
            threshold=0.3,
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 20% of the labels for evaluation."""
    return _with_held_out_flag(
        score_toxicity(
            _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
        )
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_corpus_scan(read_table(spark, data_dir, "documents"))
