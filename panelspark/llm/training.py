"""Sampling labelled texts to train a classifier, and scoring a corpus with the fitted model."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, octet_length, xxhash64

from panelspark.llm.arrays import split_by_weight
from panelspark.llm.corpus import (
    SLICE_BYTES,
    BatchColumns,
    select_id_and_text,
    map_text_batches,
)
from panelspark.llm.shingles import minhash_sketches, shingle_sets
from panelspark.llm.texts import Texts
from panelspark.operators.frames import create_local_df
from panelspark.session import checkpoint

NUM_FOLDS = 5

# With this many bands, texts with 85% similarity almost always share a band, while those with 50% rarely do.
_LSH_BANDS = 16


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the document count and total text size of a training sample."""

    documents: int = 6000
    text_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated UTF-8 texts and their binary labels (0 or 1)."""

    texts: list[bytes]
    labels: np.ndarray


class Scorer(Protocol):
    """A fitted classifier."""

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def is_held_out() -> Column:
    """Return whether a document is held out from training for evaluation. One ``doc_id`` in five is held out."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> TrainingSample:
    """Sample documents whose ``label_col`` is 0 or 1, in ``doc_id`` hash order, up to ``limits``.

    Invalid labels, ids with conflicting labels and texts that exceed the remaining byte budget are skipped. Exact
    and near duplicates are removed, keeping the first text and its label, so a large duplicate cluster cannot dominate.
    """
    valid_labels_df = (
        labels.select(
            col("doc_id").cast("long").alias("doc_id"),
            col(label_col).cast("double").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    docs = select_id_and_text(docs)
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        valid_labels_df.join(docs, "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limits.documents)
        .collect()
    )
    sampled_labels = broadcast(
        create_local_df(docs.sparkSession, sampled_labels, "doc_id long, label double")
    )
    sample_df = checkpoint(
        docs.join(sampled_labels, "doc_id").withColumn("text_hash", xxhash64("text"))
    )

    label_by_hash = {}
    remaining_bytes = limits.text_bytes
    candidates = (
        sample_df.select(*sort_keys, "text_hash", "label", octet_length("text"))
        .distinct()
        .collect()
    )
    for *_, text_hash, label, size in sorted(candidates):
        if text_hash not in label_by_hash and size <= remaining_bytes:
            label_by_hash[text_hash], remaining_bytes = (
                int(label),
                remaining_bytes - size,
            )
    selected_df = broadcast(
        create_local_df(docs.sparkSession, zip(label_by_hash), "text_hash long")
    )
    text_table = (
        sample_df.join(selected_df, "text_hash")
        .select("text_hash", col("text").cast("binary"))
        .distinct()
        .toArrow()
    )
    text_by_hash = dict(zip(*text_table.to_pydict().values(), strict=True))
    texts = [text_by_hash[text_hash] for text_hash in label_by_hash]
    is_unique = np.fromiter(_lsh_unique_flags(texts), bool)
    return TrainingSample(
        list(compress(texts, is_unique)),
        np.fromiter(label_by_hash.values(), np.int64)[is_unique],
    )


def score_documents(docs: DataFrame, model: Scorer, threshold: float) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so identical texts score the same. Null text is treated as empty. Duplicate
    rows are all scored. Rows with a null id and any extra columns are dropped. An empty corpus returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = map_text_batches(
        select_id_and_text(docs),
        partial(_score_batch, broadcast_model),
        "doc_id long, score double",
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _lsh_unique_flags(texts: list[bytes]) -> Iterator[bool]:
    """Yield, for each text, whether its MinHash sketch shares no LSH band with any earlier text."""
    seen_bands = set()
    for chunk in split_by_weight([len(text) for text in texts], SLICE_BYTES):
        for sketch in minhash_sketches(
            shingle_sets(Texts.join(texts[chunk]), shingle_words=2)
        ):
            bands = set(enumerate(map(bytes, sketch.reshape(_LSH_BANDS, -1))))
            yield seen_bands.isdisjoint(bands)
            seen_bands |= bands


def _score_batch(model: Broadcast, batch: pa.RecordBatch) -> BatchColumns:
    return batch["doc_id"], model.value.scores(
        batch["text"].cast(pa.binary()).to_pylist()
    )
