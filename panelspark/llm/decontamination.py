"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

In each sliding window of words, only the k-gram with the minimum hash is kept as a fingerprint. A window
shared by a document and a benchmark item has the same minimum k-gram on both sides, so a join on the
fingerprints has no false negatives. Each match is then extended word by word in both directions.

The join runs map-side against a broadcast fingerprint index, one benchmark shard at a time. The corpus is
never shuffled, and the size of each broadcast is bounded regardless of the benchmark size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from panelspark.llm.arrays import (
    ngram_hashes,
    mix64,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
)
from panelspark.llm.corpus import (
    BatchColumns,
    select_id_and_text,
    map_text_batches,
    exclude_doc_ids,
)
from panelspark.llm.texts import ALPHANUMERIC, Texts, Words
from panelspark.operators.frames import union_all

WINDOW_WORDS = 10

_HITS_PER_BATCH = 2**17


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The result contains
    ``n_words``, ``n_hit``, ``contaminated``, the matching ``item_ids``, and ``matches``: the matched spans per
    item, as ``[first_word, end_word)``. The corpus is scanned once per ``shard_bytes`` of benchmark data.

    Null and empty texts have no words and never match, and texts are never truncated. Items with identical
    text are all reported. Duplicate rows count once in both inputs. Rows with a null id and extra columns
    are ignored. With an empty benchmark no document is contaminated; an empty corpus produces no rows.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    item_id_type = items.schema["item_id"].dataType.simpleString()
    match_type = f"struct<item_id: {item_id_type}, first_word: long, end_word: long>"
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard_items, window_words)
        )
        schema = (
            f"doc_id long, text_hash long, n_words long, matches array<{match_type}>"
        )
        return map_text_batches(texts, partial(_search_batch, index), schema)

    spans = "array_distinct(arrays_zip(matches.first_word, matches.end_word))"
    hit_words = f"array_distinct(flatten(transform({spans}, hit -> sequence(hit.first_word, hit.end_word - 1))))"
    return (
        union_all(map(search_shard, range(num_shards)))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            array_sort(array_distinct(flatten(collect_set("matches")))).alias("matches")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            f"CAST(size({hit_words}) AS long) AS n_hit",
            "size(matches) > 0 AS contaminated",
            "array_distinct(matches.item_id) AS item_ids",
            "matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark, window_words).filter("contaminated")
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window of ``width`` hashes, including all ties."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    window_mins = reduce(np.minimum, sliding_window_view(hashes, width).T)
    return np.flatnonzero(
        hashes
        == reduce(
            np.maximum, sliding_window_view(np.pad(window_mins, width - 1), width).T
        )
    )


@dataclass(frozen=True)
class _FingerprintIndex:
    """Sorted fingerprints of all windows of ``span`` words, with the item index and start position of each."""

    span: int
    gram_words: int
    hashes: np.ndarray
    items: np.ndarray
    positions: np.ndarray


class BenchmarkIndex:
    """Word hashes and fingerprints for a set of benchmark items. Items shorter than a window use smaller k-grams."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Texts.of(items["text"]).lower().words(ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes
        self._bounds = words.bounds
        window_sizes = np.minimum(np.diff(words.bounds), window_words)
        self._tables = [
            self._fingerprints(size, window_sizes == size)
            for size in np.unique(window_sizes[window_sizes > 0]).tolist()
        ]

    def matches(self, words: Words) -> np.ndarray:
        """Return one row of (item index, start word, end word) per matched span, sorted by start word."""
        span_batches = (
            spans for table in self._tables for spans in self._stretches(words, table)
        )
        merged = _merge_overlapping_spans(
            np.concatenate([np.zeros((0, 3), np.int64), *span_batches])
        )
        return merged[np.argsort(merged[:, 1])]

    def _fingerprints(
        self, window_size: int, item_mask: np.ndarray
    ) -> _FingerprintIndex:
        gram_words = (window_size + 1) // 2
        word_to_item = offsets_to_parent_indices(self._bounds)
        window_starts = concat_ranges(
            self._bounds[:-1][item_mask],
            np.diff(self._bounds)[item_mask] - window_size + 1,
        )
        # Deduplicate windows within each item, since repeats would only produce the same matches.
        window_keys = ngram_hashes(self._words, window_size)[window_starts] + mix64(
            word_to_item[window_starts].astype(np.uint64)
        )
        window_starts = window_starts[np.unique(window_keys, return_index=True)[1]]
        ngrams = ngram_hashes(self._words, gram_words)
        positions = np.unique(
            window_starts
            + sliding_window_view(ngrams, window_size - gram_words + 1)[
                window_starts
            ].argmin(axis=1)
        )
        positions = positions[np.argsort(ngrams[positions])]
        return _FingerprintIndex(
            window_size,
            gram_words,
            ngrams[positions],
            word_to_item[positions],
            positions,
        )

    def _stretches(
        self, words: Words, table: _FingerprintIndex
    ) -> Iterator[np.ndarray]:
        """Join document fingerprints with ``table``, extend each hit by up to a window, and yield the matched spans."""
        ngrams = ngram_hashes(words.hashes, table.gram_words)
        positions = winnow(ngrams, table.span - table.gram_words + 1)
        entry_starts = np.searchsorted(table.hashes, ngrams[positions])
        has_match = table.hashes.take(entry_starts, mode="clip") == ngrams[positions]
        positions = positions[has_match]
        entry_starts = entry_starts[has_match]
        counts = (
            np.searchsorted(table.hashes, ngrams[positions], "right") - entry_starts
        )
        for chunk in split_by_weight(counts, _HITS_PER_BATCH):
            entries = concat_ranges(entry_starts[chunk], counts[chunk])
            doc_pos = np.repeat(positions[chunk], counts[chunk])
            item_pos = table.positions[entries]
            items = table.items[entries]
            doc_indices = np.searchsorted(words.bounds, doc_pos, "right") - 1
            max_left = np.minimum(
                doc_pos - words.bounds[doc_indices], item_pos - self._bounds[items]
            )
            max_right = np.minimum(
                words.bounds[doc_indices + 1] - doc_pos,
                self._bounds[items + 1] - item_pos,
            )
            left_len = self._agreement(
                words,
                doc_pos - 1,
                item_pos - 1,
                -1,
                max_left.clip(0, table.span - table.gram_words),
            )
            right_len = self._agreement(
                words, doc_pos, item_pos, 1, max_right.clip(0, table.span)
            )
            yield _merge_overlapping_spans(
                np.stack([items, doc_pos - left_len, doc_pos + right_len], axis=1)[
                    left_len + right_len >= table.span
                ]
            )

    def _agreement(
        self,
        words: Words,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        step: int,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of positions in direction ``step``, up to ``max_lengths``."""
        match_lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        while active.size:
            shift = step * match_lengths[active]
            active = active[
                words.hashes[doc_pos[active] + shift]
                == self._words[item_pos[active] + shift]
            ]
            match_lengths[active] += 1
            active = active[match_lengths[active] < max_lengths[active]]
        return match_lengths


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. Spans from adjacent documents can touch but never overlap."""
    items, starts, ends = spans[np.lexsort(spans.T[::-1])].T
    item_offsets = items * (ends.max(initial=0) + 1)
    is_new_span = np.ones(len(items), bool)
    is_new_span[1:] = (starts + item_offsets)[1:] >= np.maximum.accumulate(
        ends + item_offsets
    )[:-1]
    return np.stack(
        [
            items[is_new_span],
            starts[is_new_span],
            np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
        ],
        axis=1,
    )


def _search_batch(index: Broadcast, batch: pa.RecordBatch) -> BatchColumns:
    words = Texts.of(batch["text"]).lower().words(ALPHANUMERIC)
    items, starts, ends = index.value.matches(words).T
    match_offsets = np.searchsorted(starts, words.bounds)
    doc_starts = words.bounds[offsets_to_parent_indices(match_offsets)]
    fields = {
        "item_id": index.value.item_ids.take(items),
        "first_word": starts - doc_starts,
        "end_word": ends - doc_starts,
    }
    matches = pa.ListArray.from_arrays(
        match_offsets, pa.record_batch(fields).to_struct_array()
    )
    return batch["doc_id"], batch["text_hash"], np.diff(words.bounds), matches
