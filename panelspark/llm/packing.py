"""Pack tokenized documents into fixed-length training sequences.

Uses the shortest-pack-first histogram packing of Krell et al. (2021). The plan is computed only from the
histogram of piece lengths, so its size depends on the sequence length rather than the corpus size. Each
piece is then assigned to a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)

from panelspark.errors import PanelError
from panelspark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from panelspark.llm.corpus import BatchColumns, select_id_and_text, map_text_batches
from panelspark.llm.tokenizing import (
    MAX_CACHED_IDS,
    load_tokenizer,
    resolve_tokenizer_path,
)
from panelspark.operators.frames import collect_bounded, create_local_df
from panelspark.session import checkpoint, get_parallelism

SEQUENCE_LENGTH = 1024

# Rank each length across at least this many partitions to avoid skew, since most pieces may be full length.
_MIN_RANK_PARTITIONS = 256

# Layout of a sequence, in order, as (piece length, number of pieces) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    cached_ids: int = MAX_CACHED_IDS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into full-length pieces plus a remainder.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens`` and
    ``ids``, encoded as little-endian uint32 bytes. A null or empty text produces only the end id, and
    duplicate rows each produce their own pieces. Rows with a null id and extra columns are dropped.
    Lowering ``cached_ids`` reduces worker memory at the cost of speed.
    """
    chunk_fn = partial(
        _chunk_batch,
        resolve_tokenizer_path(tokenizer_path),
        cached_ids,
        end_id,
        sequence_length,
    )
    return map_text_batches(
        select_id_and_text(docs),
        chunk_fn,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Extra columns are passed through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are ordered deterministically
    based on ``doc_id`` and ``start``, and duplicate rows each get a slot. Null or out-of-range lengths raise
    ``PanelError``.
    """
    spark = pieces.sparkSession
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    salt = pmod(
        xxhash64("doc_id", "start"),
        lit(max(_MIN_RANK_PARTITIONS, get_parallelism(spark))),
    )
    salted = pieces.select(struct("*").alias("piece"), "length", salt.alias("part"))
    counts = checkpoint(salted.groupBy("length", "part").count())
    histogram = collect_bounded(
        counts.groupBy("length").sum("count"),
        sequence_length,
        "different lengths of pieces",
    )
    slots = create_local_df(
        spark,
        _iter_slots(plan_packs(dict(histogram), sequence_length)),
        "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long",
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("piece.doc_id", "piece.start")
    )
    ranked = (
        salted.withColumn("within_part", local_rank - 1)
        .join(
            counts.select("length", "part", rank_offset.alias("earlier")),
            ["length", "part"],
        )
        .withColumn("rank", col("earlier") + col("within_part"))
    )
    # Safe to broadcast: the plan has at most three patterns per length, so the sequence length bounds the slot count.
    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``doc_ids``, ``lengths``, ``n_tokens`` and padded ``ids``.

    Sequences whose length is a power of two are already hardware-friendly and are not padded.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        rpad(
            ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def plan_packs(
    histogram: Mapping[int, int], sequence_length: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that pack ``histogram[length]`` pieces of each length.

    Lengths are processed in descending order. Each piece is added to the shortest pack if it fits and starts
    a new pack otherwise. Packs with the same pattern are updated in bulk.
    """
    if not all(
        length is not None and 0 < length <= sequence_length for length in histogram
    ):
        raise PanelError(f"pieces must have 1 to {sequence_length} tokens")
    packs: list[tuple[int, PackingPattern, int]] = []

    def push_packs(pack_length: int, pattern: PackingPattern, count: int) -> None:
        if pack_length and count:
            heapq.heappush(packs, (pack_length, pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= sequence_length:
            pack_length, pattern, count = heapq.heappop(packs)
            num_extended = min(count, remaining)
            push_packs(pack_length, pattern, count - num_extended)
            push_packs(
                pack_length + length, _extend_pattern(pattern, length), num_extended
            )
            remaining -= num_extended
        pieces_per_pack = sequence_length // length
        num_full_packs, remainder = divmod(remaining, pieces_per_pack)
        push_packs(
            pieces_per_pack * length, ((length, pieces_per_pack),), num_full_packs
        )
        push_packs(remainder * length, ((length, remainder),), 1)
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, num_pieces = pattern[-1]
    return (
        (*pattern[:-1], (length, num_pieces + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _iter_slots(plan: list[tuple[PackingPattern, int]]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its rank range, pieces per pack, and first sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, num_pieces in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_pieces, num_pieces, sequence_id, offset
            next_rank[length] += count * num_pieces
            offset += length * num_pieces
        sequence_id += count


def _chunk_batch(
    tokenizer_path: str,
    cached_ids: int,
    end_id: int,
    sequence_length: int,
    batch: pa.RecordBatch,
) -> BatchColumns:
    ids, offsets = load_tokenizer(tokenizer_path, cached_ids).encode(
        batch["text"], end_id
    )
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // sequence_length)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    return (
        batch["doc_id"].take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        to_binary_array(ids, lengths_to_offsets(lengths)),
    )
