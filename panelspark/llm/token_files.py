"""On-disk storage of a corpus as compressed token ids, sorted by ascending ``doc_id``.

A store is a directory with two entries. ``blocks`` contains one Parquet file per shard (a ``doc_id`` range).
Each row holds a ``range_coder`` block of complete documents, along with their ids and token counts.
``manifest.json`` is written last and records each shard's token offset. Parquet serves only as a container:
it lets Spark commit the files, so a failed or retried task leaves no partial output.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import PurePath

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from panelspark.llm.arrays import to_binary_array, lengths_to_offsets, split_by_weight
from panelspark.llm.corpus import (
    SLICE_BYTES,
    BatchColumns,
    select_id_and_text,
    map_batches,
    split_text_batches,
)
from panelspark.llm.range_coder import CorruptBlockError, decode_block, encode_block
from panelspark.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from panelspark.session import get_parallelism
from panelspark.sources.folders import Folder

_BLOCKS_DIR = "blocks"
_MANIFEST_FILE = "manifest.json"
_BLOCK_SCHEMA = "shard int, shard_start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, block binary"

# Blocks are large and already compressed. Small row groups limit how many a reader holds in memory at once.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_store(
    docs: DataFrame,
    store: Folder,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = 2**22,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new store.

    Each block packs complete documents up to ``block_ids`` tokens; a longer document gets its own block. Null
    or empty text encodes to just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text
    hash. Rows with a null id and any extra columns are dropped. An empty corpus produces an empty store.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer_path)
    num_shards = get_parallelism(store.spark)
    partitioned_df = select_id_and_text(docs).repartitionByRange(num_shards, "doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", xxhash64("text"))
    blocks_df = map_batches(
        sorted_df,
        partial(_encode_shard, tokenizer_path, end_id, block_ids),
        _BLOCK_SCHEMA,
    )
    with store.publishing(_BLOCKS_DIR) as staging_path:
        blocks_df.write.options(**_WRITE_OPTIONS).parquet(staging_path)

    shard_sizes = dict(_blocks(store).groupBy("shard").agg(F.sum("n_ids")).collect())
    offsets = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    ).tolist()
    metadata = {
        "tokenizer": PurePath(tokenizer_path).name,
        "end_id": end_id,
        "n_ids": offsets[-1],
    }
    store.publish_json(_MANIFEST_FILE, metadata | {"shard_starts": offsets[:-1]})


def read_token_store(store: Folder) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    decode = partial(_decode_blocks, store.read_json(_MANIFEST_FILE)["shard_starts"])
    return map_batches(
        _blocks(store), decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _blocks(store: Folder) -> DataFrame:
    return store.spark.read.schema(_BLOCK_SCHEMA).parquet(store.path_of(_BLOCKS_DIR))


def _encode_shard(
    path: str, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    shard, offset = TaskContext.get().partitionId(), 0
    for doc_ids, documents in _fill_blocks(path, end_id, block_ids, batches):
        lengths = [len(document) for document in documents]
        token_ids = np.concatenate(documents)
        documents.clear()
        yield [shard], [offset], [len(token_ids)], [doc_ids], [lengths], [
            encode_block(token_ids)
        ]
        offset += len(token_ids)


def _fill_blocks(
    path: str, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    doc_ids, documents, buffered_tokens = [], [], 0
    for batch in split_text_batches(batches):
        token_ids, offsets = load_tokenizer(path).encode(batch["text"], end_id)
        for doc_id, document in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        ):
            if documents and buffered_tokens + len(document) > block_ids:
                yield doc_ids, documents
                doc_ids, documents, buffered_tokens = [], [], 0
            doc_ids.append(doc_id)
            documents.append(document)
            buffered_tokens += len(document)
    if documents:
        yield doc_ids, documents


def _decode_blocks(
    shard_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        token_ids = decode_block(row["block"].as_py())
        doc_ids = row["doc_ids"].values
        lengths = row["doc_tokens"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        if offsets[-1] != len(token_ids):
            raise CorruptBlockError(
                "a block of token ids does not match its list of documents"
            )
        starts = (
            shard_starts[row["shard"].as_py()] + row["shard_start"].as_py() + offsets
        )
        for chunk in split_by_weight(lengths, SLICE_BYTES):
            chunk_tokens = token_ids[offsets[chunk.start] : offsets[chunk.stop]]
            yield doc_ids[chunk], starts[chunk], lengths[chunk], to_binary_array(
                chunk_tokens, lengths_to_offsets(lengths[chunk])
            )
