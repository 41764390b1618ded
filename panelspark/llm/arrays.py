"""NumPy helpers for ragged arrays (batches of variable-length sequences).

A ragged array is a flat ``values`` array plus ``offsets``: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2**bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive hashes into an n-gram hash, indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + num_ngrams]
    return mix64(ngrams)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence independently of its neighbours. Empty sequences sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per sequence."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> np.ndarray:
    """Decode a non-empty binary column of equal-length values into a matrix with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
