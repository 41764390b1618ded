"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from panelspark.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

_PADDING = b"\n" * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 48


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for ``Texts.flags`` from a set of byte values."""
    value_set = set(byte_values)
    return bytes(value in value_set for value in range(256))


# Byte classes for word characters. Every byte of a non-ASCII UTF-8 character is at least 128.
NOT_WHITE_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = byte_class(
    value for value in range(256) if value >= 128 or chr(value).isalnum()
)


@dataclass(frozen=True)
class Words:
    """Byte offset, byte length and 64-bit hash of each word. ``bounds`` holds the per-text offsets into these arrays."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer. Each is terminated by a newline, which its ``bounds`` include."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from an Arrow string column with no nulls."""
        return cls.join(column.cast(pa.large_binary()).to_pylist())

    @classmethod
    def join(cls, texts: Sequence[bytes]) -> "Texts":
        """Create an instance from UTF-8 encoded texts."""
        return cls(
            b"\n".join([*texts, _PADDING]),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool, self.bounds[-1])

    def words(self, class_table: bytes) -> Words:
        """Split the texts into maximal runs of bytes in the given ``byte_class``, which must exclude the newline."""
        boundaries = np.flatnonzero(np.diff(self.flags(class_table), prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        return Words(
            starts,
            lengths,
            self.hashes(starts, lengths),
            np.searchsorted(starts, self.bounds),
        )

    def octets(self) -> np.ndarray:
        """Return a sliding-window view of the eight bytes at each offset, as little-endian uint64 values."""
        return np.ndarray((self.bounds[-1],), "<u8", self.raw, strides=(1,))

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each span's prefix of up to eight bytes, packed into a uint64."""
        return self.octets()[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        prefixes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a 64-bit hash of each full span. Pass ``prefixes`` to reuse a precomputed result of ``heads``."""
        prefixes = self.heads(starts, lengths) if prefixes is None else prefixes
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            if not pending.size:
                break
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] + self.heads(starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.raw[starts[span] : starts[span] + lengths[span]]
            )
        return hashes
