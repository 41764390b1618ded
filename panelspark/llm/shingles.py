"""Word shingle sets, MinHash sketches and exact Jaccard comparison for small groups of sets.

Texts are split on ASCII whitespace and ASCII letters are lowercased. Each shingle is stored as a 64-bit
hash. A text with at least one word but fewer than the shingle size produces a single shingle of all its words.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from panelspark.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from panelspark.llm.texts import NOT_WHITE_SPACE, Texts

SKETCH_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_COLUMNS = 2**14


def shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = texts.lower().words(NOT_WHITE_SPACE)
    ngrams = ngram_hashes(words.hashes, shingle_words)
    sets = []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if end - start < shingle_words:
            sets.append(ngram_hashes(words.hashes[start:end], max(end - start, 1)))
        else:
            shingles = np.sort(ngrams[start : end - shingle_words + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
    return sets


def minhash_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return ``SKETCH_SIZE`` MinHash values per set, truncated to 16 bits. Empty sets get all zeros."""
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    values = np.concatenate(sets).astype(np.uint32)
    starts = offsets[non_empty]
    sketches = np.zeros((len(sets), SKETCH_SIZE), np.int16)
    sketches[non_empty] = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )
    return sketches


def jaccard_adjacency_matrix(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs with Jaccard similarity >= ``threshold``, using exact integer comparison."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    # Only shingles that occur in at least two sets get a column in the set-by-shingle incidence matrix.
    rows = offsets_to_parent_indices(lengths_to_offsets(sizes))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
        chunk_offsets = offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_parent_indices(chunk_offsets),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return (overlaps > 0) & (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )


def spanning_star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root vertex to its component's root (lowest index), given a symmetric adjacency matrix."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        if not unvisited[root]:
            continue
        unvisited[root], frontier = False, [root]
        while frontier := np.flatnonzero(
            adjacency[frontier].any(axis=0) & unvisited
        ).tolist():
            unvisited[frontier] = False
            yield from ((vertex, root) for vertex in frontier)
