"""Bounded edit distance for lines of any length, intended for small thresholds."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

from panelspark.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets


def find_earliest_matches(
    lines: Sequence[str], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (index, earliest match index, distance) for each line within ``max_edits`` of an earlier line."""
    lengths = np.array([len(line) for line in lines])
    signatures = _bigram_signatures(lines)
    # A single edit removes at most two bigrams and adds at most two.
    is_candidate = (
        np.bitwise_count(signatures[:, None] ^ signatures) <= 4 * max_edits
    ) & (np.abs(lengths[:, None] - lengths) <= max_edits)
    for line_idx in range(1, len(lines)):
        for match_idx in np.flatnonzero(is_candidate[line_idx, :line_idx]).tolist():
            distance = banded_levenshtein(lines[match_idx], lines[line_idx], max_edits)
            if distance <= max_edits:
                yield line_idx, match_idx, distance
                break


def banded_levenshtein(source: str, target: str, max_edits: int) -> int:
    """Return the character-level Levenshtein distance, capped at ``max_edits + 1``.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö 2003). Bit ``b`` of a vector represents
    the cell ``b - max_edits`` rows below the main diagonal, so each column takes a few single-word operations.
    """
    length_diff = len(source) - len(target)
    if abs(length_diff) > max_edits:
        return max_edits + 1
    for _ in range(
        2
    ):  # Strip the common prefix and suffix, which do not affect the distance.
        prefix_len = len(commonprefix([source, target]))
        source = source[prefix_len:][::-1]
        target = target[prefix_len:][::-1]

    band_mask = 2 ** (2 * max_edits + 1) - 1
    new_row_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + length_diff
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    distance = abs(length_diff)
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(target)):
        if column + max_edits < len(source):
            mask, last_column = char_masks.get(source[column + max_edits], (0, column))
            char_masks[source[column + max_edits]] = (
                mask >> column - last_column | new_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(target[column], (0, column))
        match_mask = mask >> column - last_column
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                break
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance


def _bigram_signatures(lines: Sequence[str]) -> np.ndarray:
    """Return a signature per line holding the parity of its bigram count in each of 64 hash buckets."""
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    bits = np.uint64(1) << (
        (code_points[:-1] << 21 | code_points[1:]) * GOLDEN_GAMMA >> 58
    )
    return np.bitwise_xor.reduceat(
        bits, lengths_to_offsets([len(line) + 1 for line in lines])[:-1]
    )
