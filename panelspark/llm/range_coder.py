"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. The order-0 model tracks id frequencies; the order-1 and order-2 models predict
the id that last followed the same one- or two-id context. The predictions are mixed linearly, with weights
learned for each combination of the order-1 and order-2 hit histories, and the mixture drives an arithmetic
coder. The models are reset for every block, so blocks can be decoded independently.

For vectorization, a block is split into lanes of consecutive ids. The lanes advance in lockstep and share
the models, but each has its own coder state. Only integer arithmetic is used.

Block layout (little-endian): the magic bytes ``CMR1``; the number of ids, the vocabulary size and the
CRC-32 of the ids (32 bits each); the digit count of each lane (16 bits each); the 32-bit digits,
interleaved across lanes; and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from panelspark.errors import PanelError

MAX_VOCABULARY = 2**19

_MAGIC = b"CMR1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 512

_COUNT_BITS = 20
_WEIGHT_BITS = 7
_PROBABILITY_BITS = _COUNT_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 2**17
_NUM_MIXER_CONTEXTS = 16
_COUNT_UPDATE_INTERVAL = 128
_WEIGHT_UPDATE_INTERVAL = 16

# A coder's range stays between 2**30 and 2**62, which leaves room for a carry in a signed 64-bit integer.
_MIN_RANGE_BITS = 30
_DIGIT_BITS = 32
_FULL_RANGE = 2 ** (_MIN_RANGE_BITS + _DIGIT_BITS)


class CorruptBlockError(PanelError):
    """Raised when a block of token ids fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a possibly empty array of token ids, all of which must be below ``MAX_VOCABULARY``."""
    ids = np.ascontiguousarray(ids, "<u4")
    vocab_size = int(ids.max(initial=0)) + 1
    if vocab_size > MAX_VOCABULARY:
        raise PanelError(f"token ids must be below {MAX_VOCABULARY}")
    num_lanes, num_steps = _lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )

    mixer = _ContextMixer(grid, vocab_size)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _FULL_RANGE)
    digits = np.zeros((num_steps + 1) * num_lanes, np.int64)
    cursor = np.arange(num_lanes)
    for _ in range(num_steps):
        start, size = mixer.advance()
        width >>= _PROBABILITY_BITS
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 2**_MIN_RANGE_BITS)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        digits[positions] = renorm_low >> _MIN_RANGE_BITS
        cursor[renorm_lanes] = positions + num_lanes
        low[renorm_lanes] = (renorm_low & (2**_MIN_RANGE_BITS - 1)) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[cursor] = -(-low >> _MIN_RANGE_BITS)

    digit_counts = cursor // num_lanes + 1
    digits = digits.reshape(-1, num_lanes)[: digit_counts.max()]
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    payload = digits.astype("<u4")[np.arange(len(digits))[:, None] < digit_counts]
    header = _HEADER.pack(_MAGIC, len(ids), vocab_size, zlib.crc32(ids))
    body = header + digit_counts.astype("<u2").tobytes() + payload.tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into uint32 token ids, raising ``CorruptBlockError`` if it is corrupt."""
    body = memoryview(block)[: -_CHECKSUM.size]
    if not block.startswith(_MAGIC) or not block.endswith(
        _CHECKSUM.pack(zlib.crc32(body))
    ):
        raise CorruptBlockError("a block of token ids is damaged")
    _, num_ids, vocab_size, checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _lane_shape(num_ids)
    digit_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    digits = np.zeros((int(digit_counts.max()) + 2, num_lanes), np.uint32)
    digits[np.arange(len(digits))[:, None] < digit_counts] = np.frombuffer(
        body, "<u4", offset=_HEADER.size + 2 * num_lanes
    )

    # The decoder state spans one digit and most of the next, so its input must be realigned across digit boundaries.
    extra_bits = _DIGIT_BITS - _MIN_RANGE_BITS
    code = digits[0].astype(np.int64) << _MIN_RANGE_BITS | digits[1] >> extra_bits
    aligned_digits = (
        digits[1:-1] << _MIN_RANGE_BITS | digits[2:] >> extra_bits
    ).ravel()
    width = np.full(num_lanes, _FULL_RANGE)
    cursor = np.arange(num_lanes)
    grid = np.zeros((num_steps, num_lanes), np.int32)
    mixer = _ContextMixer(grid, vocab_size)
    for step in range(num_steps):
        width >>= _PROBABILITY_BITS
        grid[step] = mixer.ids_at((code // width).astype(np.int32))
        start, size = mixer.advance()
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 2**_MIN_RANGE_BITS)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | aligned_digits[positions]
        )
        cursor[renorm_lanes] = positions + num_lanes
        width[renorm_lanes] <<= _DIGIT_BITS

    ids = grid.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "a block of token ids does not decode to what was written"
        )
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length. The lane count is odd to avoid CPU cache conflicts."""
    num_lanes = -(-num_ids // _IDS_PER_LANE) | 1
    return num_lanes, -(-num_ids // num_lanes)


class _ContextMixer:
    """Mixture model that predicts the next row of ``grid``, which has one row per step and one column per lane."""

    def __init__(self, grid: np.ndarray, vocab_size: int):
        self._grid, self._step, self._counted = grid, 0, 0
        self._counts = np.zeros(vocab_size, np.int64)
        # Order-1 and order-2 context tables. Each entry holds the predicted id in its high bits; the low two
        # bits record whether its last two predictions were correct.
        self._after_one = np.zeros(vocab_size, np.int32)
        self._after_two = np.zeros(_PAIR_SLOTS, np.int32)
        self._credits = np.full((3, _NUM_MIXER_CONTEXTS), 2**12, np.int64)
        self._previous = np.zeros(grid.shape[1], np.int32)
        self._recount()
        self._set_weights()
        self._predict(self._previous)

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return, for each lane, the id whose cumulative frequency interval contains the target value."""
        if self._id_at_count is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._id_at_count = np.repeat(ids, self._sizes)
        is_order2_first = self._guess_two < self._guess_one
        order1_offset = (
            targets
            - self._weight * self._starts.take(self._guess_one)
            - self._mass_two * is_order2_first
        )
        order2_offset = (
            targets
            - self._weight * self._starts.take(self._guess_two)
            - self._mass_one * ~is_order2_first
        )
        targets = targets - np.minimum(order1_offset, self._mass_one) * (
            order1_offset > 0
        )
        targets -= np.minimum(order2_offset, self._mass_two) * (order2_offset > 0)
        return self._id_at_count.take(targets // self._weight)

    def advance(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each id in the next row, and update the models with those ids."""
        ids = self._grid[self._step]
        order1_hit = ids == self._guess_one
        order2_hit = ids == self._guess_two
        indices = ids.astype(np.intp)
        contributions = (
            self._weight * self._sizes.take(indices),
            self._mass_one * order1_hit,
            self._mass_two * order2_hit,
        )
        size = contributions[0] + contributions[1] + contributions[2]
        start = self._weight * self._starts.take(indices)
        start += self._mass_one * (self._guess_one < ids)
        start += self._mass_two * (self._guess_two < ids)

        shifted_ids = ids << 2
        self._after_one[self._one] = (
            shifted_ids | (self._entry_one & 1) << 1 | order1_hit
        )
        self._after_two[self._two] = (
            shifted_ids | (self._entry_two & 1) << 1 | order2_hit
        )
        self._step += 1
        if (
            self._step < _WEIGHT_UPDATE_INTERVAL
            or self._step % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._credit(contributions, size)
        if self._step.bit_count() == 1 or self._step % _COUNT_UPDATE_INTERVAL == 0:
            self._recount()
        self._predict(ids)
        return start, size

    def _predict(self, ids: np.ndarray) -> None:
        self._one = ids.astype(np.intp)
        self._two = ((self._previous * 2731 + ids) & (_PAIR_SLOTS - 1)).astype(np.intp)
        self._previous = ids
        self._entry_one, self._entry_two = self._after_one.take(
            self._one
        ), self._after_two.take(self._two)
        self._guess_one, self._guess_two = self._entry_one >> 2, self._entry_two >> 2
        self._situation = ((self._entry_one & 3) << 2 | self._entry_two & 3).astype(
            np.intp
        )
        order1_weight = self._weights[1].take(self._situation)
        order2_weight = self._weights[2].take(self._situation)
        self._weight = 2**_WEIGHT_BITS - order1_weight - order2_weight
        self._mass_one, self._mass_two = (
            order1_weight << _COUNT_BITS,
            order2_weight << _COUNT_BITS,
        )

    def _recount(self) -> None:
        """Update the order-0 frequency table. Every id keeps a nonzero frequency, even if it has not been seen."""
        self._counts += np.bincount(
            self._grid[self._counted : self._step].ravel(), minlength=len(self._counts)
        )
        self._counted = self._step
        remaining_mass = 2**_COUNT_BITS - len(self._counts)
        smoothed_counts = 16 * self._counts + 1
        self._sizes = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._id_at_count = None

    def _credit(self, contributions: tuple[np.ndarray, ...], size: np.ndarray) -> None:
        """Run one expectation-maximization step, reweighting each model by its share of the observed ids' probability."""
        self._credits -= self._credits >> 2
        for order, contribution in enumerate(contributions):
            responsibility = (contribution.astype(np.int64) << 10) // size
            self._credits[order] += np.bincount(
                self._situation, responsibility, _NUM_MIXER_CONTEXTS
            ).astype(np.int64)
        self._set_weights()

    def _set_weights(self) -> None:
        self._weights = (
            1 + self._credits * (2**_WEIGHT_BITS - 3) // self._credits.sum(axis=0)
        ).astype(np.int32)
