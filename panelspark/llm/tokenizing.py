"""Byte-level BPE tokenization with a cache that avoids re-tokenizing repeated words.

The ``tokenizers`` library spends microseconds on every word, but most words in a corpus are repeats.
Texts are therefore split into segments at positions where the library's pre-tokenizer regex always splits,
and only cache misses are passed to the library. The result is identical to tokenizing the whole text.
"""

import os
import string
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders, pre_tokenizers

from panelspark.errors import PanelError
from panelspark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    top_bits,
)
from panelspark.llm.texts import Texts, byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_COUNT_BITS = 9
# Maximum cache capacity in token ids. Each id costs about eight bytes, including hash table overhead.
MAX_CACHED_IDS = 2 ** (32 - _COUNT_BITS)
_MAX_CONSECUTIVE_WORDS = 32

_LETTER = byte_class(string.ascii_letters.encode())
_VISIBLE = byte_class(range(0x21, 0x7F))
_BLANK = byte_class(b" \t\r\n")
_CONTINUATION = byte_class(range(0x80, 0xC0))
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is 0xC2, 0x9A, 0x80 or 0x81.
_NON_SPACE_BYTES = byte_class(set(range(0x80, 0x100)) - {0xC2, 0x9A, 0x80, 0x81})


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer in ``TOKENIZER_DIR``."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise PanelError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def load_tokenizer(path: str, cached_ids: int = MAX_CACHED_IDS) -> "CachingTokenizer":
    """Return the per-process tokenizer, whose cache is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    return CachingTokenizer(path, cached_ids)


class CachingTokenizer:
    """A tokenizer that caches the token ids of text segments. The cache size does not affect the output."""

    def __init__(self, path: str, cached_ids: int = MAX_CACHED_IDS):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = self._library.get_added_tokens_decoder().values()
        pre_tokenizer = self._library.pre_tokenizer
        if (
            not (
                isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
                and pre_tokenizer.use_regex
            )
            or pre_tokenizer.add_prefix_space
            or self._library.normalizer is not None
            or any(token.lstrip or token.rstrip for token in added_tokens)
            or not all(
                "".join(token.content for token in added_tokens)
                .encode()
                .translate(_VISIBLE)
            )
        ):
            raise PanelError(f"{path} is not a plain byte-level tokenizer")
        self._marks = byte_class(
            map(
                ord,
                set(string.punctuation).difference(
                    *(token.content for token in added_tokens)
                ),
            )
        )

        vocabulary = self._library.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        # A space followed by letters is a single pre-token. If only whitespace tokens have a space after their first
        # character, such words can be concatenated and encoded without the regex, which takes half the time.
        self._unsplit = Tokenizer(self._library.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        ((space, _),) = self._unsplit.pre_tokenizer.pre_tokenize_str(" ")
        inner_space_tokens = (
            decoders.ByteLevel().decode([token])
            for token in vocabulary
            if space in token[1:]
        )
        has_cross_word_tokens = not all(map(str.isspace, inner_space_tokens))
        self._joins_words = not has_cross_word_tokens and not any(
            token.content.isalpha() for token in added_tokens
        )

        # Each slot stores a segment's hash and a packed pointer to its ids: pool offset (high bits), count (low bits).
        self._slot_bits = (cached_ids // 4).bit_length()
        self._keys, self._places = np.zeros(2**self._slot_bits, np.uint64), np.zeros(
            2**self._slot_bits, np.uint32
        )
        self._pool = np.zeros(cached_ids, np.min_scalar_type(self.vocabulary_size - 1))
        self._used = 0
        self._pool_limit = cached_ids * 7 // 8

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self._used > self._pool_limit:
            self._keys[:], self._used = 0, 0
        texts = Texts.of(column)
        split_points = self._cuts(texts)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        prefixes = texts.heads(starts, lengths)
        hashes = texts.hashes(starts, lengths, prefixes)
        # The slot also depends on the prefix bytes, so a hash collision alone does not cause a false cache hit.
        slots = top_bits(hashes + prefixes * GOLDEN_GAMMA, self._slot_bits)

        pointers = self._places.take(slots).astype(np.int64)
        pool_starts = pointers >> _COUNT_BITS
        counts = pointers & 2**_COUNT_BITS - 1
        misses = np.flatnonzero(self._keys.take(slots) != hashes)
        if misses.size:
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new = misses[first_indices]
            pool_starts[misses], counts[misses] = self._tokenize(
                texts.raw, starts[new], lengths[new]
            )[:, inverse]
            new = new[
                (pool_starts[new] < MAX_CACHED_IDS) & (counts[new] < 2**_COUNT_BITS)
            ]
            self._keys[slots[new]], self._places[slots[new]] = (
                hashes[new],
                pool_starts[new] << _COUNT_BITS | counts[new],
            )

        token_ids = self._pool.take(concat_ranges(pool_starts, counts)).astype("<u4")
        offsets = lengths_to_offsets(
            np.add.reduceat(counts, np.searchsorted(split_points, texts.bounds[:-1]))
        )
        token_ids[offsets[1:] - 1] = (
            end_id  # Replaces the newline that terminates each text.
        )
        return token_ids, offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Return the split points: where whitespace follows non-whitespace, or punctuation follows a letter."""
        is_non_space = texts.flags(_VISIBLE).copy()
        is_non_space[1:] |= (
            texts.flags(_CONTINUATION)[1:] & texts.flags(_NON_SPACE_BYTES)[:-1]
        )
        is_split = np.ones(len(is_non_space) + 1, bool)
        is_split[1:-1] = (
            is_non_space[:-1] & texts.flags(_BLANK)[1:]
            | texts.flags(_LETTER)[:-1] & texts.flags(self._marks)[1:]
        )
        is_split[texts.bounds] = is_split[texts.bounds[1:] - 1] = True
        return np.flatnonzero(is_split)

    def _tokenize(
        self, raw: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Tokenize the segments, append their ids to the pool, and return two rows: pool offsets and token counts."""
        segments = [
            raw[start:end].decode()
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        is_word = np.array(
            [
                self._joins_words and segment[0] == " " and segment[1:].isalpha()
                for segment in segments
            ]
        )
        words = list(compress(segments, is_word))
        non_words = list(compress(segments, ~is_word))
        chunks = [
            "".join(words[i : i + _MAX_CONSECUTIVE_WORDS])
            for i in range(0, len(words), _MAX_CONSECUTIVE_WORDS)
        ]
        encodings = self._unsplit.encode_batch_fast(chunks, add_special_tokens=False)
        encodings += self._library.encode_batch_fast(
            [non_words], is_pretokenized=True, add_special_tokens=False
        )

        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        order = np.argsort(~is_word, kind="stable")
        offsets = self._used + np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            lengths_to_offsets(lengths[order]),
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]] = token_ids
        self._used = offsets[-1]
        return np.stack([offsets[:-1], np.diff(offsets)])[:, np.argsort(order)]
