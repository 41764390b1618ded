"""Restore words obfuscated by leetspeak, spacing or repeated letters, using a noisy-channel model.

The source model is a character 4-gram model trained on the whole corpus. The channel may replace a letter
with a homoglyph, repeat it, or insert a separator after it. Each suspicious token is expanded into a lattice
of all source strings that could have produced it, and Viterbi decoding finds the most likely one.
The original token is always one path through the lattice. It is also left unchanged if it is more likely to be
an arbitrary code, such as a hash or a part number, than a word.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelspark.llm.corpus import (
    BatchColumns,
    select_id_and_text,
    map_batches,
    split_text_batches,
)

# Maps each look-alike character to the letters it can replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATORS = " .-_*"

# Costs of the channel operations, in nats.
_HOMOGLYPH_COST = 2.5
_REPEAT_COST = 2.0
_SPACING_COST = 0.3

# Costs of an arbitrary code: base cost, per digit (the model does not distinguish digits), and per other character.
_CODE_COST = 10.0
_CODE_DIGIT_COST = 1.3
_CODE_CHARACTER_COST = 3.6
# Stop decoding once every path exceeds the arbitrary-code cost by this margin, so long data blobs stay cheap.
_PRUNING_COST = 20.0

# Model alphabet: a to z (ignoring accents), followed by four classes for all other characters.
_LETTER, _DIGIT, _SIGN, _GAP = range(26, 30)
_SYMBOL_BITS = 5
_NGRAM_ORDER = 4
_NUM_SYMBOLS = 2**_SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_WORD_START_CONTEXT = sum(
    _GAP << _SYMBOL_BITS * position for position in range(_NGRAM_ORDER - 1)
)

_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_GLYPH = rf"(?:[^\W_]|[{_HOMOGLYPH_CHARS}])"
_TOKEN_PATTERN = re.compile(
    rf"({_GLYPH}(?:[{re.escape(SEPARATORS)}]{_GLYPH}(?![^\W_])){{2,}}|{_GLYPH}+)"
)
# Trailing exclamation marks and runs of three or more of the same symbol are punctuation, not part of the word.
_TRAILING_PUNCTUATION = re.compile(r"(?<!!)!+$|(\W)(?<!\1\1)\1{2,}$")
_WORD_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS).replace("!", ""))
_LATIN_LETTERS = [letter for letter in map(chr, range(0x100)) if letter.islower()]


def _build_obfuscation_pattern(letter: str, repeats: str) -> str:
    """Build a regex that detects obfuscation from engine-specific patterns for a letter and for repeated letters."""
    single_char = f"(?:{letter}|[{_WORD_HOMOGLYPH_CHARS}])"
    return "|".join(
        [
            f"(?i)[{_HOMOGLYPH_CHARS}]{letter}",
            f"{letter}(?:[0-9]|[{_WORD_HOMOGLYPH_CHARS}]{{1,2}}(?:[^{_WORD_HOMOGLYPH_CHARS}]|$))",
            f"(?:^|[^a-z]){single_char}[ .*_-](?:{single_char}|!)[ .*_-]{single_char}(?:[^a-z]|$)",
            repeats,
        ]
    )


# Matches a tripled letter or three consecutive doubled letters.
_REPEATED_LETTERS = re.compile(
    r"([^\W\d_])\1(?:\1|([^\W\d_])\2([^\W\d_])\3)", re.IGNORECASE
)
_OBFUSCATION_PATTERN = re.compile(
    _build_obfuscation_pattern(r"[^\W\d_]", _REPEATED_LETTERS.pattern)
)
# Arrow's regex engine prefilters whole lines many times faster, but does not support backreferences.
_DOUBLES, _TRIPLES = (
    "|".join(copies * letter for letter in _LATIN_LETTERS) for copies in (2, 3)
)
_ARROW_OBFUSCATION_PATTERN = _build_obfuscation_pattern(
    r"[^\x00-\x40\x5B-\x60\x7B-\x7F]", f"{_TRIPLES}|(?:{_DOUBLES}){{3}}"
)


class Deobfuscator:
    """Noisy-channel decoder whose language model is built from symbol 4-gram counts."""

    def __init__(self, counts: np.ndarray):
        self._costs = (
            -np.log(
                _witten_bell_smooth(
                    counts.reshape((_NUM_SYMBOLS,) * _NGRAM_ORDER).astype(float)
                )
            )
            .astype(np.float32)
            .ravel()
        )

    @classmethod
    def from_corpus(cls, docs: DataFrame) -> "Deobfuscator":
        """Train the model on all documents. Each task pre-aggregates its partition into at most 2**20 counts.

        Suspicious tokens are excluded so that the model does not learn common obfuscations as real words.
        """
        partial_counts = map_batches(
            select_id_and_text(docs).select("text"),
            _count_partition,
            "gram int, count long",
        )
        ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
        counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
        counts[ngrams.to_numpy()] = totals.to_numpy()
        return cls(counts)

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Replace each obfuscated token with its most likely source, leaving the rest of each text unchanged."""
        return (
            _rewrite_suspicious_lines(texts, self._restored)
            .cast(pa.binary())
            .to_pylist()
        )

    def decode(self, stretch: str) -> str:
        """Return the most likely source of the token ``stretch``, using Viterbi decoding over n-gram contexts."""
        paths: dict[int, tuple[float, tuple]] = {_WORD_START_CONTEXT: (0.0, ())}
        code_cost = _CODE_COST
        for candidates in build_lattice(stretch):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for source, channel_cost in candidates:
                    next_context, source_cost = self.follow(context, source)
                    total = path_cost + channel_cost + source_cost
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, (backpointer, source)
            paths = next_paths
            code_cost += sum(
                _CODE_DIGIT_COST if char.isdigit() else _CODE_CHARACTER_COST
                for char in candidates[0][0]
            )
            if code_cost + _PRUNING_COST < min(cost for cost, _ in paths.values()):
                return stretch
        totals = {
            context: cost + self.follow(context, " ")[1]
            for context, (cost, _) in paths.items()
        }
        best_context = min(totals, key=totals.get)
        if code_cost < totals[best_context]:
            return stretch
        backpointer, sources = paths[best_context][1], []
        while backpointer:
            backpointer, source = backpointer
            sources.append(source)
        return "".join(reversed(sources))

    def follow(self, context: int | None, text: str) -> tuple[int, float]:
        """Return the context after ``text`` and the text's cost in nats. A ``None`` context starts a new word."""
        context = _WORD_START_CONTEXT if context is None else context
        cost = 0.0
        symbol_table = _build_symbol_table()
        for char in text:
            symbol = symbol_table[min(ord(char), len(symbol_table) - 1)]
            ngram = context << _SYMBOL_BITS | symbol
            cost += self._costs.item(ngram)
            context = _WORD_START_CONTEXT if symbol == _GAP else ngram % _NUM_CONTEXTS
        return context, cost

    def _restored(self, stretch: str) -> str:
        word = _extract_obfuscated_word(stretch)
        return self.decode(word) + stretch[len(word) :] if word else stretch


def build_lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (source, channel cost) candidates for each run of one character, starting with the run itself."""
    for _, run in groupby(stretch, str.lower):
        observed = "".join(run)
        candidates = {observed: 0.0}
        if observed in SEPARATORS:
            candidates[""] = _SPACING_COST
        substitutions = dict.fromkeys(HOMOGLYPHS.get(observed[0], ""), _HOMOGLYPH_COST)
        letter_costs = {observed[0]: 0.0} if observed.isalpha() else substitutions
        for letter, cost in letter_costs.items():
            for copies in range(1, min(len(observed), 2) + 1):
                candidates.setdefault(
                    letter * copies, cost + _REPEAT_COST * (copies < len(observed))
                )
        yield list(candidates.items())


def count_ngrams(texts: list[str]) -> np.ndarray:
    """Count the symbol 4-grams within each word, left-padding words with gap symbols."""
    symbol_table = np.frombuffer(_build_symbol_table(), np.uint8)
    joined = " ".join([" " * (_NGRAM_ORDER - 2), *texts, ""])
    symbols = symbol_table.take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
    )
    ngrams = symbols[_NGRAM_ORDER - 1 :].astype(np.int32)
    outside_word = False
    for lag in range(1, _NGRAM_ORDER):
        lagged = symbols[_NGRAM_ORDER - 1 - lag : -lag]
        outside_word = outside_word | (lagged == _GAP)
        ngrams |= (
            np.maximum(lagged, outside_word * np.uint8(_GAP)).astype(np.int32)
            << _SYMBOL_BITS * lag
        )
    return np.bincount(ngrams, minlength=_NUM_CONTEXTS * _NUM_SYMBOLS)


def _rewrite_suspicious_lines(
    texts: list[bytes], rewrite: Callable[[str], str]
) -> pa.Array:
    """Apply ``rewrite`` to every token in the lines that match the obfuscation pattern."""
    lines = pc.split_pattern(
        pa.array([text.decode(errors="replace") for text in texts], pa.string()), "\n"
    )
    is_suspicious = pc.match_substring_regex(lines.values, _ARROW_OBFUSCATION_PATTERN)
    rewritten, rewrite = [], cache(rewrite)
    for parts in map(
        _TOKEN_PATTERN.split, lines.values.filter(is_suspicious).to_pylist()
    ):
        parts[1::2] = map(rewrite, parts[1::2])
        rewritten.append("".join(parts))
    flat_lines = pc.replace_with_mask(
        lines.values, is_suspicious, pa.array(rewritten, pa.string())
    )
    return pc.binary_join(pa.ListArray.from_arrays(lines.offsets, flat_lines), "\n")


def _extract_obfuscated_word(stretch: str) -> str:
    """Return the token without trailing punctuation if it looks obfuscated, otherwise an empty string."""
    if stretch.isalpha():
        return stretch if _REPEATED_LETTERS.search(stretch) else ""
    word = _TRAILING_PUNCTUATION.sub("", stretch)
    return (
        word
        if _OBFUSCATION_PATTERN.search(word) and any(map(str.isalpha, word))
        else ""
    )


def _drop_if_obfuscated(stretch: str) -> str:
    return "" if _extract_obfuscated_word(stretch) else stretch


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for batch in split_text_batches(batches):
        counts += count_ngrams(
            _rewrite_suspicious_lines(
                batch["text"].cast(pa.binary()).to_pylist(), _drop_if_obfuscated
            ).to_pylist()
        )
    ngrams = np.flatnonzero(counts)
    yield ngrams, counts[ngrams]


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last axis given the others, with interpolated Witten-Bell smoothing."""
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    num_types = np.count_nonzero(counts, axis=-1, keepdims=True) + 1
    return (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


@cache
def _build_symbol_table() -> bytes:
    """Map each Basic Multilingual Plane code point to its symbol. Higher code points use the last entry."""

    def to_symbol(char: str) -> int:
        if char.isalpha():
            base = unicodedata.normalize("NFD", char.casefold())[0]
            return (
                string.ascii_lowercase.index(base)
                if base in string.ascii_lowercase
                else _LETTER
            )
        return _DIGIT if char.isdigit() else _SIGN if char in HOMOGLYPHS else _GAP

    return bytes(to_symbol(chr(code_point)) for code_point in range(2**16))
