"""Locate object members and array elements in JSON text so they can be copied without reserializing.

Parsing and reserializing a number would alter ``1e999`` or a high-precision decimal, so Python's ``json``
is only used to validate each value and find its end offset. Invalid JSON raises a ``ValueError``.
"""

import json
import re
from collections.abc import Callable

_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")
_LINE_BREAK_RE = re.compile(r"[\r\n][ \t\r\n]*")
_STRING_RE = re.compile(r'"(?:[^"\\]++|\\.)*+"')


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    parse_float=len, parse_int=len, parse_constant=_reject_constant
)
_ENCODER = json.JSONEncoder(ensure_ascii=False)


def find_member_spans(text: str) -> tuple[dict[str, slice], dict[str, list[slice]]]:
    """Return the spans of a document's top-level members and the element spans of those that are arrays.

    Both are empty if the document is not an object.
    """
    array_spans = {}

    def scan_value(text: str, start: int) -> int:
        if not text.startswith("[", start):
            return _end(text, start)
        array_spans[start], end = find_element_spans(text, start)
        return end

    start = _WHITESPACE_RE.match(text).end()
    spans, end = (
        members(text, start, scan_value)
        if text.startswith("{", start)
        else ({}, _end(text, start))
    )
    if _WHITESPACE_RE.match(text, end).end() < len(text):
        raise ValueError("text follows the document")
    return spans, {
        name: array_spans[span.start]
        for name, span in spans.items()
        if span.start in array_spans
    }


def members(
    text: str, start: int, find_end: Callable[[str, int], int] | None = None
) -> tuple[dict[str, slice], int]:
    """Return the value spans and end offset of the object at ``start``. Duplicate keys keep the last value."""
    spans = {}

    def scan_member(pos: int) -> int:
        name, pos = _DECODER.raw_decode(text, pos)
        pos = _WHITESPACE_RE.match(text, pos).end()
        if not isinstance(name, str) or not text.startswith(":", pos):
            raise ValueError("a member lacks its name")
        pos = _WHITESPACE_RE.match(text, pos + 1).end()
        spans[name] = slice(pos, (find_end or _end)(text, pos))
        return spans[name].stop

    return spans, _scan_container(text, start, "}", scan_member)


def find_element_spans(text: str, start: int) -> tuple[list[slice], int]:
    """Return the element spans and end offset of the array at ``start``."""
    spans = []

    def scan_element(pos: int) -> int:
        spans.append(slice(pos, _end(text, pos)))
        return spans[-1].stop

    return spans, _scan_container(text, start, "]", scan_element)


def to_single_line(value: str) -> str:
    """Return the same JSON value with line breaks removed and non-ASCII characters unescaped."""
    if "\n" in value or "\r" in value:
        value = _LINE_BREAK_RE.sub("", value)
    return (
        _STRING_RE.sub(lambda match: quoted(json.loads(match[0])), value)
        if "\\u" in value
        else value
    )


def quoted(string: str) -> str:
    """Encode a string as JSON, leaving non-ASCII unescaped except for lone surrogates, which UTF-8 cannot encode."""
    return _ENCODER.encode(string).encode(errors="backslashreplace").decode()


def _end(text: str, start: int) -> int:
    return _DECODER.raw_decode(text, start)[1]


def _scan_container(
    text: str, start: int, closing_char: str, scan_item: Callable[[int], int]
) -> int:
    pos = _WHITESPACE_RE.match(text, start + 1).end()
    if text.startswith(closing_char, pos):
        return pos + 1
    while True:
        pos = _WHITESPACE_RE.match(text, scan_item(pos)).end()
        if text.startswith(closing_char, pos):
            return pos + 1
        if not text.startswith(",", pos):
            raise ValueError(f"expected a comma or {closing_char}")
        pos = _WHITESPACE_RE.match(text, pos + 1).end()
