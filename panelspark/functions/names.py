"""Normalize region names into join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper, when

# Administrative prefixes that identify a regency or a city.
REGENCY_PREFIXES = ("KABUPATEN", "KAB", "KAB.")
CITY_PREFIXES = ("KOTA",)
PREFIXES = REGENCY_PREFIXES + CITY_PREFIXES

# Unicode whitespace, including non-breaking spaces, and the separators U+001C to U+001F.
_WHITE_SPACE = r"\s\x1c-\x1f"


def normalize_name(name: Column) -> Column:
    """Collapse consecutive whitespace into one space, trim and uppercase. Nulls are preserved."""
    text = name.cast("string")
    # Fast path: most names are single-spaced ASCII, and this check is much cheaper than the regex replacement.
    is_clean_ascii = text.rlike(r"^[ -~]*+\z") & ~text.contains("  ")
    collapsed = when(is_clean_ascii, text).otherwise(
        regexp_replace(text, f"(?U)[{_WHITE_SPACE}]+", " ")
    )
    return upper(trim(collapsed))


def clean_name(name: Column, prefixes: Sequence[str] = PREFIXES) -> Column:
    """Normalize a name and strip one leading prefix, e.g. ``' kab.  Alfa'`` becomes ``'ALFA'``.

    Not idempotent: ``'Kabupaten Kota Baru'`` becomes ``'KOTA BARU'``, and a second call would strip ``KOTA``
    too. With empty ``prefixes``, a city and a regency with the same name keep distinct keys.
    """
    normalized = normalize_name(name)
    return (
        regexp_replace(normalized, _prefix_pattern(prefixes), "")
        if prefixes
        else normalized
    )


def has_prefix(name: Column, prefixes: Sequence[str]) -> Column:
    """Check whether ``clean_name`` would strip one of ``prefixes`` from the name."""
    return normalize_name(name).rlike(_prefix_pattern(prefixes))


def is_named(name: Column) -> Column:
    """Check whether the name produces a non-empty key. Much cheaper than calling ``clean_name``."""
    return name.rlike(f"(?U)[^{_WHITE_SPACE}]")


def _prefix_pattern(prefixes: Sequence[str]) -> str:
    return f"^(?:{'|'.join(re.escape(prefix) for prefix in prefixes)}) "
