"""Tokenizers as native column expressions; no Python runs per line.

Two rules, matching the two word counts:

- word tokens: lower-case the whole line, split at every run of characters other than
  ASCII letters, digits and underscore, drop empty pieces. ``Größe`` gives ``gr``, ``e``.
- space tokens: split at each single space (U+0020), keep case and punctuation, keep
  leading and inner empty pieces, drop trailing ones. ``" a  b  "`` gives
  ``["", "a", "", "b"]``, ``""`` gives ``[""]`` and a line of only spaces gives ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate word tokens: anything but ASCII letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def word_tokens(line: Column | str) -> Column:
    """Array of lower-case word tokens of ``line``."""
    pieces = F.split(F.lower(_col(line)), NON_WORD)
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def space_tokens(line: Column | str) -> Column:
    """Array of single-space tokens of ``line``, trailing empty pieces dropped."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
