"""Text helpers: word splitting with JVM semantics, tokens, highlighting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (the JVM's ``String.length``)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def split_dropping_trailing(s: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces as the JVM's ``split`` does."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(s, f"({quoted})+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, quoted, -1))


def tokens(s: Column) -> Column:
    """Lower-cased tokens split on white space (empty pieces removed)."""
    parts = F.split(F.lower(s), r"(?U)\s+", -1)
    return F.filter(parts, lambda p: p != "")


def highlight_pattern(terms: list[str]) -> str:
    """Regex matching a whole white-space-separated token equal to one of ``terms`` ignoring case."""
    alts = "|".join(re.escape(t) for t in sorted(set(terms), key=len, reverse=True))
    return rf"(?iU)(?<!\S)(?:{alts})(?!\S)"


def highlight(s: Column, terms: list[str], tag: str = "em") -> Column:
    """Wrap every matching token of ``s`` in ``<tag>`` ... ``</tag>``, keeping its case."""
    return F.regexp_replace(s, highlight_pattern(terms), f"<{tag}>$0</{tag}>")
