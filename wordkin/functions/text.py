"""Tokenization, line splitting and content IDs."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    element_at,
    lit,
    lower,
    make_valid_utf8,
    md5,
    regexp_replace,
    size,
    split,
    translate,
)

# Corpus format: the line prefix that marks the end of a document, and the prefix of every content ID.
DOCUMENT_MARKER = "---END.OF.DOCUMENT---"
CONTENT_ID_PREFIX = "post_"

ENCODINGS = ("ascii", "utf-8")

# An enumerated character class is a single table lookup in the JVM; using ranges is many times slower.
WORD_CHARACTERS = f"{string.ascii_lowercase}{string.digits}_"

_WORD = re.compile(f"[{WORD_CHARACTERS}]+")
_SEPARATORS = f"[^{WORD_CHARACTERS}{string.ascii_uppercase} ]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercased runs of ASCII letters, digits and underscores, preserving order.

    Separators are replaced with spaces first, because some non-ASCII letters would lowercase to ASCII ones.
    Null text returns an empty array.
    """
    cleaned = regexp_replace(coalesce(text, lit("")), _SEPARATORS, " ")
    return array_remove(split(lower(cleaned), " "), "")


def normalize_target(target: str | None) -> str:
    """Lowercase a target. It is never trimmed or split, so `"don't"` simply matches no word."""
    if target is None:
        raise ValueError("a target word is required")
    return target.translate(_TO_LOWER)


def ascii_lower(term: Column | str) -> Column:
    """Lowercase ASCII letters only. This is the column equivalent of `normalize_target`."""
    return translate(term, string.ascii_uppercase, string.ascii_lowercase)


def mentions(text: Column | str, target: str) -> Column:
    """Check whether the text contains the target as a whole word. Much cheaper than tokenizing."""
    target = normalize_target(target)
    if not _WORD.fullmatch(target):
        return lit(False)
    return coalesce(text, lit("")).rlike(rf"(?i){target}(?<!\w{target})(?!\w)")


def content_id(text: Column | str) -> Column:
    """Return the content hash used as a text's storage key. Identical texts have the same key."""
    return concat(lit(CONTENT_ID_PREFIX), md5(text))


def is_marker(line: Column) -> Column:
    """Check whether a line marks the end of a document."""
    return line.startswith(DOCUMENT_MARKER)


def decode(data: Column, encoding: str = "ascii") -> Column:
    """Decode bytes as `ascii` or `utf-8`, replacing invalid input with U+FFFD."""
    if encoding == "ascii":
        return regexp_replace(
            F.decode(data, "ISO-8859-1"), r"[\x80-\xFF]", "\N{REPLACEMENT CHARACTER}"
        )
    if encoding == "utf-8":
        return make_valid_utf8(data.cast("string"))
    raise ValueError(f"unknown encoding {encoding!r}: use one of {ENCODINGS}")


def split_lines(text: Column) -> Column:
    """Split LF-delimited text into lines, keeping a non-empty final line that has no trailing newline."""
    parts = split(text, "\n")
    return F.slice(parts, 1, size(parts) - (element_at(parts, -1) == "").cast("int"))
