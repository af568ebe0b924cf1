"""Whitespace normalization, tokenization, and splitting on sentences and item headings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    zip_with,
)

# All Unicode whitespace. Spark's trim() and \s cover only a subset, and reports often contain
# non-breaking spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# The same characters as a regex character class that works in both Java and Python.
SPACE = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Matches an annual report item heading, such as "Item 7A. Market Risk", ignoring case.
HEADING = rf"(?iu)\n(ITEM{SPACE}+[0-9]+[A-Z]?\.?{SPACE}*[A-Z][^\n]+)"

_SENTENCE_END = r"\n| (?<=[.!?] )"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{SPACE}*+\z")


def normalize(text: Column | str) -> Column:
    """Lowercase the text, collapse consecutive whitespace to a single space, and trim it."""
    # Skip single spaces, which are already normalized, to avoid a replacement for most words.
    return trim(regexp_replace(lower(text), rf"(?![!-~]| [!-~]){SPACE}+", " "))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of a-z, 0-9 and _, preserving order."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\w+"), 0)


def sentences(text: Column | str) -> Column:
    """Split text into trimmed sentences, always at newlines and never at decimal points."""
    return array_remove(transform(split(text, _SENTENCE_END), strip), "")


def heading_pieces(text: Column | str) -> Column:
    """Split text at headings into ordered ``(is_heading, piece)`` structs, dropping blank ones."""
    body_heading_pairs = zip_with(
        split(text, HEADING),
        regexp_extract_all(text, lit(HEADING), 1),
        lambda body, heading: array(
            _piece_struct(False, body), _piece_struct(True, heading)
        ),
    )
    return F.filter(flatten(body_heading_pairs), lambda part: ~is_blank(part["piece"]))


def _piece_struct(is_heading: bool, piece: Column) -> Column:
    return struct(lit(is_heading).alias("is_heading"), piece.alias("piece"))
