"""Text expressions.  All run inside the JVM, so they stay in whole-stage codegen.

The tokeniser mirrors the trend jobs exactly: a post is split on the space
character U+0020 only.  Tabs, newlines and other blanks do not split, case and
punctuation are kept, and a token is a hashtag when its first character is
the ASCII ``#``.  Empty pieces (from double, leading or trailing spaces) are
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword word: a maximal run of Unicode letters, decimal digits or '_'.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text) -> Column:
    """Non-empty pieces of ``text`` split on U+0020; null text gives null."""
    return F.filter(F.split(_col(text), " ", -1), lambda t: t != "")


def hashtag_tokens(text) -> Column:
    """Pieces of ``text`` split on U+0020 that start with ``#``, unchanged."""
    return F.filter(F.split(_col(text), " ", -1), lambda t: t.startswith("#"))


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    Spark's plain ``decode`` raises on bad bytes; a cast keeps the bytes and
    ``make_valid_utf8`` substitutes the maximal invalid subparts, the same rule
    as the common library decoders.  Null stays null.
    """
    return F.make_valid_utf8(_col(binary).cast("string"))


def keyword_words(text) -> Column:
    """Lower-cased words of ``text`` as used by the track filter."""
    runs = F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)
    return F.transform(runs, lambda w: F.lower(w))
