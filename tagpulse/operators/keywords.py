"""The track filter: keep posts matching any tracked keyword or phrase.

A phrase matches a post when every word of the phrase is among the post's
words.  Words are maximal runs of letters, digits or '_', lower-cased, so
case and word order inside a phrase do not matter, and ``#spark!`` matches
``spark`` while ``sparkle`` does not.  Accents do matter.  Phrases without
words are ignored; when no phrase remains, everything is kept.

A post is matched where it is read, without a shuffle.  A phrase's key is its words in
order, one space between them.  The post's words are taken in the same order, and
beginnings of phrases grow by one word at a time as long as a phrase begins that way.
Every step is a look-up in a hash set, so a post's cost depends on the phrases that its
words begin, not on the length of the list.  The list itself travels with the query:
it is read when the query is defined and must fit into the memory of each process.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import WORD_PATTERN, keyword_words


def phrase_key(phrase: str | Column) -> Column:
    """The phrase's different words in code-point order, one space between them; empty without words."""
    return F.array_join(F.array_sort(F.array_distinct(keyword_words(phrase))), " ")


def active_phrases(keywords: DataFrame) -> list[str]:
    """The different keys of the active keywords that have words."""
    keys = keywords.where("active").select(phrase_key("phrase").alias("key")).where("key != ''").distinct()
    return sorted(row["key"] for row in keys.collect())


def matched_phrases(phrases: Iterable[str], text: str = "text") -> Column:
    """The keys among ``phrases`` whose words the text holds; null for a null text."""
    phrases = list(phrases)
    if not phrases:
        return F.array().cast("array<string>")
    beginnings = {key[:end] for key in phrases for end in range(1, len(key) + 1) if key[end:end + 1] in ("", " ")}
    words = {word for key in phrases for word in key.split(" ")}

    def one_of(values: Iterable[str]) -> str:
        # Words hold letters, digits and '_' only, so they need no quoting.
        return ", ".join(f"'{value}'" for value in sorted(values))

    return F.expr(f"""
        aggregate(
            array_sort(filter(array_distinct(transform(regexp_extract_all(`{text}`, r'{WORD_PATTERN}', 0), w -> lower(w))),
                              w -> w IN ({one_of(words)}))),
            cast(array() AS array<string>),
            (begun, w) -> concat(begun, filter(transform(concat(array(''), begun), b -> ltrim(concat(b, ' ', w))),
                                               b -> b IN ({one_of(beginnings)}))),
            begun -> filter(begun, b -> b IN ({one_of(phrases)})))""")


def track_condition(keywords: DataFrame, text: str = "text") -> Column | None:
    """The track filter as one column expression, for tables and streams; None when every post is kept."""
    phrases = active_phrases(keywords)
    return F.coalesce(F.size(matched_phrases(phrases, text)) > 0, F.lit(False)) if phrases else None


def track(posts: DataFrame, keywords: DataFrame, text: str = "text") -> DataFrame:
    """Posts whose words contain all words of at least one active phrase."""
    keep = track_condition(keywords, text)
    return posts if keep is None else posts.where(keep)
