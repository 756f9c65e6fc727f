"""Judge text by a table of thresholds, compiled into Spark expressions without user functions.

``MEASURES`` names the counts taken from a text; ``THRESHOLDS`` holds a row for each
rule: two counts, and the bounds of their ratio.  Changing a rule means changing a
row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "der die und das den von zu mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par dans qui avec pas sur au "
    "el y los se las del por con no su para es al lo"
).split()


@dataclass(frozen=True)
class Threshold:
    """A rule: ``low`` <= measure / per <= ``high``.  ``basic`` rules are reported apart from the others."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    basic: bool = False

    def broken(self) -> Column:
        # Multiplied out, so that whole numbers are compared exactly and nothing is divided by zero.
        per = F.col(self.per) if self.per else F.lit(1)
        bounds = [F.col(self.measure) < per * self.low] if self.low is not None else []
        bounds += [F.col(self.measure) > per * self.high] if self.high is not None else []
        return bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]


THRESHOLDS = (
    Threshold("few words", "n_words", low=50, basic=True),
    Threshold("repeated phrases", "n_repeat_words", "n_words", high=0.5, basic=True),
    Threshold("word length", "word_chars", "n_words", low=2, high=12),
    Threshold("symbols", "n_symbols", "n_words", high=0.1),
    Threshold("stop words", "n_stop_words", "n_words", low=0.02),
    Threshold("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in_repeated_windows(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that the text holds at least twice.

    Windows are compared by 64-bit hash.  Sorted by hash, equal ones are neighbours,
    so a long text costs n log n.
    """

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
            F.xxhash64(*(F.get(w, i + k) for k in range(window))).alias("hash"), i.alias("start")))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"]))
                            | (F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["start"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, start: F.struct((start + window).alias("end"),
                                      (s["n"] + start + window - F.greatest(s["end"], start)).alias("n")),
            lambda s: s["n"])

    return F.when(F.size(words) > window,
                  _let(words, lambda w: _let(F.sort_array(windows(w)), covered))).otherwise(0)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the counts that the thresholds refer to, for every row; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    stop_words = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": words_in_repeated_windows(F.col("words")),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*sorted(stop_words)))),
    }
    # As a generator's output, so that a filter on a verdict cannot copy the counting into itself.
    counted = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return split.select("doc_id", F.inline(F.array(counted)))


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of ``measure`` with ``base_failed``, ``kept`` and ``broken`` (the names of broken rules).

    A row is kept if it breaks no rule.  A null, empty or blank text has no words and breaks the
    rule on their number.  Nothing is shuffled, and repeated rows get the same verdict.
    """

    def names(rules: list[Threshold]) -> Column:
        return F.array_compact(F.array(*(F.when(rule.broken(), F.lit(rule.name)) for rule in rules)))

    judged = measure(docs, id_col, text_col).withColumn("broken", names(list(thresholds)))
    basic = F.array(*(F.lit(rule.name) for rule in thresholds if rule.basic))
    return judged.withColumns({"base_failed": F.arrays_overlap("broken", basic), "kept": F.size("broken") == 0})
