"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Both sides are normalised alike: A-Z in lower case, words of digits, a-z and
characters outside ASCII.  The automaton holds every window of consecutive item
words, with a space before and after, so one scan of a normalised text finds all
of them at word boundaries.  Finds are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of one window; an item with fewer is a window as it is.
WINDOW_WORDS = 13

# Item characters that one automaton holds, about 100 times that in bytes of memory a task.
# Larger benchmarks are scanned for in several passes.
AUTOMATON_CHARS = 2_000_000

# ASCII folded to lower case, with every character that is not part of a word as a space.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = "array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def build_automaton(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """The automaton over the windows of (item id, text) pairs; each find gives characters, words and item ids."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1)) if words else ():
            owners.setdefault(b" ".join(words[start:start + window]).decode(), set()).add(item)
    automaton = ahocorasick.Automaton()
    for phrase, ids in owners.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, phrase.count(" ") + 1, ids))
    if owners:
        automaton.make_automaton()
    return automaton


def find_windows(text: str, automaton: ahocorasick.Automaton) -> tuple[int, set[int], set[str]]:
    """The text's number of words, the positions of those inside a window, and the windows' items."""
    words = words_of(text)
    hit: set[int] = set()
    items: set[str] = set()
    if words and len(automaton):
        line = f" {b' '.join(words).decode()} "
        if found := list(automaton.iter(line)):
            spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32)
            for end, (length, n, ids) in found:
                first = int(np.searchsorted(spaces, end - length + 1))
                hit.update(range(first, first + n))
                items |= ids
    return len(words), hit, items


def original_spans(text: str, hit: set[int]) -> list[dict[str, int]]:
    """Where runs of consecutive hit words stand in the original text, in code points, end exclusive."""
    spans: list[dict[str, int]] = []
    last = -2
    for place, word in enumerate(WORD.finditer(text)) if hit else ():
        if place in hit:
            if place == last + 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = place
    return spans


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text",
                        window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, hit (word positions), items (ids as strings, sorted) and spans.

    A null or wordless text has no words and no finds, a null or wordless item no
    windows, and an item with a null id counts under the id "null".  Repeated
    documents give repeated rows; repeated items count once.  Documents are never
    shuffled.  The benchmark's size is measured first: beyond AUTOMATON_CHARS its
    items are dealt over several automata, and the documents are scanned once for
    each, keeping what earlier passes found.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                             F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).head()[0] or 0
    passes = 1 + size // AUTOMATON_CHARS
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, n_words long, hit array<int>, items array<string>, spans {SPANS}"
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.lit(None).cast("array<int>").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n)
        pairs = [tuple(row) for row in part.collect()]
        found = found.select("doc_id", "text", "hit", "items").mapInArrow(_scan(pairs, window, n == passes - 1), schema)
        if n < passes - 1:
            found = found.checkpoint()
    return found.drop("text")


def _scan(pairs: list[tuple[str, str | None]], window: int, last: bool):
    """One pass over document batches; the last leaves the texts out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(pairs, window)
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "hit": [], "items": [], "spans": []}
            for text, hit, items in zip(*(batch[c].to_pylist() for c in ("text", "hit", "items"))):
                n_words, new_hit, new_items = find_windows(text or "", automaton)
                new_hit |= set(hit or ())
                out["n_words"].append(n_words)
                out["hit"].append(sorted(new_hit))
                out["items"].append(sorted(new_items | set(items or ())))
                out["spans"].append(original_spans(text or "", new_hit))
            text = pa.nulls(len(batch), pa.string()) if last else batch["text"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], text, pa.array(out["n_words"], pa.int64()),
                 pa.array(out["hit"], pa.list_(pa.int32())), pa.array(out["items"], pa.list_(pa.string())),
                 pa.array(out["spans"], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                ["doc_id", "text", "n_words", "hit", "items", "spans"])

    return scan


def is_contaminated(n_words, n_hit):
    """At least a twentieth of the document's words stand in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
