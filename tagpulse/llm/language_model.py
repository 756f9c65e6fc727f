"""Score texts with a Pitman-Yor language model fitted on the corpus.

Every word has a restaurant for the words that follow it, which holds the training tokens; a text's
start counts as following the end of another.  Each table there sends a customer to one restaurant
of words.  Its parent predicts words by their spelling: a hierarchy of restaurants for the
bytes of a word, each under the bytes before it, with a customer for each table of the restaurant of words.
Rare words so borrow from words that are spelled alike.  All words that training never
saw are one outcome, "a new word", whose probability is what the spelling model leaves to strings
outside the vocabulary.

Gibbs sampling seats the customers of all these restaurants (``pitman_yor``).  At first the customers for a word
share a table.  Then the pairs of words are seated given what the other restaurants predict, the words given
the new tables of the pairs, and the spellings given those of the words.  A restaurant of a frequent word is spread over
many tasks, so each pair is seated given the restaurant's tables before the sweep.

Documents are cut into chunks, read and split into words once, and stored as numbers of words in
buckets, so that answers come to a chunk and the chunk itself is never shuffled.  A chunk sends each of its
distinct pairs of neighbouring words once, with its count, packed by ranges of the pairs' hashes, and gets
the counts of the whole corpus back in the same order.  Its distinct words go the same way.  The random numbers of a
pair come from its hash, so all chunks with the pair seat it alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tagpulse.llm.packing import pack_integers, pack_strings, text_chunks, unpack_integers, unpack_strings
from tagpulse.llm.pitman_yor import SAMPLES, STRENGTH, Hierarchy, discount_of, draw_tables, root_probabilities
from tagpulse.llm.stored import stored, stored_in_buckets

# Bytes of an n-gram: one byte and the five before it.
ORDER = 6

CHUNK_CHARS = 8_000_000

# Ranges of hashes: so many at least, and one more for each so many tokens.
PAIR_RANGES, PAIR_RANGE_TOKENS = 256, 500_000
WORD_RANGES, WORD_RANGE_TOKENS = 32, 4_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: str) -> list[bytes]:
    """The text's words with A-Z in lower case, then the empty word, which ends it."""
    return [*text.encode().translate(LOWER).split(), b""]


def spelling_grams(words: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each word and at the space after it, and each word's number of them."""
    space = b" " * (order - 1)
    joined = np.frombuffer(b"".join(space + word + b" " for word in words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    grams = np.zeros(len(joined), np.uint64)
    for back in range(order):
        grams[back:] |= joined[:len(joined) - back].astype(np.uint64) << np.uint64(8 * back)
    ends = np.cumsum(sizes + order - 1)
    inside = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
    return grams[inside], sizes


CHUNK = ("chunk long, ids array<{id}>, held_out array<boolean>, n_tokens long, lengths binary, sequence binary, "
         "spellings binary")


def _chunk_row(place: int, ids: list, held_out: list[bool], texts: list[str]) -> dict:
    """Consecutive documents as numbers of their distinct words, which count up by first use."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    found = [np.fromiter(map(number.__getitem__, words), np.uint32, len(words)) for words in map(tokens, texts)]
    sequence = np.concatenate(found)
    return {"chunk": place, "ids": ids, "held_out": held_out, "n_tokens": len(sequence),
            "lengths": pack_integers(np.fromiter(map(len, found), np.uint32, len(found))),
            "sequence": pack_integers(sequence), "spellings": pack_strings(list(number))}


def _read_chunks(schema: pa.Schema):
    """A function for mapInArrow that makes chunks of (id, text, held_out) rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        keyed = (pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([b.column(0), b.column(2)], ["id", "held_out"]),
                                             b.column(1)], ["key", "text"]) for b in batches)
        for n, (keys, texts) in enumerate(text_chunks(keyed, CHUNK_CHARS)):
            row = _chunk_row(first + n, [key["id"] for key in keys], [key["held_out"] for key in keys], texts)
            yield pa.RecordBatch.from_pylist([row], schema)

    return read


def _word_hashes(spellings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings))


def _learned(row: dict) -> np.ndarray:
    """Whether each token of a chunk is learned from."""
    return np.repeat(~np.array(row["held_out"]), unpack_integers(row["lengths"]))


def _by_range(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, list[slice]]:
    """The ranges that sorted hashes fall into, and where each one's hashes stand."""
    found, starts = np.unique((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
    return found.astype(np.int64), [slice(a, b) for a, b in zip(starts, [*starts[1:], len(hashes)])]


def _pair_hashes(sequence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Of each token with the one before it.  A chunk ends with a text's end, which so stands before its first token."""
    return words[np.roll(sequence, 1)] * np.uint64(0x9E3779B97F4A7C15) + words[sequence]


def _count_pairs(ranges: int):
    """A function for mapInArrow: a row per chunk and range of hashes with the chunk's distinct pairs and their counts.

    The pairs are given as steps from one hash to the next.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = _pair_hashes(unpack_integers(row["sequence"]), _word_hashes(unpack_strings(row["spellings"])))
                pairs, pair = np.unique(hashes, return_inverse=True)
                counts = np.bincount(pair[_learned(row)], minlength=len(pairs))
                found, parts = _by_range(pairs, ranges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array(found),
                     pa.array([pack_integers(np.diff(pairs[part], prepend=np.uint64(0)), 8) for part in parts], pa.binary()),
                     pa.array([pack_integers(counts[part]) for part in parts], pa.binary())],
                    ["chunk", "range", "pairs", "counts"])
    return count


def _total_pairs(rows: pa.Table) -> pa.Table:
    """The corpus's count of every pair that the chunks sent for one range of hashes.

    ``counts`` holds each twice, plus one in the row that stands for the pair: the first of the rows with
    it, if training saw it.  ``once`` and ``twice`` count the pairs seen so often, in the row that stands for them.
    """
    sent = [np.cumsum(unpack_integers(pairs, 8), dtype=np.uint64) for pairs in rows["pairs"].to_pylist()]
    counts = np.concatenate([unpack_integers(counts) for counts in rows["counts"].to_pylist()])
    _, first, pair = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    totals = np.bincount(pair, counts).astype(np.uint64)
    stands = np.zeros(len(pair), np.uint64)
    stands[first] = totals > 0
    ends = np.cumsum([len(pairs) for pairs in sent])[:-1]
    seen = np.split(totals[pair], ends)
    stands = np.split(stands, ends)
    return pa.table([rows["chunk"], rows["range"],
                     pa.array([pack_integers(2 * n + s, 8) for n, s in zip(seen, stands)]),
                     *(pa.array([int(s[n == k].sum()) for n, s in zip(seen, stands)], pa.int64()) for k in (1, 2))],
                    ["chunk", "range", "counts", "once", "twice"])


def _joined(rows: list[dict], column: str, width: int = 4) -> np.ndarray:
    """The packed integers of all rows that have some, by range."""
    rows = sorted((row for row in rows if row[column] is not None), key=lambda row: row["range"])
    return np.concatenate([unpack_integers(row[column], width) for row in rows])


def _tokens_and_pairs(own: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words and sequence; where each pair first ends, and each token's pair."""
    sequence = unpack_integers(own["sequence"])
    words = _word_hashes(unpack_strings(own["spellings"]))
    _, first, pair = np.unique(_pair_hashes(sequence, words), return_index=True, return_inverse=True)
    return words, sequence, first, pair


def _send_words(ranges: int):
    """A function for a chunk and its pairs' counts: a row per range of hashes with the chunk's distinct words.

    With each word go its count in training texts, and the tables after and for it in the pairs that the chunk stands for.
    """
    def send(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
        [own] = chunk.to_pylist()
        words, sequence, first, _ = _tokens_and_pairs(own)
        first = first[_joined(pairs.to_pylist(), "counts", 8) % 2 == 1]
        spellings = unpack_strings(own["spellings"])
        order = np.argsort(words)
        found, parts = _by_range(words[order], ranges)
        counts = (np.bincount(tokens, minlength=len(words))[order] for tokens in (
            sequence[_learned(own)], sequence[first - 1], sequence[first]))
        return pa.table([pa.array([own["chunk"]] * len(parts), pa.int64()), pa.array(found),
                         pa.array([pack_strings([spellings[i] for i in order[part]]) for part in parts], pa.binary()),
                         *(pa.array([pack_integers(n[part]) for part in parts], pa.binary()) for n in counts)],
                        ["chunk", "range", "spellings", "n", "after", "tables"])
    return send


# The words of a range of hashes: their counts, the tables after each, its customers in the restaurant of words and
# their tables.  The last three are sums over the samples.
WORDS = pa.schema([("range", pa.int64()), *((name, pa.binary()) for name in ("spellings", "n", "after", "customers", "tables")),
                   *((name, pa.int64()) for name in ("all_customers", "all_tables"))])

FIRST_WORDS = pa.schema([*WORDS, ("chunk", pa.int64()), ("places", pa.binary()),
                         *((name, pa.int64()) for name in ("total", "known", "once", "twice"))])


def _words_row(at: int, spellings: bytes, n: np.ndarray, after: np.ndarray, customers: np.ndarray, tables: np.ndarray) -> dict:
    return {"range": at, "spellings": spellings, "n": pack_integers(n, 8), "after": pack_integers(after, 8),
            "customers": pack_integers(customers, 8), "tables": pack_integers(tables, 8),
            "all_customers": int(customers.sum()), "all_tables": int(tables.sum())}


def _total_words(rows: pa.Table) -> pa.Table:
    """The distinct words of a range of hashes in one row without a chunk, and a row per chunk with its words' places there."""
    sent = [unpack_strings(packed) for packed in rows["spellings"].to_pylist()]
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    place = np.fromiter(map(number.__getitem__, chain.from_iterable(sent)), np.uint32)
    n, after, customers = (np.bincount(place, np.concatenate([unpack_integers(packed) for packed in rows[c].to_pylist()]))
                           .astype(np.int64) for c in ("n", "after", "tables"))
    at = rows["range"][0].as_py()
    whole = {**_words_row(at, pack_strings(list(number)), n, SAMPLES * after, SAMPLES * customers, SAMPLES * (n > 0)),
             "total": n.sum(), "known": (n > 0).sum(), "once": (customers == 1).sum(), "twice": (customers == 2).sum()}
    parts = np.split(place, np.cumsum([len(words) for words in sent])[:-1])
    return pa.Table.from_pylist([whole, *({"range": at, "chunk": chunk, "places": pack_integers(part)}
                                          for chunk, part in zip(rows["chunk"].to_pylist(), parts))], FIRST_WORDS)


def fit_spelling(grams: DataFrame, root: np.ndarray, order: int = ORDER) -> DataFrame:
    """The spelling model's log10 probability of every n-gram: columns gram and log_p.

    ``grams`` has a row per n-gram with ``n``, its count in the words that tables of the restaurant of words serve.
    It may be 0.  Restaurants whose context ends in the same byte are seated together, in at most 256 groups of
    distinct n-grams.  They share only the root, whose probabilities are given.  Rows without an n-gram have
    the ``tables`` that send customers to the root, by ``byte``.
    """
    def fit_group(group: pa.Table) -> pa.Table:
        keys = group["gram"].to_numpy().view(np.uint64)
        ordered = np.argsort(keys)
        keys, counts = keys[ordered], group["n"].to_numpy()[ordered]
        found, tables = Hierarchy(keys, counts, order, root, int(keys[0] >> np.uint64(8)) & 255).sample()
        return pa.concat_tables([pa.table({"gram": keys.view(np.int64), "log_p": np.log10(found)}),
                                 pa.table({"byte": np.arange(256), "tables": tables})], promote_options="default")

    return grams.groupBy(F.shiftright("gram", 8).bitwiseAND(F.lit(255))).applyInArrow(
        fit_group, "gram long, log_p double, byte long, tables double")


def _grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each range's words, with their counts in the words, each taken once per table that serves it."""
    for batch in batches:
        for row in batch.to_pylist():
            grams, sizes = spelling_grams(unpack_strings(row["spellings"]))
            found, gram = np.unique(grams, return_inverse=True)
            served = np.repeat(np.rint(unpack_integers(row["tables"], 8) / SAMPLES), sizes)
            yield pa.RecordBatch.from_arrays([pa.array([row["range"]] * len(found), pa.int64()), pa.array(found.view(np.int64)),
                                              pa.array(np.bincount(gram, served).astype(np.int64))], ["range", "gram", "n"])


def _spell(words: pa.Table, grams: pa.Table) -> pa.Table:
    """The spelling model's probability of each word of a range, and their sum over the words seen in training."""
    [row] = words.to_pylist()
    asked, sizes = spelling_grams(unpack_strings(row["spellings"]))
    keys = grams["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    found = grams["log_p"].to_numpy()[order][np.searchsorted(keys[order], asked)]
    p = 10 ** np.add.reduceat(found, np.cumsum(sizes) - sizes)
    return pa.table({"range": [row["range"]], "p": pa.array([p.astype("<f8").tobytes()], pa.binary()),
                     "known_p": [float(p[unpack_integers(row["n"], 8) > 0].sum())]})


def _spelled(words: DataFrame, root: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """The spelling model's probabilities of the words of each range, given the tables that serve them; and its new root."""
    words = words.select("range", "spellings", "n", "tables")
    grams = words.mapInArrow(_grams_of, "range long, gram long, n long")
    spelling = stored(fit_spelling(stored(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams"), root), "spelling")
    customers = np.zeros(256)
    for row in spelling.where("gram IS NULL").groupBy("byte").agg(F.sum("tables").alias("n")).collect():  # one for each byte
        customers[row["byte"]] = row["n"]
    return stored(words.groupBy("range").cogroup(
        grams.select("range", "gram").join(spelling.select("gram", "log_p"), "gram").groupBy("range")).applyInArrow(
            _spell, "range long, p binary, known_p double"), "spelled"), root_probabilities(customers)


def _seat_pairs(discount: float, ranges: int):
    """A function for a chunk and the answers to it that seats the customers of the chunk's pairs.

    One row without a range has the tables of every pair, summed over the samples.  A row per range of
    words has the tables after and for each word, in the pairs that the chunk stands for.
    """
    def seat(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        [own] = chunk.to_pylist()
        answers = answers.to_pylist()
        words, sequence, first, _ = _tokens_and_pairs(own)
        order = np.argsort(words)
        place = np.argsort(order)
        before, word = sequence[first - 1], sequence[first]
        counts = _joined(answers, "counts", 8).astype(np.int64)
        after = _joined(answers, "after", 8)[place] / SAMPLES
        opening = (STRENGTH + discount * after)[before] * _joined(answers, "p").view("<f4")[place].astype(np.float64)[word]
        pairs = words[before] * np.uint64(0x9E3779B97F4A7C15) + words[word]
        tables = draw_tables(counts // 2, opening, discount, np.stack([_uniform(pairs, n) for n in range(SAMPLES)]))
        mine = np.flatnonzero(counts % 2)
        found, parts = _by_range(words[order], ranges)
        sums = [np.bincount(side[mine], tables[mine], len(words)).astype(np.int64)[order] for side in (before, word)]
        return pa.table([pa.array([own["chunk"]] * (len(parts) + 1), pa.int64()), pa.array([None, *found.tolist()], pa.int64()),
                         pa.array([pack_integers(tables), *[None] * len(parts)], pa.binary()),
                         *(pa.array([None, *(pack_integers(n[part], 8) for part in parts)], pa.binary()) for n in sums)],
                        ["chunk", "range", "seats", "sent_after", "sent_customers"])
    return seat


def _uniform(hashes: np.ndarray, sample: int) -> np.ndarray:
    """A random number from 0 to 1 for each hash and sample, always the same."""
    mixed = hashes + np.uint64((sample + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)) / 2.0 ** 53


def _seat_words(discount: float, all_tables: float):
    """A function for a range's words and the new tables of pairs that seats the customers in the restaurant of words."""

    def seat(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        [whole] = [row for row in rows if row["n"] is not None]
        [spelled] = [row for row in rows if row["p"] is not None]
        places = {row["chunk"]: unpack_integers(row["places"]) for row in rows if row["places"] is not None}
        n = unpack_integers(whole["n"], 8)
        after, customers = np.zeros((2, len(n)), np.int64)
        for row in rows:
            if row["sent_after"] is not None:
                after[places[row["chunk"]]] += unpack_integers(row["sent_after"], 8).astype(np.int64)
                customers[places[row["chunk"]]] += unpack_integers(row["sent_customers"], 8).astype(np.int64)
        rng = np.random.default_rng(whole["range"])
        opening = (STRENGTH + discount * all_tables) * np.frombuffer(spelled["p"], "<f8")
        tables = draw_tables(np.rint(customers / SAMPLES).astype(np.int64), opening, discount, rng.random((SAMPLES, len(n))))
        return pa.Table.from_pylist([_words_row(whole["range"], whole["spellings"], n, after, customers, tables)], WORDS)
    return seat


def _answer(discount: float, all_customers: float, all_tables: float, known_p: float):
    """A function for a range's words that gives each chunk its own words' counts, tables after them and probabilities."""
    new = STRENGTH + discount * all_tables

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        [whole] = [row for row in rows if row["n"] is not None]
        [spelled] = [row for row in rows if row["p"] is not None]
        n, after, customers, tables = (unpack_integers(whole[c], 8) for c in ("n", "after", "customers", "tables"))
        weight = np.where(n > 0, (customers - discount * tables) / SAMPLES + new * np.frombuffer(spelled["p"], "<f8"),
                          new * max(1 - known_p, 1 / (all_tables + 1)))
        p = (weight / (STRENGTH + all_customers)).astype("<f4").view(np.uint32)
        asked = [(row["chunk"], unpack_integers(row["places"])) for row in rows if row["places"] is not None]
        return pa.table([pa.array([chunk for chunk, _ in asked], pa.int64()), pa.array([whole["range"]] * len(asked), pa.int64()),
                         *(pa.array([pack_integers(values[places], width) for _, places in asked], pa.binary())
                           for values, width in ((n, 8), (after, 8), (p, 4)))],
                        ["chunk", "range", "n", "after", "p"])
    return answer


def _answers(words: DataFrame, asked: DataFrame, spelled: DataFrame, discount: float) -> DataFrame:
    """What each chunk needs to know of its words, given the tables so far."""
    customers, tables = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) / SAMPLES for c in ("all_customers", "all_tables"))).head()
    known_p = spelled.agg(F.coalesce(F.sum("known_p"), F.lit(0.0))).head()[0]
    return (asked.unionByName(words.select("range", "n", "after", "customers", "tables"), allowMissingColumns=True)
            .unionByName(spelled.select("range", "p"), allowMissingColumns=True).groupBy("range")
            .applyInArrow(_answer(discount, customers, tables, known_p),
                          "chunk long, range long, n binary, after binary, p binary"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with log10 probabilities of its text.

    Columns: doc_id, n_tokens and n_known (of them, seen in training), train_tokens (of the
    corpus), base_score (words by frequency, with 0.1 added to each count) and score (the model's).
    The rows where ``held_out`` is true are scored but not learned from; a null counts as false.  A null or
    empty text is its end alone.  Repeated rows are learned from each time.  With no row to
    learn from, every word is new and certain, so both scores are 0.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))

    schema = CHUNK.format(id=id_type.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    chunks = stored_in_buckets(texts.mapInArrow(_read_chunks(arrow), schema), "chunk", "chunks")
    n_tokens = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).head()[0]
    learned = chunks.select("chunk", "held_out", "lengths", "sequence", "spellings")

    pairs = stored(learned.mapInArrow(_count_pairs(PAIR_RANGES + n_tokens // PAIR_RANGE_TOKENS),
                                      "chunk long, range long, pairs binary, counts binary")
                   .groupBy("range").applyInArrow(
                       _total_pairs, "chunk long, range long, counts binary, once long, twice long"), "pairs")
    pair_discount = discount_of(*pairs.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice"))).head())
    pairs = pairs.select("chunk", "range", "counts")

    word_ranges = WORD_RANGES + n_tokens // WORD_RANGE_TOKENS
    found = stored(learned.groupBy("chunk").cogroup(pairs.groupBy("chunk")).applyInArrow(
        _send_words(word_ranges), "chunk long, range long, spellings binary, n binary, after binary, tables binary")
        .groupBy("range").applyInArrow(_total_words, from_arrow_schema(FIRST_WORDS)), "words")
    total, distinct, once, twice = found.agg(*(
        F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "known", "once", "twice"))).head()
    word_discount = discount_of(once, twice)
    words = found.where("chunk IS NULL").select(*WORDS.names)
    asked = found.where("chunk IS NOT NULL").select("range", "chunk", "places")

    spelled, root = _spelled(words, np.full(256, 1 / 256))
    answers = _answers(words, asked, spelled, word_discount)
    seats = stored(learned.groupBy("chunk").cogroup(
        answers.unionByName(pairs, allowMissingColumns=True).groupBy("chunk")).applyInArrow(
        _seat_pairs(pair_discount, word_ranges),
        "chunk long, range long, seats binary, sent_after binary, sent_customers binary"), "seats")
    words = stored(words.select("range", "spellings", "n").unionByName(asked, allowMissingColumns=True)
                   .unionByName(spelled.select("range", "p"), allowMissingColumns=True)
                   .unionByName(seats.where("range IS NOT NULL").drop("seats"), allowMissingColumns=True)
                   .groupBy("range").applyInArrow(_seat_words(word_discount, distinct), from_arrow_schema(WORDS)), "seated-words")

    spelled, _ = _spelled(words, root)
    answers = (_answers(words, asked, spelled, word_discount).unionByName(pairs, allowMissingColumns=True)
               .unionByName(seats.where("range IS NULL").select("chunk", "seats"), allowMissingColumns=True))
    sums = chunks.select("chunk", "ids", "lengths", "sequence", "spellings").groupBy("chunk").cogroup(
        answers.groupBy("chunk")).applyInArrow(
        _adder(pair_discount, total, distinct),
        f"doc_id {id_type.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return sums.withColumn("train_tokens", F.lit(total).cast("long"))


def _adder(discount: float, total: int, distinct: int):
    """A function for a chunk and the answers to it that gives the sums over each document."""

    def add_up(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        [own] = chunk.select(["lengths", "sequence", "spellings"]).to_pylist()
        answers = answers.to_pylist()
        words, sequence, _, pair = _tokens_and_pairs(own)
        lengths = unpack_integers(own["lengths"])
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        place = np.argsort(np.argsort(words))
        n, after = (_joined(answers, c, 8)[place].astype(np.int64) for c in ("n", "after"))
        p = _joined(answers, "p").view("<f4")[place].astype(np.float64)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        before = np.roll(sequence, 1)
        [tables] = [unpack_integers(row["seats"]) for row in answers if row["seats"] is not None]
        seated = ((_joined(answers, "counts", 8) // 2).astype(np.int64) - discount * tables / SAMPLES)[pair]
        # Every training token is followed by one, so a word's count is also its restaurant's.
        score = np.log10((seated + (STRENGTH + discount * after / SAMPLES)[before] * p[sequence]) / (STRENGTH + n[before]))
        known, base, score = (np.add.reduceat(values, starts) for values in (
            (n > 0).astype(np.int64)[sequence], base[sequence], score))
        return pa.table([chunk["ids"].combine_chunks().flatten(), pa.array(lengths, pa.int64()), known, base, score],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return add_up
