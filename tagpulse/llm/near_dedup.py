"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Each text becomes its set of word shingles, and the set a signature: the minima of
   128 universal hash functions.  Texts with equal sets are one node from here on.
2. Signatures are cut into bands.  Nodes that agree on a whole band share a bucket, and each is
   compared with the bucket's least node only.
3. Pairs whose signatures agree enough are confirmed on the full sets, and the
   confirmed links give components.
4. A bucket may still hold several components: a node may resemble another member and
   not the least.  There, nodes outside the largest component are compared with members
   of other components, but only nodes that share enough shingles with other components to
   be similar to anything in them, and by finer signatures.  What a group of copies has already joined is never
   paired again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagpulse.llm.components import connected_components
from tagpulse.llm.stored import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# 32 bands of 4 minima: a pair of similarity 0.75 shares no band once in 190,000 times.
BANDS, BAND_ROWS = 32, 4

# Signatures are compared by the lowest bits of their minima.  A pair of similarity s has (1 + s) / 2 of them
# equal on average; one of 0.75 falls this many standard deviations short once in 100,000 times.
DEVIATIONS = 4.3

# Hash functions of the finer signatures, for groups in which very many pairs are almost similar.
FINE_ROWS = 2048

# Hash values computed at a time, which bounds the memory of very long texts.
BLOCK_VALUES = 2_500_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**63, FINE_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, FINE_ROWS, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _fold(values: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of a matrix, from its columns in order."""
    out = np.full(len(values), values.shape[1], np.uint64)
    for column in values.T:
        out = (out ^ column) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, an empty one none."""
    found = (text or "").encode().translate(LOWER).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    return np.unique(_fold(np.lib.stride_tricks.sliding_window_view(hashes, min(words, len(hashes)))))


def signature(shingles: np.ndarray, rows: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The least value of each of ``rows`` hash functions (factor * x + shift, upper half) over the set."""
    least = np.full(rows, np.iinfo(np.uint64).max, np.uint64)
    block = max(1, BLOCK_VALUES // rows)
    for start in range(0, len(shingles), block):
        values = np.multiply.outer(FACTORS[:rows], shingles[start:start + block]) + SHIFTS[:rows, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least >> np.uint64(32)


def lowest_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bit of every minimum, 64 to a number."""
    return np.packbits((least & np.uint64(1)).astype(bool)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)[:, None]
    for batch in batches:
        out: dict[str, list] = {"n_shingles": [], "content": [], "bands": [], "bits": []}
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            out["n_shingles"].append(len(shingles))
            if len(shingles):
                least = signature(shingles)
                keys = _fold(np.hstack([band, least.reshape(BANDS, BAND_ROWS)]))
                out["content"].append(blake2b(shingles.tobytes(), digest_size=16).digest())
                out["bands"].append(keys.view(np.int64))
                out["bits"].append(lowest_bits(least))
            else:
                for column in ("content", "bands", "bits"):
                    out[column].append(None)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(out["n_shingles"], pa.int64()), pa.array(out["content"], pa.binary()),
             pa.array(out["bands"], longs), pa.array(out["bits"], longs)], ["doc_id", *out])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _fine_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [lowest_bits(signature(np.array(x, np.int64).view(np.uint64), FINE_ROWS))
                for x in batch["shingles"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["node"], batch["common"], batch["size"],
                                          pa.array(bits, pa.list_(pa.int64()))], ["node", "common", "size", "fine"])


def _alike(a: str, b: str, percent: int, rows: int = BANDS * BAND_ROWS) -> Column:
    """Whether enough lowest bits of two signatures of ``rows`` minima are equal."""
    equal = (100 + percent) / 200
    most = rows * (1 - equal) + DEVIATIONS * math.sqrt(rows * equal * (1 - equal))
    words = (F.bit_count(F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i)))) for i in range(rows // 64))
    return reduce(Column.__add__, words) <= int(most)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))

    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    sized = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("union"))
    return sized.where(100 * F.col("shared") >= percent * F.col("union")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the least id it is linked with) and kept.

    ``kept`` marks the row whose id is its component's.  Ids are whole numbers.  A null, empty or blank
    text has no shingles, is linked with nothing and is kept.  Rows that repeat an id count as one document:
    they share a component, whatever their texts.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, content binary, "
                                                  "bands array<long>, bits array<long>"), "sketches")
    nodes = stored(sketches.where("content is not null").groupBy("content").agg(
        F.min(F.struct("doc_id", "bands", "bits")).alias("node")).select("content", "node.*"), "nodes")

    members = nodes.select(F.col("doc_id").alias("node"), "bits", F.explode("bands").alias("bucket"))
    shared = stored(members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("node", "bits")).alias("hub"))
                    .where("n > 1").select("bucket", "hub"), "buckets")
    members = stored(members.join(shared, "bucket"), "members")
    first = members.where("node <> hub.node").where(_alike("bits", "hub.bits", percent)).select(
        F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()

    involved = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles array<long>"),
                  "sets")
    links = stored(_confirmed(first, sets, percent), "links")
    rest = stored(_confirmed(_unsettled(members, connected_components(links), sets, percent), sets, percent), "links")
    joined = connected_components(links.union(rest))

    component = stored(nodes.join(joined, nodes["doc_id"] == joined["node"], "left").select(
        "content", F.coalesce("component", "doc_id").alias("component_id")), "components")
    found = sketches.select("doc_id", "n_shingles", "content").join(component, "content", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        (F.col("doc_id") == component_id).alias("kept"))


def _unsettled(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that share a bucket and may still be similar."""
    labelled = members.join(components, "node", "left").select(
        "bucket", "node", "bits", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("largest"))
    mixed = mixed.where("parts > 1").select("bucket", F.col("largest.component").alias("largest"))
    inside = stored(labelled.join(mixed, "bucket"), "mixed")
    able = _able_to_link(inside.select("node", "component").distinct(), sets, percent)
    able = able.join(sets, "node").mapInArrow(_fine_bits, "node long, common long, size int, fine array<long>")
    buckets = inside.groupBy("node").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))  # one a band at most
    able = stored(able.join(buckets, "node"), "able")
    inside = inside.join(able, "node")
    outside = inside.where("component <> largest").select(
        "bucket", *(F.col(c).alias(f"a_{c}") for c in ("node", "bits", "component", "size", "common", "fine", "buckets")))
    enough = (100 + percent) * F.least("common", "a_common") >= percent * (F.col("size") + F.col("a_size"))
    # A pair that shares several buckets comes from the first, and one outside the largest component comes once.
    once = ((F.col("component") == F.col("largest")) | (F.col("node") < F.col("a_node")))
    first = F.get(F.array_intersect("buckets", "a_buckets"), F.lit(0)) == F.col("bucket")
    return (inside.join(outside, "bucket").where("component <> a_component").where(once & enough)
            .where(_alike("bits", "a_bits", percent) & _alike("fine", "a_fine", percent, FINE_ROWS) & first)
            .select(F.greatest("a_node", "node").alias("a"), F.least("a_node", "node").alias("b")).distinct())


def _able_to_link(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Nodes that can be similar to one of another component: node, size, and common.

    ``common`` counts the node's shingles that occur in other components too.  It bounds
    what the node shares with any of their nodes.  In a large group of loose copies, most
    have too many shingles of their own, and need no partner tried.
    """
    shingles = nodes.join(sets, "node").select("node", "component", F.size("shingles").alias("size"),
                                               F.explode("shingles").alias("shingle"))
    spread = stored(shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("shingle"), "spread")
    common = shingles.join(spread, "shingle").groupBy("node").agg(F.first("size").alias("size"),
                                                                  F.count("*").alias("common"))
    return common.where(100 * F.col("common") >= percent * F.col("size"))
