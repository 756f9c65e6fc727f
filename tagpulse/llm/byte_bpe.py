"""Byte-level BPE: every distinct word is encoded once, however often the corpus repeats it.

Texts are cut into chunks of documents, and a chunk's distinct words are numbered
as they first occur.  Then:

1. The words of all chunks are dealt out by hash.  A task encodes each distinct
   word it gets once, and answers every chunk with its words' ids.
2. A chunk's sequence (which word stands at each position) meets those ids, and
   they are put in place.

A word repeated through a third of the corpus travels once per chunk, so no task
gathers it, and texts are never shuffled.  The table is read twice, once for the
words and once for the sequences.  Both readings must cut the same chunks, so it
must come out in the same order each time, as tables read from storage do.  A chunk
is named by a checksum of its words; if the readings differ, the job fails
rather than mixing them up.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tagpulse.llm.packing import pack_integers, pack_strings, text_chunks, unpack_integers, unpack_strings

# The split pattern that belongs to the published rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters of text that one chunk holds; a longer text is a chunk of its own.
CHUNK_CHARS = 2_000_000

# Bucket number of the row that holds a chunk's sequence; the words' buckets start at 0.
SEQUENCE = -1


@lru_cache(maxsize=4)
def token_bytes(rank_file: bytes) -> list[bytes]:
    """The bytes of each token id, from a file of base64 tokens with their ranks."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@lru_cache(maxsize=4)
def encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {token: i for i, token in enumerate(token_bytes(rank_file)) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class _Chunk:
    """A chunk's distinct words in the order of their first use, and where each stands."""

    def __init__(self, texts: list[str], place: int, find_words, buckets: int):
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        found = [np.fromiter(map(number.__getitem__, words), np.uint32, len(words))
                 for words in map(find_words, texts)]
        self.lengths = np.fromiter(map(len, found), np.uint32, len(found))
        self.sequence = np.concatenate(found)
        self.words = [word.encode() for word in number]
        self.name = f"{place}-{crc32(b' '.join(self.words))}"
        self.bucket = np.fromiter(map(crc32, self.words), np.int64, len(self.words)) % buckets

    def word_rows(self) -> dict[str, list]:
        """The words by bucket, within a bucket in the order of their numbers."""
        order = np.argsort(self.bucket, kind="stable")
        found, starts = np.unique(self.bucket[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(found) else []
        return {"chunk": [self.name] * len(parts), "bucket": found.tolist(),
                "words": [pack_strings([self.words[i] for i in part]) for part in parts]}


def _encode_rows(batches: Iterator[pa.RecordBatch], rank_file: bytes, pattern: str) -> Iterator[pa.RecordBatch]:
    """Words become ids, each distinct word once per task."""
    encode, known = encoding(rank_file, pattern).encode_ordinary, {}
    for batch in batches:
        lengths, tokens = [], []
        for packed in batch["words"].to_pylist():
            encoded = []
            for word in unpack_strings(packed):
                if (ids := known.get(word)) is None:
                    ids = known[word] = np.array(encode(word.decode()), "<u4").tobytes()
                encoded.append(ids)
            lengths.append(pack_integers(np.fromiter(map(len, encoded), np.uint32, len(encoded)) // 4))
            tokens.append(pack_integers(np.frombuffer(b"".join(encoded), "<u4")))
        yield pa.RecordBatch.from_arrays([batch["chunk"], batch["bucket"], pa.array(lengths, pa.binary()),
                                          pa.array(tokens, pa.binary())], ["chunk", "bucket", "lengths", "data"])


def decoded_bytes(ids: Iterable[bytes | None], rank_file: bytes) -> pa.Array:
    """The bytes that each value's token ids stand for; null for null."""
    look_up = token_bytes(rank_file).__getitem__
    return pa.array((None if value is None else b"".join(map(look_up, np.frombuffer(value, "<u4").tolist()))
                     for value in ids), pa.binary())


def _put_in_place(group: pa.Table) -> pa.Table:
    """A chunk's token ids, word by word in the order of its sequence."""
    group = group.sort_by("bucket")
    if group["bucket"][0].as_py() != SEQUENCE or group["n_words"][0].as_py() and len(group) == 1:
        raise ValueError("the documents came out in another order when read again; write them to storage first")
    lengths, data = ([unpack_integers(x) for x in group[c].to_pylist()] for c in ("lengths", "data"))
    flat = np.concatenate([np.empty(0, np.uint32), *data[1:]])
    sizes = np.concatenate([np.empty(0, np.int64), *lengths[1:]]).astype(np.int64)
    order = np.argsort(unpack_integers(group["buckets"][0].as_py()), kind="stable")
    starts = np.empty(len(order), np.int64)
    starts[order] = np.cumsum(sizes) - sizes
    size_of = np.empty(len(order), np.int64)
    size_of[order] = sizes
    out = []
    for words in np.split(data[0], np.cumsum(lengths[0])[:-1]):
        size = size_of[words]
        shift = starts[words] - (np.cumsum(size) - size)
        out.append(flat[np.repeat(shift, size) + np.arange(size.sum())].astype("<u4").tobytes())
    return pa.table([group["ids"][0].values, pa.array(out, pa.binary())], ["doc_id", "ids"])


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Columns doc_id and ids: each row's token ids as little-endian unsigned 32-bit integers.

    With ``decode``, a third column holds what ``decode_ids`` makes of them, by the same workers.

    Special tokens are not recognised: their strings are ordinary text.  A null
    or empty text has no ids (an empty value, not null).  Repeated rows give
    repeated results, and an empty table an empty one.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType.simpleString()
    arrow_id = to_arrow_type(docs.schema[id_col].dataType)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, _Chunk]]:
        find_words = regex.compile(pattern).findall
        first = TaskContext.get().partitionId() << 32
        for n, (ids, texts) in enumerate(text_chunks(batches, CHUNK_CHARS)):
            yield ids, _Chunk(texts, first + n, find_words, buckets)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunks(batches):
            yield pa.RecordBatch.from_pydict(chunk.word_rows(), pa.schema(
                [("chunk", pa.string()), ("bucket", pa.int32()), ("words", pa.binary())]))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.name]), pa.array([SEQUENCE], pa.int32()), pa.array([pack_integers(chunk.lengths)]),
                 pa.array([pack_integers(chunk.sequence)]), pa.array([ids], pa.list_(arrow_id)),
                 pa.array([pack_integers(chunk.bucket)]), pa.array([len(chunk.words)], pa.int64())],
                ["chunk", "bucket", "lengths", "data", "ids", "buckets", "n_words"])

    texts = docs.select(id_col, text_col)
    encoded = (texts.mapInArrow(words, "chunk string, bucket int, words binary").repartition("bucket")
               .mapInArrow(lambda batches: _encode_rows(batches, rank_file, pattern),
                           "chunk string, bucket int, lengths binary, data binary"))
    placed = texts.mapInArrow(sequences, "chunk string, bucket int, lengths binary, data binary, "
                                         f"ids array<{id_type}>, buckets binary, n_words long")

    def put_in_place(group: pa.Table) -> pa.Table:
        done = _put_in_place(group)
        return done.append_column("decoded", decoded_bytes(done["ids"].to_pylist(), rank_file)) if decode else done

    return placed.unionByName(encoded, allowMissingColumns=True).groupBy("chunk").applyInArrow(
        put_in_place, f"doc_id {id_type}, ids binary" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids") -> DataFrame:
    """The rows with one more column, ``decoded``: the bytes that their ids stand for.

    The lookup is a join with the token-byte table, whose size the vocabulary
    fixes; every task holds it whole.  Null ids decode to null.
    """
    columns = [c for c in encoded.columns if c != "decoded"]

    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), decoded_bytes(batch[ids_col].to_pylist(), rank_file)], [*columns, "decoded"])

    kept = encoded.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", decoded binary"
    return kept.mapInArrow(decode, schema)
