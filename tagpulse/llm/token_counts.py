"""Token counts of documents, kept in a cache table so that no content is encoded twice.

A count is stored under two digests: one of the normalised content, one of the
tokenizer's file.  A job joins its documents with the cache, encodes each
distinct content that is missing once, appends those counts, and reads every
document's count from the cache.  A changed tokenizer file has another digest, so
its counts never mix with older ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"

# Characters handed to the tokenizer at a time; its results take about 40 times that in bytes.
BATCH_CHARS = 1_000_000

# Words whose counts a task remembers.
KNOWN_WORDS = 200_000


def one_space(text: Column) -> Column:
    """Runs of ASCII white space as one space, none at the ends.

    Texts alike in this form have equal counts under a tokenizer that drops white space.
    """
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


@lru_cache(maxsize=2)
def load_tokenizer(definition: bytes) -> Tokenizer:
    """The tokenizer without truncation or padding; one thread, as Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: list[str], tokenizer: Tokenizer) -> list[int]:
    """Each text's number of tokens, without any that frame a text; special strings inside it count as one."""
    counts: list[int] = []
    batch: list[str] = []
    size = 0
    for n, text in enumerate(texts, 1):
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS or n == len(texts):
            counts += map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
            batch, size = [], 0
    return counts


def count_by_word(texts: list[str], tokenizer: Tokenizer, known: dict[str, int]) -> list[int]:
    """As ``count_tokens``, for texts with single spaces and a tokenizer that drops white space.

    No token then reaches from one word into the next, so a text has as many as its words
    have.  ``known`` keeps the words' counts from call to call, and starts anew at KNOWN_WORDS.
    """
    counts = []
    for text in texts:
        words = text.split(" ")
        new = [word for word in set(words) if word not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = list(set(words))
        known.update(zip(new, count_tokens(new, tokenizer)))
        counts.append(sum(map(known.__getitem__, words)))
    return counts


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if the cache does not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    return spark.createDataFrame([], CACHE_SCHEMA)


def cached_token_counts(docs: DataFrame, definition: bytes, cache: str, drops_space: bool = True,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, n_bytes and n_tokens for every row, encoding only content that ``cache`` lacks.

    ``definition`` is the tokenizer's JSON file; ``drops_space`` tells whether that
    tokenizer drops white space.  If so, texts that differ in white space only share a
    count, and a task encodes each word once, however many texts hold it.  A null text counts as empty: no bytes, no tokens.  Repeated rows give
    repeated results.  An empty table gives no rows and adds nothing to the cache.

    Texts are shuffled once, after each task has dropped its own copies.  The
    last join moves digests only.  One job at a time may append to a cache.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    normalised = one_space(text) if drops_space else text
    content = F.unhex(F.sha2(normalised, 256))

    def stored() -> DataFrame:
        return read_cache(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(definition), {}
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts = count_by_word(texts, tokenizer, known) if drops_space else count_tokens(texts, tokenizer)
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array([version] * len(batch), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    distinct = docs.select(content.alias("content"), normalised.alias("text")).dropDuplicates(["content"])
    misses = distinct.join(stored(), "content", "left_anti").select("content", "text")
    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        content.alias("content"))
    return keyed.join(stored(), "content").select("doc_id", "n_bytes", "n_tokens")
