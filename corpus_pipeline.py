"""From raw documents to token ids, in five stages that each read what the one before has written.

Run the whole of it with ``run(spark, folder)``, or a stage by itself with its function.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import byte_bpe, contamination, near_dedup, quality_rules, secret_scan
from tagpulse.llm.stored import stored


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that a verdict on the text meets the row without a join."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.col("text"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.judge(_whole_rows(docs), id_col="row").where("kept").select("doc_id.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the least id."""
    copies = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = contamination.find_benchmark_text(_whole_rows(docs), benchmark, id_col="row")
    return found.where(~contamination.is_contaminated(F.col("n_words"), F.size("hit"))).select("doc_id.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a marker in place of each secret; n_chars follows the text."""
    found = secret_scan.scan_secrets(_whole_rows(docs), id_col="row").select("doc_id.*", "spans")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids (little-endian, 32 bits each), their number, and the text they decode to."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    decoded = byte_bpe.encode_documents(docs, ranks, decode=True)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_copy),
    ("benchmark text", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages applied to the folder's documents, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
