"""The corpus operators applied to whole landed tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    byte_bpe, chat_format, contamination, language_model, main_text, merkle, near_dedup, quality_rules,
    sharding, token_counts, warc, whitening,
)
from tagpulse.llm.stored import new_folder, stored

SHARDS = 8

# Tokens that fit a training context; longer documents are flagged.
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A public tokenizer's file from the driver's folder TOKENIZER_DIR; tasks get its bytes."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 8, its slot there, and its shard once a ninth is added."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(table(spark, folder, "documents"), tree, sharding.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as counts and digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in a benchmark window, and the items they come from."""
    found = contamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.size("hit").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"), "spans")


def token_counts_cached(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, counted through a cache that this run starts empty."""
    cache = new_folder(spark, "token-counts")
    counts = token_counts.cached_token_counts(table(spark, folder, "documents"),
                                              tokenizer_file("word_bpe_49k.json"), cache)
    return counts.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's size and digest."""
    path = new_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("id").try_cast("long").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").try_cast("long").alias("refers_to"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return main_text.extract_main_text(table(spark, folder, "pages")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def pitman_yor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model fitted on nine tenths of them."""
    def held_out(doc_id) -> Column:
        return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0

    scores = language_model.score_texts(table(spark, folder, "documents"), held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def manifest_audit(docs: DataFrame, text_now: str) -> DataFrame:
    """Every document's proof in a manifest of all documents, and whether its text is still the one proved.

    ``text_now`` names the column with the text as found now.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    proved = merkle.prove_rows(docs, fields, seen={"text": text_now})
    others = F.array_join(F.transform("steps", lambda step: merkle.hex_text(step["others"])), "")
    digests = {name: merkle.hex_text(F.col(name)) for name in ("leaf", "subroot", "root", "folded_root")}
    return proved.select("doc_id", digests["leaf"].alias("leaf"), digests["subroot"].alias("subroot"),
                         digests["root"].alias("root"), F.sha2(others, 256).alias("proof_sha256"),
                         digests["folded_root"].alias("folded_root"),
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding on the eight strongest components of all of them, each of variance one."""
    return whitening.fit_and_whiten(table(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("long"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Every conversation as training text, described by what can be read back from that text.

    The turns' digest runs over a conversation in order, so the parts of a very long one are read
    by one task, but never held together.
    """
    formatted = stored(chat_format.format_conversations(turns), "chats")
    parts = (formatted.where(~F.col("whole")).repartition("conversation")
             .sortWithinPartitions("conversation", "part"))
    return chat_format.describe_conversations(formatted.where("whole").unionByName(parts)).withColumnRenamed(
        "conversation", "conv_id")
