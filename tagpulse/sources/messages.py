"""Broker records, in the layout a Kafka reader returns them.

The same functions serve records read live from a broker (see
``tagpulse.sources.kafka``) and records landed as Parquet.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import utf8_text

POSITION = ["topic", "partition", "offset"]


def message_text(messages: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 with replacement; keep position and time."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("text"),
    )


def subscribe(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the subscribed topics only; pushed down to the scan as an IN filter."""
    topics = list(topics)
    if not topics:
        raise ValueError("subscribe to at least one topic")
    return messages.where(F.col("topic").isin(topics))


def once_per_position(messages: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); redeliveries are identical copies."""
    return messages.dropDuplicates(POSITION)


def midpoint_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition), (smallest + largest offset) // 2: a position taken as consumed."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
            .select("topic", "partition",
                    F.floor((F.col("lo") + F.col("hi")) / F.lit(2)).cast("long").alias("start_offset")))


def from_offsets(messages: DataFrame, topics: Iterable[str], starts: DataFrame) -> DataFrame:
    """Records of ``topics`` at or after each partition's start offset, each position once.

    ``starts`` holds (topic, partition, start_offset), one row per partition;
    partitions without a start are read from their beginning, as a reader
    with ``startingOffsets`` does for partitions it was not given.
    """
    chosen = subscribe(messages, topics)
    joined = chosen.join(starts, ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return once_per_position(kept.drop("start_offset"))
