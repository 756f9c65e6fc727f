"""Kafka reader and writer options for the broker jobs.

Kafka records read by Spark have the layout of ``MESSAGE_SCHEMA``, so every
broker job downstream of these functions is the same as on landed records.
The Kafka data source package must be on the classpath; without it these
functions raise when the query starts.
"""

from __future__ import annotations

import json

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(reader, servers: str, topics: Sequence[str], starting: str, group_prefix: str | None,
            min_partitions: int | None):
    r = (reader.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics))
         .option("startingOffsets", starting))
    if group_prefix:
        r = r.option("groupIdPrefix", group_prefix)
    if min_partitions:
        r = r.option("minPartitions", int(min_partitions))
    return r


def read_stream(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "latest",
                group_prefix: str | None = None, min_partitions: int | None = None,
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics``; ``starting`` is ``latest``, ``earliest`` or a JSON offset map."""
    r = _reader(spark.readStream, servers, topics, starting, group_prefix, min_partitions)
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return r.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def read_batch(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
               ending: str = "latest") -> DataFrame:
    """A bounded read of ``topics`` between two offset specifications."""
    r = _reader(spark.read, servers, topics, starting, None, None).option("endingOffsets", ending)
    return r.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def write_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str, acks: str = "all"):
    """Publish (key, value) strings to ``topic``; at-least-once, as Kafka sinks are."""
    return (messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("kafka.acks", acks)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def write_batch(messages: DataFrame, servers: str, topic: str, acks: str = "all") -> None:
    (messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", acks)
     .option("topic", topic)
     .save())


def starting_offsets_json(starts: DataFrame) -> str:
    """A ``startingOffsets`` value from a (topic, partition, start_offset) table, one row per topic partition."""
    spec: dict = {}
    for r in starts.select("topic", "partition", "start_offset").collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(spec, sort_keys=True)
