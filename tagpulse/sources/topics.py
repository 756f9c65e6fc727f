"""Topics kept on shared storage: broker-shaped records in partitions, with offsets that run on.

A publishing run adds its messages to the topic as one folder.  The messages are
numbered on from those of earlier runs, and the number says where a message stands:
message ``m`` of a topic with ``p`` partitions is at offset ``m div p`` of partition ``m % p``.
So partitions are equally long, offsets have no gaps, and no partition is ever counted
or sorted by a single task.  Repeating the last run replaces it and gives the same records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.publish import number_rows
from tagpulse.sources.tables import MESSAGE_SCHEMA

PARTITIONS = 4


def write_messages(messages: DataFrame, root: str, topic: str, run: int, order: Sequence[Column],
                   time_col: str = "timestamp", partitions: int = PARTITIONS) -> None:
    """Add run ``run`` (0, 1, 2, ...) to a topic: column ``value`` of ``messages``, in ``order``.

    A record's key is its message number in decimal, its time that of ``time_col``.
    """
    spark = messages.sparkSession
    before = read_topic(spark, root, run).count() if run else 0
    number = F.col("seq") + before
    records = number_rows(messages, order).select(
        number.cast("string").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), (number % partitions).cast("int").alias("partition"),
        F.floor(number / partitions).alias("offset"), F.col(time_col).alias("timestamp"))
    records.write.mode("overwrite").parquet(f"{root.rstrip('/')}/run={int(run)}")


def read_topic(spark: SparkSession, root: str, before_run: int | None = None) -> DataFrame:
    """The topic's records as a broker reader returns them; only those of earlier runs if a run is given."""
    records = spark.read.schema(f"{MESSAGE_SCHEMA}, run int").parquet(root)
    return (records if before_run is None else records.where(F.col("run") < before_run)).drop("run")
