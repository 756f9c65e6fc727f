"""Turning posts into broker messages.

The producer sends a post's whole text once per hashtag entity it carries
(``per_entity``); counting tags again downstream therefore multiplies each
post's tags by its number of entities.  ``once`` sends each tagged post a
single time and keeps downstream counts true.

Keys number the messages 0, 1, 2, ... in a stated order.  The numbering is a
distributed ``zipWithIndex``: rows are range-partitioned on the order (the
sampled bounds split a crowded second across partitions), sorted within each
partition, stored, counted per partition, and each row gets its partition's running
offset plus its place inside the partition.  Only one count per partition
reaches a window, and that table is broadcast: its size is the partition
count, not the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import reliable


def per_entity(posts: DataFrame, keep: Sequence[str], entities: str = "hashtags") -> DataFrame:
    """One row per element of the entity array (null elements included), with entity_pos."""
    return (posts.select(*keep, F.posexplode(entities).alias("entity_pos", "_entity"))
            .drop("_entity")
            .withColumn("entity_pos", F.col("entity_pos").cast("int")))


def once(posts: DataFrame, entities: str = "hashtags") -> DataFrame:
    """Posts that carry at least one entity, each once."""
    return posts.where(F.col(entities).isNotNull() & (F.size(entities) > 0))


def number_rows(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None,
                out: str = "seq") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... following ``order`` (ascending, nulls first), without one-task sorting.

    The sorted partitions are stored before they are counted and numbered.  Sorting
    twice would not do: range bounds are sampled, and two samples may differ.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c.asc_nulls_first() for c in order]
    ranged = reliable(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    ranged = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    # monotonically_increasing_id is (partition << 33) + row index in the partition.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_base"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_base") + local)
            .drop("_part", "_mono", "_base"))


def keyed_messages(rows: DataFrame, order: Sequence[Column], value: str = "text") -> DataFrame:
    """Number rows in ``order`` and render the number as the decimal text key."""
    numbered = number_rows(rows, order)
    return numbered.withColumn("key", F.col("seq").cast("string")).withColumnRenamed(value, "value")


def replay_stable_keys(rows: DataFrame) -> DataFrame:
    """Stream keys ``post_id:entity_pos`` that repeat exactly when a post is replayed."""
    return rows.withColumn("key", F.concat_ws(":", F.col("post_id").cast("string"),
                                              F.col("entity_pos").cast("string")))
