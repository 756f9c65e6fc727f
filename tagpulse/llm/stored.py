"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a table cuts its lineage: a lost executor costs the rows it was working
on, not the steps before.  Read back, it also joins like any table, so Spark can
split a crowded key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that no other run uses, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to a folder of its own and read back."""
    folder = new_folder(table.sparkSession, purpose)
    schema = table.schema
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(schema).parquet(folder)


def stored_in_buckets(table: DataFrame, key: str, purpose: str) -> DataFrame:
    """The table, written in buckets of a key: grouped by it, or joined on it, its rows are not shuffled.

    There are as many buckets as a shuffle has partitions.  The catalog knows the table only
    while it is being written.
    """
    spark = table.sparkSession
    name = f"{purpose}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (table.write.format("parquet").option("compression", "zstd").option("path", new_folder(spark, purpose))
     .bucketBy(buckets, key).saveAsTable(name))
    written = spark.table(name)
    written.schema  # resolves the table, which the reader then no longer looks up by name
    spark.sql(f"DROP TABLE {name}")
    return written
