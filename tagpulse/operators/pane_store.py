"""Stored pane counts: new input is counted once and added, and any horizon is answered from the counts.

Each run writes its counts in a folder of its own, by hour, so repeating a run
replaces it.  Readers add up the runs.  A question about some hours reads those hours only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.tables import read_stored

HOUR = 3600

PANE_SCHEMA = "pane_end_s bigint, tag string, n bigint"


def add_panes(panes: DataFrame, root: str, run: int) -> None:
    """Add a run's counts: pane_end_s, tag, n and any further columns."""
    hour = F.floor(F.col("pane_end_s") / HOUR)
    panes.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{root}/run={int(run)}")


def stored_rows(spark: SparkSession, root: str, schema: str = PANE_SCHEMA, since_s: int | None = None,
                until_s: int | None = None) -> DataFrame:
    """The rows as the runs wrote them, for panes that end in [since_s, until_s], with the run."""
    rows = read_stored(spark, root, f"{schema}, run int, hour bigint")
    if since_s is not None:
        rows = rows.where((F.col("hour") >= since_s // HOUR) & (F.col("pane_end_s") >= since_s))
    if until_s is not None:
        rows = rows.where((F.col("hour") <= until_s // HOUR) & (F.col("pane_end_s") <= until_s))
    return rows.drop("hour")


def stored_panes(spark: SparkSession, root: str, since_s: int | None = None, until_s: int | None = None) -> DataFrame:
    """(pane_end_s, tag, n) over all runs, as ``windows.pane_counts`` gives for all input at once."""
    rows = stored_rows(spark, root, since_s=since_s, until_s=until_s)
    return rows.groupBy("pane_end_s", "tag").agg(F.sum("n").alias("n"))
