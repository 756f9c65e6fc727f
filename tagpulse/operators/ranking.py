"""Ranking: top-k per window and the first records of each pane."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.timecols import pane_end_seconds


def top_k(counts: DataFrame, group: Sequence[str], k: int = 10, n: str = "n", tag: str = "tag") -> DataFrame:
    """Keep the ``k`` largest ``n`` per group as ``rnk`` 1..k; ties break by tag (code point order).

    ``row_number`` filtered by a constant lets Spark plan a WindowGroupLimit
    on both sides of the shuffle, so at most ``k`` rows per group and map
    task cross the network, however many tags a window holds.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(tag).asc())
    return (counts.withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= k)
            .withColumn("rnk", F.col("rnk").cast("long")))


def first_per_pane(records: DataFrame, time_col: str, slide_s: int, order: Sequence[Column],
                   n: int = 10) -> DataFrame:
    """First ``n`` records of every ``slide_s`` arrival pane as ``rn`` 1..n, with ``pane_end_s``.

    This is what a console sample of each micro-batch shows.  The per-pane
    limit is applied before the shuffle too, so a crowded pane costs ``n`` rows
    per map task.
    """
    w = Window.partitionBy("pane_end_s").orderBy(*order)
    return (records.where(F.col(time_col).isNotNull())
            .withColumn("pane_end_s", pane_end_seconds(time_col, slide_s))
            .withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n)
            .withColumn("rn", F.col("rn").cast("long")))
