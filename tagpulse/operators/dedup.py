"""First delivery per status: redeliveries never count twice downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(statuses: DataFrame, key: str = "post_id", time_col: str = "ingested_at",
                   text: str = "text") -> DataFrame:
    """One row per ``key``: the smallest ``time_col``, ties broken by ``text`` (nulls first).

    Rows that still tie are told apart by their remaining columns in order
    (nulls first), so the kept row does not depend on task timing.
    The least row is an ordinary aggregate, so duplicates collapse in the
    map-side partial aggregate and a status delivered very often still
    ships one row per map task.
    """
    cols = statuses.columns
    order = [time_col, text, *(c for c in cols if c not in (key, time_col, text))]
    least = F.min(F.struct(*order)).alias("_row")
    return statuses.groupBy(key).agg(least).select(*(key if c == key else F.col(f"_row.{c}").alias(c) for c in cols))


def merge_deliveries(table: DataFrame, new: DataFrame, **kw) -> DataFrame:
    """Merge newly landed deliveries into a first-delivery table keyed by post_id.

    A row already in the table wins unless the new delivery came earlier, so
    merging batch by batch gives the same table as one pass over all rows.
    """
    return first_delivery(table.unionByName(new), **kw)


def merge_into_versions(spark, root: str, new: DataFrame, version: int, **kw) -> str:
    """Merge ``new`` deliveries into version ``version`` of a first-delivery table under ``root``.

    Versions are folders ``root/v=<n>``; version 0 is an empty table.  The
    merged table is written as version ``version + 1`` and its path returned,
    so a reader of the previous version is never disturbed and a failed merge
    leaves the previous version intact.
    """
    nxt = f"{root.rstrip('/')}/v={version + 1}"
    if version == 0:
        merged = first_delivery(new, **kw)
    else:
        current = spark.read.schema(new.schema).parquet(f"{root.rstrip('/')}/v={version}")
        merged = merge_deliveries(current, new, **kw)
    merged.write.mode("overwrite").parquet(nxt)
    return nxt
