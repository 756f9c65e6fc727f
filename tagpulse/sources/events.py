"""Stand-in posts built from a generic ``events`` table.

Shared event logs carry no hashtags and spread over weeks, so the jobs would
find nothing to count.  This view compresses event time 720-fold into one hour
(from 2024-01-01 00:00:00 UTC) and writes text by a fixed rule that exercises
every tokeniser case: repeats, upper case, double spaces, trailing
punctuation, a tag after a newline and a bare ``#``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Start of the compressed hour, and the compression factor.
EPOCH_START_US = 1_704_067_200_000_000
COMPRESSION = 720

BASE_WALL_CLOCK = "2024-01-01 00:00:00"


def event_posts(events: DataFrame) -> DataFrame:
    """post_id, user_id, ts (compressed), text built from event_type and props."""
    # Microseconds since the start, reading the event's wall clock as UTC; ``div``
    # truncates toward zero.
    diff_us = F.timestamp_diff("MICROSECOND", F.lit(BASE_WALL_CLOCK).cast("timestamp_ntz"), F.col("ts"))
    ts = F.timestamp_micros(F.lit(EPOCH_START_US) + F.expr("`_diff` div 720"))
    k = F.regexp_extract(F.col("props"), "([0-9]+)", 1).try_cast("long")
    topic = F.concat(F.lit("#t"), F.expr("try_multiply(`_k`, `_k`) div 400").cast("string"))
    e = F.col("event_type")
    case = F.pmod(F.col("event_id"), F.lit(10))
    text = (F.when(case == 0, F.concat(F.lit("plain "), e, F.lit(" post")))
            .when(case == 1, F.concat(F.lit("#"), e, F.lit(" again #"), e))
            .when(case == 2, F.concat(F.lit("#"), F.upper(e), F.lit(" and  "), F.col("_topic")))
            .when(case == 3, F.concat(F.lit("see #"), e, F.lit(", ok")))
            .when(case == 4, F.concat(F.lit("line\n#"), e, F.lit(" # end")))
            .otherwise(F.concat(e, F.lit(" by u"), F.col("user_id").cast("string"), F.lit(" #"), e,
                                F.lit(" "), F.col("_topic"))))
    return (events
            .withColumn("_diff", diff_us)
            .withColumn("_k", k)
            .withColumn("_topic", topic)
            .select(F.col("event_id").alias("post_id"), "user_id", ts.alias("ts"), text.alias("text")))
