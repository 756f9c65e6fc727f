"""Jobs over broker records (``messages``): decoding, offsets, trends and volume.

Every broker job counts by record time (``timestamp``) on 2-second ticks.
The consumer-group job reads its subscribed topics and counts every record
received, redeliveries included, starting from empty state; the recoverable
and exactly-once jobs count each (topic, partition, offset) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.timecols import pane_end_seconds
from tagpulse.operators import intake
from tagpulse.operators.ranking import first_per_pane
from tagpulse.operators.windows import volume
from tagpulse.plans import corrections
from tagpulse.plans import trends as tr
from tagpulse.plans.reports import trend_report_lines, volume_report_lines
from tagpulse.session import fresh_folder
from tagpulse.sources import messages as msg
from tagpulse.sources.tables import read_table

SLIDE = 2
VOLUME_LABEL = "kafka messages"
SUBSCRIBED = ("posts.tracked", "posts.tracked.eu")
ALL_TOPICS = ("posts.tracked", "posts.tracked.eu", "posts.replay")
OFFSET_TOPICS = ("posts.tracked", "posts.replay")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def _values(records: DataFrame) -> DataFrame:
    """(timestamp, text): the value decoded, the key dropped."""
    return msg.message_text(records).select("timestamp", "text")


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records with key and value decoded as UTF-8 (with replacement), position and time kept."""
    return msg.message_text(_messages(spark, folder))


def messages_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Two topics read from per-partition start offsets, each record once.

    The starts stand for positions already consumed: per partition, the
    midpoint of the offsets present.
    """
    records = _messages(spark, folder)
    chosen = msg.subscribe(records, OFFSET_TOPICS)
    starts = msg.midpoint_offsets(chosen)
    return msg.message_text(msg.from_offsets(records, OFFSET_TOPICS, starts))


def message_top_tags_60s_2s(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten over 60 s per 2-second tick across all topics, by record time."""
    return tr.top_tags(_values(_messages(spark, folder)), "timestamp", 60, SLIDE)


def message_top_tags_10s_2s(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten over 10 s per 2-second tick across all topics, by record time."""
    return tr.top_tags(_values(_messages(spark, folder)), "timestamp", 10, SLIDE)


MESSAGE_VOLUME_SQL = """
WITH panes AS (SELECT epoch_us("timestamp") // 2000000 AS pane FROM messages),
bounds AS (SELECT min(pane) AS lo, max(pane) AS hi FROM panes),
spine AS (SELECT unnest(range(lo, hi + 1)) AS pane FROM bounds),
counts AS (SELECT pane, count(*) AS n FROM panes GROUP BY pane)
SELECT (pane + 1) * 2 AS window_end_s, coalesce(n, 0) AS n FROM spine LEFT JOIN counts USING (pane)
"""


def message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Records received per 2-second pane, 0 for empty panes."""
    return volume(_messages(spark, folder).select("timestamp"), "timestamp", SLIDE)


MESSAGE_VOLUME_REPORT_SQL = """
WITH panes AS (SELECT epoch_us("timestamp") // 2000000 AS pane FROM messages),
bounds AS (SELECT min(pane) AS lo, max(pane) AS hi FROM panes),
spine AS (SELECT unnest(range(lo, hi + 1)) AS pane FROM bounds),
counts AS (SELECT pane, count(*) AS n FROM panes GROUP BY pane)
SELECT (pane + 1) * 2 AS window_end_s, 'Received ' || coalesce(n, 0) || ' kafka messages.' AS line
FROM spine LEFT JOIN counts USING (pane)
"""


def message_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-tick line ``Received N kafka messages.``, empty panes included."""
    return volume_report_lines(_messages(spark, folder).select("timestamp"), "timestamp", SLIDE, VOLUME_LABEL)


def message_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten decoded key/value pairs of each 2-second pane, in record order."""
    texts = msg.message_text(_messages(spark, folder))
    order = [F.col(c).asc() for c in ("timestamp", "topic", "partition", "offset")]
    return (first_per_pane(texts, "timestamp", SLIDE, order)
            .select("pane_end_s", "rn", "key", F.col("text").alias("value")))


def consumer_group_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group job: subscribed topics, every record received, 2-second ticks, 60 s and 10 s."""
    records = msg.subscribe(_messages(spark, folder), SUBSCRIBED)
    return tr.trends(_values(records), "timestamp", tr.HORIZONS, SLIDE)


CONSUMER_GROUP_VOLUME_SQL = """
WITH panes AS (SELECT epoch_us("timestamp") // 2000000 AS pane FROM messages
               WHERE topic IN ('posts.tracked', 'posts.tracked.eu')),
bounds AS (SELECT min(pane) AS lo, max(pane) AS hi FROM panes),
spine AS (SELECT unnest(range(lo, hi + 1)) AS pane FROM bounds),
counts AS (SELECT pane, count(*) AS n FROM panes GROUP BY pane)
SELECT (pane + 1) * 2 AS window_end_s, coalesce(n, 0) AS n FROM spine LEFT JOIN counts USING (pane)
"""


def consumer_group_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer-group job's volume line: records per 2-second tick on the subscribed topics, zeros included."""
    records = msg.subscribe(_messages(spark, folder), SUBSCRIBED)
    return volume(records.select("timestamp"), "timestamp", SLIDE)


def once_per_position_trends(spark: SparkSession, folder: str, topics=SUBSCRIBED) -> DataFrame:
    """Trends counting each (topic, partition, offset) once: the batch form of the recoverable jobs."""
    records = msg.once_per_position(msg.subscribe(_messages(spark, folder), topics))
    return tr.trends(_values(records), "timestamp", tr.HORIZONS, SLIDE)


def consumer_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer-group job's printed lines: per 2-second tick and horizon a header, then up to ten tags."""
    records = msg.subscribe(_messages(spark, folder), SUBSCRIBED)
    return trend_report_lines(_values(records), "timestamp", tr.HORIZONS, SLIDE)


DELIVERY_AUDIT_SQL = """
WITH seen AS (SELECT topic, "partition", "offset", count(*) AS n FROM messages GROUP BY ALL),
steps AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap
          FROM seen)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing,
       count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap
FROM steps GROUP BY topic, "partition"
"""

# Consecutive offsets compared in one group, so that no task holds a whole topic partition.
AUDIT_BLOCK = 100_000


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records received, received again, and offsets that never came.

    Offsets are compared with their neighbours block by block; the blocks of a partition, one row
    each, are then compared with each other.
    """
    place = ["topic", "partition"]
    seen = (_messages(spark, folder).groupBy(*place, "offset").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("block", F.floor(F.col("offset") / F.lit(AUDIT_BLOCK))))
    before = F.lag("offset").over(Window.partitionBy(*place, "block").orderBy("offset"))
    blocks = (seen.withColumn("gap", F.coalesce(F.col("offset") - before - 1, F.lit(0)))
              .groupBy(*place, "block").agg(
                  F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("records"),
                  F.sum("n").alias("rows"), F.sum("gap").alias("missing"), F.count_if(F.col("gap") > 0).alias("gaps"),
                  F.max("gap").alias("longest")))
    ended = F.lag("last").over(Window.partitionBy(*place).orderBy("block"))
    between = blocks.withColumn("gap", F.coalesce(F.col("first") - ended - 1, F.lit(0)))
    return between.groupBy(*place).agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("records").alias("records"),
        (F.sum("rows") - F.sum("records")).alias("redelivered"),
        (F.sum("missing") + F.sum("gap")).alias("missing"),
        (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
        F.greatest(F.max("longest"), F.max("gap")).alias("longest_gap"))


def _landing_runs(landed: DataFrame, every_s: int) -> list[tuple[int, DataFrame]]:
    """The end of each run, a multiple of ``every_s``, and the rows that landed in it; runs without rows are left out."""
    ends = landed.select(pane_end_seconds("landed_at", every_s).alias("end")).distinct().collect()
    time = F.col("landed_at")
    return [(end, landed.where((time >= F.timestamp_seconds(F.lit(end - every_s))) & (time < F.timestamp_seconds(F.lit(end)))))
            for end in sorted(row["end"] for row in ends)]


INTAKE_RUN_S = 900


def topic_intake_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Broker topics taken in by quarter-hourly runs: what came new, again or late in each of them."""
    root = fresh_folder(spark, "intake")
    for end, rows in _landing_runs(read_table(spark, folder, "landed_messages"), INTAKE_RUN_S):
        intake.take_in(rows, root, end // INTAKE_RUN_S)
    return intake.read_reports(spark, root).select(
        (F.col("run").cast("long") * INTAKE_RUN_S).alias("run_end_s"), "topic", "partition", "new_records", "repeated",
        "filled", "missing")


def corrected_trends(spark: SparkSession, folder: str, every_s: int = 3600) -> DataFrame:
    """Each tick's top ten as published a minute later, beside the one over all records, late ones included."""
    root = fresh_folder(spark, "corrections")
    runs = _landing_runs(read_table(spark, folder, "landed_messages"), every_s)
    since = None
    for number, (end, rows) in enumerate(runs, 1):
        run, until = end // every_s, end if number < len(runs) else None
        intake.take_in(rows, root, run)
        new = intake.read_records(spark, root).where(F.col("run") == run).drop("run")
        corrections.publish_run(new, root, run, since, until)
        since = end
    return corrections.read_corrected(spark, root)
