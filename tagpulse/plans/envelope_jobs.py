"""Jobs over collector envelopes (``envelopes``): decoded bodies, trends and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.ranking import first_per_pane
from tagpulse.operators.windows import volume
from tagpulse.plans import trends as tr
from tagpulse.plans.reports import store_lines, trend_report_lines, volume_report_lines
from tagpulse.sources import envelopes as env
from tagpulse.sources.tables import read_table

SLIDE = 5
VOLUME_LABEL = "flume events"


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def envelope_text(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope bodies decoded as UTF-8 with replacement, with arrival time and host."""
    return env.envelope_text(_envelopes(spark, folder))


def envelope_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Collector-event trend job: top ten over 60 s and 10 s per 5-second tick (no keyword filter)."""
    return tr.trends(env.envelope_text(_envelopes(spark, folder)), "ts", tr.HORIZONS, SLIDE)


ENVELOPE_VOLUME_SQL = """
WITH panes AS (SELECT epoch_us(ts) // 5000000 AS pane FROM envelopes),
bounds AS (SELECT min(pane) AS lo, max(pane) AS hi FROM panes),
spine AS (SELECT unnest(range(lo, hi + 1)) AS pane FROM bounds),
counts AS (SELECT pane, count(*) AS n FROM panes GROUP BY pane)
SELECT (pane + 1) * 5 AS window_end_s, coalesce(n, 0) AS n FROM spine LEFT JOIN counts USING (pane)
"""


def envelope_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Events received per 5-second pane, 0 for empty panes."""
    return volume(_envelopes(spark, folder).select("ts"), "ts", SLIDE)


ENVELOPE_VOLUME_REPORT_SQL = """
WITH panes AS (SELECT epoch_us(ts) // 5000000 AS pane FROM envelopes),
bounds AS (SELECT min(pane) AS lo, max(pane) AS hi FROM panes),
spine AS (SELECT unnest(range(lo, hi + 1)) AS pane FROM bounds),
counts AS (SELECT pane, count(*) AS n FROM panes GROUP BY pane)
SELECT (pane + 1) * 5 AS window_end_s, 'Received ' || coalesce(n, 0) || ' flume events.' AS line
FROM spine LEFT JOIN counts USING (pane)
"""


def envelope_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-tick line ``Received N flume events.``, empty panes included."""
    return volume_report_lines(_envelopes(spark, folder).select("ts"), "ts", SLIDE, VOLUME_LABEL)


def envelope_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten decoded envelope texts of each 5-second arrival pane."""
    texts = env.envelope_text(_envelopes(spark, folder))
    order = [F.col("ts").asc(), F.col("text").asc_nulls_first()]
    return first_per_pane(texts, "ts", SLIDE, order).select("pane_end_s", "rn", "text")


def envelope_report(spark: SparkSession, folder: str) -> DataFrame:
    """The collector-event job's printed report: header and top-ten lines per horizon and tick."""
    return trend_report_lines(env.envelope_text(_envelopes(spark, folder)), "ts", tr.HORIZONS, SLIDE)


def run_envelope_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The collector-event job end to end: top rows, report lines and volume lines stored under ``out``.

    Returns the stored top table.
    """
    texts = env.envelope_text(_envelopes(spark, folder)).select("ts", "text")
    tr.write_top(tr.trends(texts, "ts", tr.HORIZONS, SLIDE), f"{out}/top")
    store_lines(trend_report_lines(texts, "ts", tr.HORIZONS, SLIDE), f"{out}/report")
    store_lines(volume_report_lines(_envelopes(spark, folder).select("ts"), "ts", SLIDE, VOLUME_LABEL),
                f"{out}/volume")
    return spark.read.parquet(f"{out}/top").select(*tr.TREND_COLUMNS)
