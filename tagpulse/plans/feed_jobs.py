"""Jobs over the live feed's landed JSON lines (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import post_table
from tagpulse.operators.keywords import track
from tagpulse.plans import trends as tr
from tagpulse.plans.reports import store_lines, trend_report_lines
from tagpulse.sources import feed
from tagpulse.session import fresh_folder
from tagpulse.sources.tables import read_table, time_spans


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed status rows parsed from feed lines; notices and broken lines left out."""
    return feed.feed_statuses(_lines(spark, folder))


def feed_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Control notices (deletion, rate limit, geo scrub, stall) as rows of their own."""
    return feed.feed_notices(_lines(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that cannot be read as a feed record, kept for inspection."""
    return feed.feed_rejects(_lines(spark, folder))


def current_feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's posts as its notices leave them: deleted ones gone, scrubbed users' locations blank.

    The backlog is merged in two runs, as a scheduled job would go on merging new lines.
    """
    root = fresh_folder(spark, "feed-posts")
    for run, lines in enumerate(time_spans(_lines(spark, folder), "received_at", 2)):
        post_table.merge_lines(lines, root, run)
    return post_table.current_posts(spark, root)


def tracked_feed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Feed statuses that match the active tracked keywords."""
    statuses = feed.feed_statuses(_lines(spark, folder))
    return track(statuses, read_table(spark, folder, "keywords"))


def status_feed_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Live-feed trend job: tracked statuses' top ten over 60 s and 10 s per 5-second tick."""
    return tr.trends(tracked_feed_statuses(spark, folder), "received_at", tr.HORIZONS, 5)


def status_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    """The live-feed job's printed report: header and top-ten lines per horizon and 5-second tick."""
    return trend_report_lines(tracked_feed_statuses(spark, folder), "received_at", tr.HORIZONS, 5)


def run_status_feed_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The live-feed job end to end, as a scheduled batch run would do it.

    Routes every feed line once into ``out/feed`` (statuses, notices and the
    quarantined rejects, each a folder of its own), counts the tracked
    statuses, stores the top rows per horizon in ``out/top`` and the rendered
    report in ``out/report``.  Returns the stored top table.
    """
    feed.land_feed(_lines(spark, folder), f"{out}/feed", mode="overwrite")
    statuses = feed.read_landed_route(spark, f"{out}/feed", "status")
    tracked = track(statuses, read_table(spark, folder, "keywords"))
    tr.write_top(tr.trends(tracked, "received_at", tr.HORIZONS, 5), f"{out}/top")
    store_lines(trend_report_lines(tracked, "received_at", tr.HORIZONS, 5), f"{out}/report")
    return spark.read.parquet(f"{out}/top").select(*tr.TREND_COLUMNS)
