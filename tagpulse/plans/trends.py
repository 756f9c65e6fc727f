"""The trend computation: each tick's top hashtags over sliding windows.

Plan shape (for every input): hashtag occurrences -> pane counts (partial and
final aggregate, one shuffle on (pane, tag)) -> every horizon's window counts
(one shuffle on (horizon, window, tag)) -> per-window top-k (WindowGroupLimit
before and after a shuffle of at most k rows per window and task) joined with
the per-window distinct-tag totals (a partial aggregate of one row per window
and task).  The window counts are computed once and reused by both branches.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.ranking import top_k
from tagpulse.operators.tags import hashtags
from tagpulse.operators.windows import live_tags, pane_counts, tick_spine, time_bounds, window_counts, window_totals

TREND_COLUMNS = ["horizon_s", "window_end_s", "rnk", "tag", "n", "distinct_tags"]
TOP_COLUMNS = ["window_end_s", "tag", "n", "rnk"]

# The jobs' standard horizons and report size.
HORIZONS = (60, 10)
TOP_K = 10


def tag_occurrences(posts: DataFrame, time_col: str, text: str = "text") -> DataFrame:
    """(t, tag) rows: the only columns the trend plan needs, so the scan reads two columns.

    A post without a time belongs to no pane, so it is left out before tokenising.
    """
    timed = posts.select(F.col(time_col).alias("t"), F.col(text).alias("text")).where(F.col("t").isNotNull())
    return hashtags(timed, keep=["t"])


def trend_counts(posts: DataFrame, time_col: str, horizons: Sequence[int], slide_s: int,
                 text: str = "text") -> DataFrame:
    """(horizon_s, window_end_s, tag, n) for windows holding the tag."""
    panes = pane_counts(tag_occurrences(posts, time_col, text), "t", slide_s)
    return window_counts(panes, horizons, slide_s)


def trends(posts: DataFrame, time_col: str, horizons: Sequence[int] = HORIZONS, slide_s: int = 5,
           k: int = TOP_K, text: str = "text") -> DataFrame:
    """(horizon_s, window_end_s, rnk, tag, n, distinct_tags): top k per horizon and tick."""
    counts = trend_counts(posts, time_col, horizons, slide_s, text)
    tops = top_k(counts, ["horizon_s", "window_end_s"], k)
    totals = window_totals(counts).select("horizon_s", "window_end_s", "distinct_tags")
    return tops.join(totals, ["horizon_s", "window_end_s"]).select(*TREND_COLUMNS)


def top_tags(posts: DataFrame, time_col: str, horizon_s: int, slide_s: int = 5, k: int = TOP_K,
             text: str = "text") -> DataFrame:
    """(window_end_s, tag, n, rnk) for one horizon."""
    counts = trend_counts(posts, time_col, [horizon_s], slide_s, text)
    return top_k(counts, ["window_end_s"], k).select(*TOP_COLUMNS)


def tag_counts(posts: DataFrame, time_col: str, horizon_s: int, slide_s: int = 5,
               text: str = "text") -> DataFrame:
    """(window_end_s, tag, n) for one horizon, every tag with n > 0."""
    return trend_counts(posts, time_col, [horizon_s], slide_s, text).select("window_end_s", "tag", "n")


def distinct_tags(posts: DataFrame, time_col: str, horizon_s: int, slide_s: int = 5,
                  text: str = "text") -> DataFrame:
    """(window_end_s, distinct_tags) for one horizon, windows holding a tag."""
    return live_tags(pane_counts(tag_occurrences(posts, time_col, text), "t", slide_s), horizon_s, slide_s)


def tick_totals(posts: DataFrame, time_col: str, horizons: Sequence[int] = HORIZONS, slide_s: int = 5,
                text: str = "text") -> DataFrame:
    """(horizon_s, window_end_s, occurrences, distinct_tags) for every tick, empty windows as 0.

    Ticks run from the first pane end after the earliest post to the last
    window still covering the latest post, tagged or not.
    """
    spine = tick_spine(time_bounds(posts, time_col), horizons, slide_s)
    totals = window_totals(trend_counts(posts, time_col, horizons, slide_s, text))
    return (spine.join(totals, ["horizon_s", "window_end_s"], "left")
            .select("horizon_s", "window_end_s",
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.coalesce("distinct_tags", F.lit(0)).cast("long").alias("distinct_tags")))


def write_top(top: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store top rows per tick as a table, one folder per horizon when the rows carry one.

    With dynamic partition overwrite a rerun replaces only the horizons it
    produced.
    """
    writer = top.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if "horizon_s" in top.columns:
        writer = writer.partitionBy("horizon_s")
    writer.parquet(path)
